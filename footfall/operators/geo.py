"""IP geolocation by range lookup, and maintenance of the IP range table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.addresses import address_chain, ipv4_to_number, last_address
from footfall.operators.columns import with_pushdown_barrier
from footfall.operators.joins import fits_in_bytes
from footfall.operators.validation import ADDRESS_PATTERN
from footfall.storage.scratch import checkpoint

LOCATION_COLUMNS = ("latitude", "longitude", "city", "country")
CELL_BITS = 12
SLICE_BITS = 20
BROADCAST_THRESHOLD_BYTES = 512 << 20
NUM_SALTS = 16


def explode_addresses(lines: DataFrame) -> DataFrame:
    """Explode each valid line into one row per ``address`` in its proxy chain, with a 1-based ``hop`` index."""
    with_chain = lines.withColumn("_chain", address_chain(F.col("addresses")))
    hops = with_chain.select(
        "*",
        F.size("_chain").alias("_hops"),
        F.posexplode("_chain").alias("_at", "address"),
    )
    return hops.select(
        *lines.columns,
        (F.col("_at") + 1).alias("hop"),
        "address",
        ipv4_to_number(F.col("address")).alias("address_number"),
        (F.col("_at") + 1 == F.col("_hops")).alias("is_last"),
    )


def with_last_address(lines: DataFrame) -> DataFrame:
    """Add ``last_address``, the address used for geolocation, and its ``address_number`` to valid lines."""
    with_address = lines.withColumn("last_address", last_address(F.col("addresses")))
    return with_pushdown_barrier(
        with_address, "address_number", ipv4_to_number(F.col("last_address"))
    )


def geolocate(
    df: DataFrame, blocks: DataFrame, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add ``lo``, ``hi`` and the location of the range containing ``address_number``, or nulls if none matches.

    Each range is exploded into the 4,096-address cells it overlaps, which turns the range join into a hash
    join and adds at most 2**20 rows. If the table is too large to broadcast, a salted shuffle join is used
    instead, because a single gateway address can account for much of the traffic.
    """
    cell_ids = F.sequence(F.shiftright("lo", CELL_BITS), F.shiftright("hi", CELL_BITS))
    cells = blocks.select(
        "lo", "hi", *LOCATION_COLUMNS, F.explode(cell_ids).alias("_cell")
    )
    ip_number = F.col("address_number")
    in_range = (
        F.shiftright(ip_number, CELL_BITS) == F.col("_cell")
    ) & ip_number.between(F.col("lo"), F.col("hi"))
    if fits_in_bytes(cells, broadcast_bytes):
        return df.join(F.broadcast(cells), in_range, "left").drop("_cell")
    salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), F.lit(NUM_SALTS)))
    replicated = cells.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    ).hint("merge")
    return salted.join(
        replicated, in_range & (F.col("_salt") == F.col("_copy")), "left"
    ).drop("_cell", "_salt", "_copy")


def networks_to_blocks(networks: DataFrame) -> DataFrame:
    """Convert vendor geolocation rows, with a location and a CIDR ``network`` such as ``10.1.0.0/16``, to IP ranges.

    IPv6 networks and rows without coordinates are dropped because they cannot geolocate any log line. Any other
    value that is not a valid CIDR network fails the job.
    """
    network = F.col("network")
    lo = ipv4_to_number(F.substring_index(network, "/", 1))
    block_size = F.pow(
        2, 32 - F.substring_index(network, "/", -1).try_cast("int")
    ).try_cast("long")
    is_valid_cidr = network.rlike(rf"^{ADDRESS_PATTERN}/(?:[12]?\d|3[0-2])\z") & (
        F.try_mod(lo, block_size) == 0
    )
    validated_lo = F.when(is_valid_cidr, lo).otherwise(
        F.raise_error(F.concat(F.lit("not a network: "), network))
    )
    usable = networks.where(~network.contains(":")).dropna(
        subset=["latitude", "longitude"]
    )
    return usable.select(
        validated_lo.alias("lo"),
        (validated_lo + block_size - 1).alias("hi"),
        *LOCATION_COLUMNS,
    )


def merge_blocks(blocks: DataFrame) -> DataFrame:
    """Merge adjacent ranges with the same location, adding ``n_blocks`` and ``gap_after`` to each merged range.

    Ranges are first merged within each of the 4,096 slices of the address space. Only the first and last merged
    range of a slice can continue in another slice, so the second pass covers at most 8,192 rows.
    Raises ``ValueError`` if a range is reversed or two ranges overlap.
    """
    ranges = blocks.select(
        "lo",
        "hi",
        F.struct(*LOCATION_COLUMNS).alias("place"),
        F.lit(1).alias("n_blocks"),
        F.lit(None).cast("long").alias("next_lo"),
        (F.col("lo") > F.col("hi")).alias("reversed"),
    )
    runs = checkpoint(_merge_adjacent_ranges(ranges, F.shiftright("lo", SLICE_BITS)))
    is_boundary = (F.col("run") == 1) | F.col("next_lo").isNull()
    merged = runs.where(~is_boundary).unionByName(
        _merge_adjacent_ranges(runs.where(is_boundary), F.shiftright("lo", 32))
    )
    invalid_lo = (
        merged.where(F.col("reversed") | (F.col("next_lo") <= F.col("hi")))
        .agg(F.min("lo"))
        .first()[0]
    )
    if invalid_lo is not None:
        raise ValueError(
            f"the address ranges from {invalid_lo} on are reversed or overlap"
        )
    return merged.select(
        "lo",
        "hi",
        "place.*",
        "n_blocks",
        (F.col("next_lo") - F.col("hi") - 1).alias("gap_after"),
    )


def _merge_adjacent_ranges(ranges: DataFrame, partition_key: Column) -> DataFrame:
    window = Window.partitionBy("section").orderBy("lo", "hi")
    extends_run = (F.lag("hi").over(window) + 1 == F.col("lo")) & (
        F.lag("place").over(window) == F.col("place")
    )
    return (
        ranges.withColumn("section", partition_key)
        .withColumns(
            {
                "opens": F.when(extends_run, 0).otherwise(1),
                "next_lo": F.coalesce("next_lo", F.lead("lo").over(window)),
            }
        )
        .withColumn(
            "run", F.sum("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
        )
        .groupBy("section", "run", "place")
        .agg(
            F.min("lo").alias("lo"),
            F.max("hi").alias("hi"),
            F.sum("n_blocks").alias("n_blocks"),
            F.max_by("next_lo", "lo").alias("next_lo"),
            F.max("reversed").alias("reversed"),
        )
    )
