"""Write text files with custom file names, which Spark's built-in writers do not support.

Concatenated gzip members form a valid gzip file. Each task therefore compresses its own lines in chunks,
and only the compressed chunks are shuffled to the task that streams them to the output file. Regardless
of file size, the writer task only copies bytes, a few megabytes at a time.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.session import SMALL_ARROW_BATCH_CONF, temporary_settings
from footfall.storage import file_tasks, folders
from footfall.storage.scratch import checkpoint

BLOCK_BITS = 12


def _block_index() -> Column:
    return F.shiftright("position", BLOCK_BITS)


def in_blocks(lines: DataFrame) -> DataFrame:
    """Repartition lines by ``path`` and block of 4,096 positions, sorted within each partition."""
    return lines.repartition("path", _block_index()).sortWithinPartitions(
        "path", "position"
    )


def totals_schema(tallies: Sequence[str]) -> str:
    """Return the result schema of :func:`write_text_files` as a DDL string."""
    return ", ".join(
        ["path string", *(f"{name} bigint" for name in ("n_written", *tallies))]
    )


def write_text_files(
    lines: DataFrame,
    root: str,
    *,
    name: Column | None = None,
    compressed: Column | bool = True,
    tallies: Sequence[str] = (),
    withheld_by: str | None = None,
    skip_empty: bool = False,
) -> DataFrame:
    """Write one file under ``root`` for each ``path`` in ``lines``, atomically overwriting any existing file.

    ``lines`` has the columns ``path``, ``position`` and ``line``; null lines are skipped. Position order is
    preserved if the rows come directly from a file scan or from :func:`in_blocks`.

    ``name`` and ``compressed`` are expressions over ``path``; the file name defaults to the path.
    ``tallies`` lists counter columns to sum per file. A file is skipped if the counter named by ``withheld_by``
    is positive, or if it has no lines and ``skip_empty`` is set.

    Blocks until all files are written, then returns each path with its counter totals and line count ``n_written``.
    """
    lines = lines.withColumn("n_written", F.col("line").isNotNull())
    schema = totals_schema(tallies)
    tallies = ["n_written", *tallies]
    should_skip = F.col(withheld_by) > 0 if withheld_by else F.lit(False)
    chunks = lines.select(
        "path",
        "position",
        _block_index().alias("block"),
        F.lit(compressed).alias("compressed"),
        F.coalesce(F.concat("line", F.lit("\n")), F.lit(""))
        .cast("binary")
        .alias("text"),
        *[
            F.zeroifnull(F.col(counter).cast("long")).alias(counter)
            for counter in tallies
        ],
    ).mapInArrow(
        partial(file_tasks.pack_pieces, tallies=tallies),
        f"{schema}, position bigint, data binary",
    )
    sorted_chunks = (
        chunks.withColumn("name", F.col("path") if name is None else name)
        .withColumns({"withheld": should_skip, "compressed": F.lit(compressed)})
        .repartition("path")
        .sortWithinPartitions("path", F.desc("withheld"), "position")
    )
    root = folders.qualify_path(lines.sparkSession, root)
    folders.make_folder(lines.sparkSession, root)
    write_partition = partial(
        file_tasks.write_pieces, root=root, tallies=tallies, skip_empty=skip_empty
    )
    totals = sorted_chunks.mapInArrow(write_partition, schema)
    with temporary_settings(lines.sparkSession, SMALL_ARROW_BATCH_CONF):
        return checkpoint(
            totals.withColumn(
                "n_written", F.when(should_skip, 0).otherwise(F.col("n_written"))
            )
        )
