"""Parse raw log lines into fields and validate lines and files.

A line is *rejected* if a field has the wrong format; it is dropped without failing its file. It is *poison* if it
has the right format but cannot be converted to a record, which indicates a corrupt file. All others are *valid*.
A file is *valid* if it has at least one valid line and no poison lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.addresses import NO_ADDRESS, remove_spaces
from footfall.functions.times import parse_epoch
from footfall.operators.columns import with_pushdown_barrier
from footfall.operators.joins import join_skewed

FIELDS = ("date_text", "time_text", "user_id", "url", "addresses", "agent")
VALID, REJECTED, POISON = STATES = ("valid", "rejected", "poison")
POISON_REASONS = ("no_agent", "bad_moment")

# Field patterns for the log format (ASCII digits and letters only). Addresses require a full match; all other
# fields only require a prefix match.
DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"
USER_ID_PATTERN = r"\p{Alnum}{40}"
URL_PATTERN = r"https?://\p{Alnum}{40}/\p{Alnum}{40}"
ADDRESS_PATTERN = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``n_fields`` and the six positional fields of ``line``. Missing trailing fields are null."""
    columns = {name: F.get("_fields", index) for index, name in enumerate(FIELDS)}
    return (
        with_pushdown_barrier(lines, "_fields", F.split("line", "\t", -1))
        .withColumns({"n_fields": F.size("_fields"), **columns})
        .drop("_fields")
    )


def _first_validation_error() -> Column:
    addresses = F.col("addresses")
    # The possessive quantifier matches an address list of any length without deep recursion.
    is_address_list = remove_spaces(addresses).rlike(
        rf"^{ADDRESS_PATTERN}(?:,{ADDRESS_PATTERN})*+\z"
    )
    return (
        F.when(addresses.isNull(), "too_few_fields")
        .when(~F.col("date_text").rlike(f"^{DATE_PATTERN}"), "bad_date")
        .when(~F.col("time_text").rlike(f"^{TIME_PATTERN}"), "bad_time")
        .when(~F.col("user_id").rlike(f"^{USER_ID_PATTERN}"), "bad_user")
        .when(~F.col("url").rlike(f"^{URL_PATTERN}"), "bad_url")
        .when((addresses != NO_ADDRESS) & ~is_address_list, "bad_address")
        .when(F.col("agent").isNull(), "no_agent")
        .when(F.col("_moment").isNull(), "bad_moment")
    )


def judge_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed fields, ``state``, ``reason`` (the first failed check) and, for valid lines, ``event_epoch``."""
    parsed = with_pushdown_barrier(
        split_fields(lines),
        "_moment",
        parse_epoch(F.col("date_text"), F.col("time_text")),
    )
    reason = F.col("reason")
    state = (
        F.when(reason.isNull(), VALID)
        .when(reason.isin(*POISON_REASONS), POISON)
        .otherwise(REJECTED)
    )
    return (
        with_pushdown_barrier(parsed, "reason", _first_validation_error())
        .withColumns(
            {"state": state, "event_epoch": F.when(reason.isNull(), F.col("_moment"))}
        )
        .drop("_moment")
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines with their parsed fields and ``event_epoch``."""
    return judge_lines(lines).where(F.col("reason").isNull()).drop("state", "reason")


def state_counts() -> list[Column]:
    """Return the ``n_valid``, ``n_rejected`` and ``n_poison`` aggregate expressions for validated lines."""
    return [F.count_if(F.col("state") == state).alias(f"n_{state}") for state in STATES]


def validate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add line counts by state, ``first_poison_line`` and ``outcome`` to each file.

    The outcome is ``processed`` for a valid file, otherwise ``empty``, ``poison`` or ``no_valid_line``.
    """
    first_poison_line = F.min(F.when(F.col("state") == POISON, F.col("line_no"))).alias(
        "first_poison_line"
    )
    matched_lines = join_skewed(lines, files.select("path"), ["path"], "left_semi")
    counts = (
        judge_lines(matched_lines)
        .groupBy("path")
        .agg(*state_counts(), first_poison_line)
    )
    outcome = (
        F.when(F.col("n_valid").isNull(), "empty")
        .when(F.col("n_poison") > 0, "poison")
        .when(F.col("n_valid") == 0, "no_valid_line")
        .otherwise("processed")
    )
    validated_files = files.join(counts, "path", "left").withColumn("outcome", outcome)
    return validated_files.fillna(0, [f"n_{state}" for state in STATES])


def filter_valid_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the files that pass :func:`validate_files`: at least one valid line and no poison lines."""
    return validate_files(files, lines).where(F.col("outcome") == "processed")
