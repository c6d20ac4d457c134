"""Column expressions for parsing object keys and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_PREFIX = "data/"
PUBLISH_PREFIX = "processed/"


def is_log_file(path: Column) -> Column:
    """Check whether the key starts with ``data/`` and contains ``.gz`` anywhere."""
    return path.startswith(LOG_PREFIX) & path.contains(".gz")


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def strip_gz_suffix(file_name: Column) -> Column:
    return F.regexp_replace(file_name, r"\.gz\z", "")


def day_folder(path: Column) -> Column:
    """Return up to three path segments preceding the base name, usually ``YYYY/MM/DD``."""
    path_suffix = F.substring_index(path, "/", -4)
    return F.left(path_suffix, F.length(path_suffix) - F.length(base_name(path)) - 1)


def parse_file_epoch(file_name: Column) -> Column:
    """Parse the epoch from a file name of the form ``<anything>-<digits>``; null if it does not match."""
    digits = F.substring_index(file_name, "-", -1)
    return F.when(
        file_name.contains("-") & digits.rlike(r"^[0-9]{1,18}\z"),
        digits.try_cast("long"),
    )


def output_key(path: Column) -> Column:
    """Return the output key for a log file's records, relative to the target.

    ``data/YYYY/MM/DD/name.gz`` maps to ``YYYY/MM/DD/name.gz``. Keys with any other layout could collide
    with those outputs, so their file names are prefixed with a hash of the full key.
    """
    file_name = base_name(path)
    is_standard_layout = path.rlike(rf"^{LOG_PREFIX}(?:[^/]+/){{3}}[^/]+\.gz\z")
    prefixed_name = F.concat(
        F.sha2(path, 256).substr(1, 16),
        F.lit("."),
        strip_gz_suffix(file_name),
        F.lit(".gz"),
    )
    return F.concat_ws(
        "/",
        day_folder(path),
        F.when(is_standard_layout, file_name).otherwise(prefixed_name),
    )
