"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from footfall.session import release_unused_memory, temporary_settings
from footfall.storage import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Shuffle files are not needed once a table is written. Spark would otherwise keep them until garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to reliable storage, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that downstream steps get size statistics and column pruning."""
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "table")
    with temporary_settings(spark, SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _table_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from :func:`materialize`. Derived DataFrames can no longer be evaluated.

    This marks the end of a job step, so unused memory left over from planning and collecting is released too.
    """
    for df in dfs:
        filesystem, path = folders.resolve_path(df.sparkSession, _table_folders.pop(df))
        filesystem.delete(path, True)
    for spark in {df.sparkSession for df in dfs}:
        release_unused_memory(spark)
