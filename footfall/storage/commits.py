"""Atomic commits for Parquet tables.

Overwriting a Parquet folder in place loses data if the job fails midway. Instead, each commit is written to a new
numbered subfolder and becomes visible only once its marker file exists. Markers share one folder, so a single
listing finds them all. Nothing is ever deleted, so in-flight readers are unaffected. Each table supports only one
writer at a time.
"""

import posixpath
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.storage import folders

MARKER_FOLDER = "_committed"
COMMIT_NUMBER_DIGITS = 9


@dataclass(frozen=True)
class CommitLog:
    """A log of commits, stored as numbered subfolders of ``root``."""

    spark: SparkSession
    root: str

    def finished(self) -> list[str]:
        """Return the folders of all completed commits, oldest first."""
        return [folder for folder, _ in self.labelled()]

    def labelled(self) -> list[tuple[str, str]]:
        """Return the folder and label of each completed commit, oldest first."""
        markers = folders.glob_paths(
            self.spark, f"{self.root}/{MARKER_FOLDER}", "commit=*"
        )
        marker_parts = (posixpath.basename(marker).partition("-") for marker in markers)
        return [
            (f"{self.root}/{name}", unquote(label)) for name, _, label in marker_parts
        ]

    def has(self, label: str) -> bool:
        """Return whether a commit with this label has completed. Used to detect replayed batches."""
        return bool(
            folders.glob_paths(
                self.spark,
                f"{self.root}/{MARKER_FOLDER}",
                _marker_name("?" * COMMIT_NUMBER_DIGITS, label),
            )
        )

    @contextmanager
    def open(self, label: str = "") -> Iterator[str]:
        """Yield a new folder to write to, and commit it if the block exits without an error."""
        existing_commits = folders.glob_paths(self.spark, self.root, "commit=*")
        commit_number = str(
            int(existing_commits[-1][-COMMIT_NUMBER_DIGITS:]) + 1
            if existing_commits
            else 1
        ).zfill(COMMIT_NUMBER_DIGITS)
        yield f"{self.root}/commit={commit_number}"
        folders.make_marker(
            self.spark,
            f"{self.root}/{MARKER_FOLDER}/{_marker_name(commit_number, label)}",
        )

    def write(self, df: DataFrame, label: str = "") -> None:
        """Write ``df`` as a new commit."""
        with self.open(label) as folder:
            df.write.parquet(folder)

    def read_all(self, schema: StructType | str) -> DataFrame:
        """Read all completed commits, treating the table as an append-only log."""
        return read_parquet_folders(self.spark, schema, self.finished())

    def read_latest(self, schema: StructType | str, subfolder: str = "") -> DataFrame:
        """Read the latest completed commit, treating each commit as a full snapshot."""
        paths = [f"{folder}/{subfolder}" for folder in self.finished()[-1:]]
        existing_paths = [path for path in paths if folders.exists(self.spark, path)]
        return read_parquet_folders(self.spark, schema, existing_paths)


def read_parquet_folders(
    spark: SparkSession,
    schema: StructType | str,
    paths: Collection[str],
    **options: str,
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    if not paths:
        return create_empty_df(spark, schema)
    with folders.limit_listing_parallelism(spark):
        return (
            spark.read.schema(schema)
            .options(**options)
            .parquet(*map(folders.literal, paths))
        )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    return spark.createDataFrame([], schema).limit(0)


def _marker_name(commit_number: str, label: str) -> str:
    return f"commit={commit_number}-{quote(label, safe='')}"


class DatePartitionedTable:
    """A date-partitioned table in which each commit overwrites only the partitions it contains."""

    def __init__(self, spark: SparkSession, root: str, schema: str, partition_col: str):
        self.commits = CommitLog(spark, root)
        self.schema = schema
        self.partition = partition_col

    def read(self) -> DataFrame:
        """Read the latest committed version of each partition."""
        partition_paths = self._current(self._written(f"{self.partition}=*"))
        return read_parquet_folders(
            self.commits.spark, self.schema, partition_paths, basePath=self.commits.root
        ).drop("commit")

    def read_every_version(self) -> DataFrame:
        """Read every version of each partition, including superseded and uncommitted ones."""
        partition_paths = folders.glob_paths(
            self.commits.spark, self.commits.root, f"commit=*/{self.partition}=*"
        )
        return read_parquet_folders(
            self.commits.spark, self.schema, partition_paths, basePath=self.commits.root
        )

    def read_attached(self, name: str, schema: str) -> DataFrame:
        """Read the side output stored under ``name`` across all completed commits."""
        return read_parquet_folders(self.commits.spark, schema, self._written(name))

    def superseded(self) -> list[str]:
        """Return the partition folders superseded by later commits. These may be deleted."""
        partition_paths = self._written(f"{self.partition}=*")
        return sorted(set(partition_paths) - set(self._current(partition_paths)))

    def _written(self, pattern: str) -> list[str]:
        """Return the subfolders of completed commits that match ``pattern``, oldest first."""
        completed_commits = set(map(posixpath.basename, self.commits.finished()))
        paths = folders.glob_paths(
            self.commits.spark, self.commits.root, f"commit=*/{pattern}"
        )
        return [path for path in paths if path.split("/")[-2] in completed_commits]

    @staticmethod
    def _current(partition_paths: list[str]) -> list[str]:
        return list(
            {posixpath.basename(path): path for path in partition_paths}.values()
        )

    def read_days_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions whose dates appear in ``df``. All other partitions are pruned."""
        epoch_days = [
            day
            for (day,) in df.select(F.unix_date(self.partition)).distinct().collect()
        ]
        return self.read().where(F.unix_date(self.partition).isin(epoch_days))

    def replace_days(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the partitions whose dates appear in ``df``. Large partitions are split across tasks."""
        with self.commits.open(label) as folder:
            df.hint("rebalance", self.partition).write.partitionBy(
                self.partition
            ).parquet(folder)

    def take_out(
        self, condition: Column, name: str, summarise: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Delete the rows matching ``condition`` and write their summary under ``name``, in a single commit."""
        current_df = self.read()
        date_col = F.col(self.partition).cast("string")
        affected_dates = [
            date_str
            for (date_str,) in current_df.where(condition)
            .select(date_col)
            .distinct()
            .collect()
        ]
        if not affected_dates:
            return
        affected_df = current_df.where(date_col.isin(affected_dates))
        with self.commits.open() as folder:
            retained_df = affected_df.where(~condition.eqNullSafe(True))
            retained_df.hint("rebalance", self.partition).write.partitionBy(
                self.partition
            ).parquet(folder)
            # An emptied partition still needs a folder, or readers would fall back to its previous version.
            for date_str in affected_dates:
                folders.make_folder(
                    self.commits.spark, f"{folder}/{self.partition}={date_str}"
                )
            summarise(affected_df.where(condition)).write.parquet(f"{folder}/{name}")


def save_table(df: DataFrame, root: str) -> DataFrame:
    """Commit ``df`` as the latest version of the table at ``root`` and read it back."""
    commit_log = CommitLog(df.sparkSession, root)
    commit_log.write(df)
    return commit_log.read_latest(df.schema)
