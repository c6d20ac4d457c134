"""The typed store of enriched records and its maintenance jobs."""

from datetime import date
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.labels import agent_labels, or_not_available, percent
from footfall.functions.paths import day_folder
from footfall.functions.times import event_day, day_start_epoch
from footfall.operators.agents import CLASS_COLUMNS, AgentRules, classify_agents
from footfall.operators.enrichment import enrich, user_agent_struct
from footfall.operators.joins import join_skewed
from footfall.operators.record_json import decode_records
from footfall.operators.validation import filter_valid_files, filter_valid_lines
from footfall.plans.ingest import FILES_PER_BATCH
from footfall.sources.tables import get_store_table
from footfall.sources.text_files import read_files, gzip_partition_sizing
from footfall.storage.commits import CommitLog, create_empty_df
from footfall.storage.scratch import materialize

# Fallback partition for files whose folder name is not a valid date.
DEFAULT_SOURCE_DAY = "1970-01-01"
ARCHIVE = "archive"
ARCHIVE_KEYS = ("event_day", "browser_family", "os_family", "device")
ARCHIVE_SCHEMA = (
    "event_day date, browser_family string, os_family string, device string, n bigint"
)


def build_store_records(
    files: DataFrame, lines: DataFrame, geo_blocks: DataFrame, agent_rules: AgentRules
) -> DataFrame:
    """Enrich the valid lines of the ``files`` that pass validation and project them to the store schema."""
    accepted_lines = join_skewed(
        lines,
        materialize(filter_valid_files(files, lines).select("path")),
        ["path"],
        "left_semi",
    )
    return _to_page_views(
        enrich(filter_valid_lines(accepted_lines), geo_blocks, agent_rules)
    )


def _to_page_views(records: DataFrame) -> DataFrame:
    return records.select(
        "user_id",
        "url",
        F.timestamp_seconds("event_epoch").alias("event_time"),
        "location",
        "user_agent",
        F.col("path").alias("source_path"),
        F.date_trunc("second", F.current_timestamp()).alias("loaded_at"),
    )


def _with_source_day(records: DataFrame) -> DataFrame:
    date_str = F.regexp_extract(
        day_folder(F.col("source_path")), r"^[12][0-9]{3}/[0-9]{2}/[0-9]{2}\z", 0
    )
    day = F.replace(date_str, F.lit("/"), F.lit("-")).try_cast("date")
    return records.withColumn(
        "source_day", F.coalesce(day, F.lit(DEFAULT_SOURCE_DAY).cast("date"))
    )


def _daily_counts(views: DataFrame) -> DataFrame:
    return (
        views.groupBy(event_day(), *agent_labels().values())
        .count()
        .toDF(*ARCHIVE_KEYS, "n")
    )


class RecordStore:
    """Page views partitioned by their source file's date folder, so each file maps to a single partition."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = get_store_table(spark, root)
        self.loads = CommitLog(spark, f"{root}/loads")

    @classmethod
    def create(cls, views: DataFrame, root: str) -> "RecordStore":
        """Create a store from the given page views."""
        store = cls(views.sparkSession, root)
        if store.table.commits.finished():
            raise FileExistsError(f"there is already a store at {root}")
        store.table.replace_days(_with_source_day(views))
        return store

    def read(self) -> DataFrame:
        """Return all stored page views."""
        return self.table.read().drop("source_day")

    def add(self, views: DataFrame) -> None:
        """Atomically append page views to the store."""
        incoming = _with_source_day(views)
        self.table.replace_days(self.table.read_days_of(incoming).unionByName(incoming))

    def expire(self, cutoff: date) -> None:
        """Delete views before the UTC date ``cutoff`` and archive them as anonymous daily counts.

        Both changes are committed atomically, so this is safe to rerun or resume. Expired views remain in older table
        versions until the folders listed by ``table.superseded()`` are deleted.
        """
        is_expired = F.col("event_time") < F.timestamp_seconds(
            F.lit(day_start_epoch(cutoff))
        )
        self.table.take_out(is_expired, ARCHIVE, _daily_counts)

    def daily_shares(self) -> DataFrame:
        """Return daily view counts and shares by browser, OS and device, across archived and stored views."""
        archived = self.table.read_attached(ARCHIVE, ARCHIVE_SCHEMA).withColumnRenamed(
            "n", "n_archived"
        )
        raw = _daily_counts(self.read()).withColumnRenamed("n", "n_raw")
        n_views = F.col("n_archived") + F.col("n_raw")
        return (
            archived.unionByName(raw, allowMissingColumns=True)
            .groupBy(*ARCHIVE_KEYS)
            .agg(
                *(
                    F.zeroifnull(F.sum(name)).alias(name)
                    for name in ("n_archived", "n_raw")
                )
            )
            .withColumn(
                "share_pct",
                percent(n_views, F.sum(n_views).over(Window.partitionBy("event_day"))),
            )
        )

    def replace_files(self, records: DataFrame) -> DataFrame:
        """Atomically upsert ``records`` by source file, replacing all existing rows from those files.

        Only the affected date partitions are rewritten. Returns each ``source_path`` with its ``action``:
        ``replaced`` or ``added``.
        """
        incoming = materialize(_with_source_day(records))
        existing = self.table.read_days_of(incoming)
        existing_paths = (
            existing.select("source_path")
            .distinct()
            .withColumn("action", F.lit("replaced"))
        )
        actions = materialize(
            incoming.select("source_path")
            .distinct()
            .join(existing_paths, "source_path", "left")
            .fillna({"action": "added"})
        )
        unchanged = join_skewed(existing, actions, ["source_path"], "left_anti")
        self.table.replace_days(unchanged.unionByName(incoming))
        return actions

    def load_published(self, entries: DataFrame, target: str) -> DataFrame:
        """Incrementally load the files published to ``target``, based on the ingest ledger ``entries``.

        The last loaded run ID is committed at the end, so a failed load can simply be retried. Returns the actions in
        the same format as :meth:`replace_files`.
        """
        spark = entries.sparkSession
        last_run_id = (
            self.loads.read_latest("run_id bigint")
            .agg(F.zeroifnull(F.max("run_id")))
            .scalar()
        )
        published = entries.where(
            F.col("output").isNotNull() & (F.col("run_id") > last_run_id)
        )
        files = materialize(
            published.groupBy("path", "output").agg(F.max("run_id").alias("run_id"))
        )
        actions = []
        for outputs in batched(
            (file.output for file in files.toLocalIterator()), FILES_PER_BATCH
        ):
            lines = read_files(spark, target, outputs).select(
                F.col("path").alias("output"), "line"
            )
            records = join_skewed(
                decode_records(lines, keep_apostrophes=True), files, ["output"]
            )
            with gzip_partition_sizing(spark):
                actions.append(self.replace_files(_to_page_views(records)))
        if not actions:
            return create_empty_df(spark, "source_path string, action string")
        self.loads.write(files.agg(F.max("run_id").alias("run_id")))
        return reduce(DataFrame.union, actions)

    def reclassify(self, agent_rules: AgentRules) -> DataFrame:
        """Reclassify all stored records and return the changes from :func:`summarize_class_changes`."""
        snapshot = self.table.read()
        self.table.replace_days(reclassify_views(snapshot, agent_rules))
        return summarize_class_changes(snapshot, agent_rules)


def reclassify_views(views: DataFrame, agent_rules: AgentRules) -> DataFrame:
    """Reclassify user agents with the given rules. Views with a null user agent string are unchanged."""
    classified = classify_agents(
        views.withColumn("agent", F.col("user_agent.string")), agent_rules
    )
    user_agent = F.when(F.col("agent").isNull(), F.col("user_agent")).otherwise(
        user_agent_struct()
    )
    return classified.withColumn("user_agent", user_agent).select(views.columns)


def summarize_class_changes(views: DataFrame, agent_rules: AgentRules) -> DataFrame:
    """Count the views and distinct user agents that the rules reclassify, by field, old value and new value."""
    agent_counts = (
        views.groupBy(
            F.col("user_agent.string").alias("agent"),
            *[
                F.col(f"user_agent.{name}").alias(f"old_{name}")
                for name in CLASS_COLUMNS
            ],
        )
        .agg(F.count("*").alias("n"))
        .where(F.col("agent").isNotNull())
    )
    field_comparisons = [
        F.struct(
            F.lit(name).alias("field_name"),
            or_not_available(F.col(f"old_{name}").cast("string")).alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in CLASS_COLUMNS
    ]
    return (
        classify_agents(agent_counts, agent_rules)
        .select("agent", "n", F.inline(F.array(*field_comparisons)))
        .where(F.col("old_value") != F.col("new_value"))
        .groupBy("field_name", "old_value", "new_value")
        .agg(F.sum("n").alias("n_views"), F.count_distinct("agent").alias("n_agents"))
    )


def summarize_by_source(views: DataFrame, actions: DataFrame) -> DataFrame:
    """Return metrics for each source file, with its action in the last merge (``kept`` if unchanged)."""
    metrics = views.groupBy("source_path").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("user_id").alias("n_users"),
        F.count("location.latitude").alias("n_located"),
        F.count_if("user_agent.mobile").alias("n_mobile"),
        F.max(F.unix_seconds("event_time")).alias("last_epoch"),
    )
    summary = metrics.join(actions, "source_path", "left").fillna({"action": "kept"})
    return summary.select("source_path", "action", *metrics.columns[1:])
