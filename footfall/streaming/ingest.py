"""Continuous, exactly-once ingestion of uploaded log files.

Spark's file source would list the whole bucket on one machine, track every file name indefinitely, and still skip
empty or unusually named files. The stream therefore acts only as a timer. Each trigger lists the bucket on the
executors, compares it with the ledger, and sends new or changed files through the same ingest as a scheduled run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.selection import find_pending_files
from footfall.plans.ingest import Ingest
from footfall.streaming.jobs import for_each_batch, await_queries, start_query


def watch_bucket(
    ingest: Ingest, checkpoint_location: str, trigger_interval: str | None = None
) -> None:
    """Ingest new or changed source files every ``trigger_interval``. Without an interval, stop once caught up.

    Files that the ledger records as processed are skipped, so replaying a batch is idempotent.
    """

    def ingest_pending_files(tick_df: DataFrame, batch_id: int) -> None:
        listing = ingest.listing()
        ingest.settle(
            find_pending_files(listing, ingest.ledger.read()).where(
                F.col("reason") != "retry"
            ),
            listing,
        )

    timer_df = ingest.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    await_queries(
        [
            start_query(
                for_each_batch(timer_df, ingest_pending_files),
                checkpoint_location,
                trigger_interval,
            )
        ]
    )
