"""Base classes and helpers for streaming jobs: query startup, checkpoint recovery and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.session import temporary_settings
from footfall.storage.commits import CommitLog
from footfall.storage.folders import limit_listing_parallelism

POLL_INTERVAL_SECONDS = 1


def for_each_batch(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``write_batch`` on each micro-batch with AQE enabled, since Spark disables it for the stream itself."""

    def write_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            write_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(write_with_aqe)


def start_query(
    writer: DataStreamWriter, checkpoint_location: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query or resume its checkpoint. Without ``trigger_interval``, process the available data and stop."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_location)
        .trigger(**trigger)
        .start()
    )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()


class StreamJob(ABC):
    """A stateful streaming job that stores its checkpoint and output under ``root`` and can be stopped at any time.

    The input stream has the columns of ``table``, and the output conforms to ``schema``.
    """

    table = "page_views"
    output_mode: str
    schema: str

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.progress = f"{root}/progress"
        self.output = CommitLog(spark, f"{root}/output")

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the results committed so far."""

    def finish(self, batch_df: DataFrame) -> DataFrame:
        """Transform one micro-batch of aggregation results into output rows."""
        return batch_df

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the job in the background, running a batch every ``trigger_interval``, such as ``"1 minute"``."""
        writer = for_each_batch(self.aggregate(stream_df), self._write_once).outputMode(
            self.output_mode
        )
        return [start_query(writer, self.progress, trigger_interval)]

    def run(self, stream_df: DataFrame, trigger_interval: str | None = None) -> None:
        """Process all available data and stop or, with a ``trigger_interval``, run until the job fails."""
        with limit_listing_parallelism(self.spark):
            await_queries(self.start(stream_df, trigger_interval))

    def _write_once(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if self.output.has(label):
            # This replayed batch is already committed, but it must still run for Spark to persist its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.output.write(self.finish(batch_df), label)


class WindowedJob(StreamJob):
    """A job that writes each event-time window once, when the watermark has passed its end."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.flushed = CommitLog(spark, f"{root}/flushed")

    @abstractmethod
    def from_state(self, state_df: DataFrame) -> DataFrame:
        """Map the state store's ``key`` and ``value`` columns to the schema of the streaming aggregation."""

    def flush(self) -> None:
        """Write the windows that are still open, reading them from the stopped job's state store.

        The state is not modified. If the job resumes, its newer output supersedes the flushed rows.
        """
        if self.output.finished():
            state_df = self.spark.read.format("statestore").load(self.progress)
            self.flushed.write(self.finish(self.from_state(state_df)), self._position())

    def read(self) -> DataFrame:
        """Read the closed windows and, after a flush, the open ones."""
        closed_df = self.output.read_all(self.schema)
        return (
            closed_df.union(self.flushed.read_latest(self.schema))
            if self.flushed.has(self._position())
            else closed_df
        )

    def _position(self) -> str:
        return f"after-{len(self.output.finished())}"
