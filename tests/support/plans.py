"""Helpers for inspecting Spark query plans and execution metrics."""

import io
from collections.abc import Iterator
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

from footfall.storage.scratch import materialize


def get_plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """Return the ``explain`` output. After ``collect``, this is the final adaptive plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def count_files_read(df: DataFrame) -> int:
    """Return the number of files read. ``df`` must already be collected and have a single scan and no shuffles."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )


def measure_shuffle_sizes(df: DataFrame) -> list[list[int]]:
    """Execute a DataFrame and return the partition sizes, in bytes, of each shuffle."""

    def iter_shuffle_sizes(node) -> Iterator[list[int]]:
        if node.nodeName() == "ShuffleQueryStage":
            yield list(node.mapStats().get().bytesByPartitionId())
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_sizes(node.plan())
        for index in range(node.children().size()):
            yield from iter_shuffle_sizes(node.children().apply(index))

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return list(iter_shuffle_sizes(execution.executedPlan().executedPlan()))


def record_shuffles(monkeypatch, module) -> list[int]:
    """Patch ``module.materialize`` to append each DataFrame's total shuffle bytes to the returned list."""
    shuffle_bytes = []

    def materialize_spy(df: DataFrame) -> DataFrame:
        shuffle_bytes.append(sum(map(sum, measure_shuffle_sizes(df))))
        return materialize(df)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return shuffle_bytes
