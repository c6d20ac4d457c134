"""Streaming jobs restarted between micro-batches produce the same results as the equivalent batch jobs."""

import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from footfall.functions.times import ALLOWED_DELAY, DAY, HOUR
from footfall.streaming.counters import LineQuality, ReportCounts
from footfall.streaming.feeds import read_feed
from footfall.streaming.jobs import await_queries, start_query
from footfall.streaming.windows import (
    DistinctViews,
    HourlyShares,
    Sessions,
    TrendingDomains,
)
from tests.support.compare import assert_rows
from tests.support.rows import (
    MONDAY_EPOCH,
    log_line,
    to_line_rows,
    record_line,
    table,
    view,
)

WATERMARK_ADVANCING_VIEW = view("clock", MONDAY_EPOCH + 9 * DAY, "no-slash")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the feed and runs a new job instance on all available data."""

    def append_and_run(job_class, rows):
        job = job_class(spark, str(tmp_path / "job"))
        table(spark, job.table, rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "feed")
        )
        job.run(read_feed(spark, str(tmp_path / "feed"), job.table))
        return job

    return append_and_run


def simulate_crash_before_commit(checkpoint_dir: str | Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint_dir) / "commits"
    batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
    for name in (
        f"{batch_id}",
        f".{batch_id}.crc",
        f"{batch_id}.crc",
        f".{batch_id}.crc.crc",
    ):
        (commits_dir / name).unlink(missing_ok=True)


def test_line_quality_aggregates_file_split_across_batches(deliver):
    rows = to_line_rows(
        {
            "data/2017/07/03/a.gz": [log_line(), "", log_line(), log_line(agent=None)],
            "b.gz": [log_line()],
        }
    )
    assert_rows(deliver(LineQuality, rows[:2]).read(), [("2017/07/03", 1, 1, 0, 50.0)])
    assert_rows(
        deliver(LineQuality, rows[2:]).read(),
        [("2017/07/03", 2, 1, 1, 50.0), ("", 1, 0, 0, 0.0)],
    )


def test_report_counts_update_each_batch_and_are_idempotent_on_replay(deliver):
    batches = [
        ["ann", "bob", "bob"],
        [],
        ["ann", "cy", "bob"],
        ["dee", "dee", "cy", "cy", "ann"],
        ["eve"],
    ]
    user_counts = Counter()
    for batch_index, users in enumerate(batches):
        lines = [record_line(user, url=f"http://{user[-1]}/x") for user in users]
        job = deliver(ReportCounts, to_line_rows({f"f{batch_index}": [*lines, "{"]}))
        user_counts.update(users)
        expected = [user_counts.total()]
        for counts in (
            user_counts,
            Counter(user[-1] for user in user_counts.elements()),
        ):
            expected += [len(counts), list(counts.values()).count(1)]
        assert_rows(job.read(), [expected])
        if batch_index == 2:
            simulate_crash_before_commit(job.progress)


def test_hourly_shares_are_emitted_after_watermark_passes_window(deliver):
    mobile_agent = (True, "x", None, "Owl")
    untimely_views = [
        view("slow", MONDAY_EPOCH, loaded=MONDAY_EPOCH + ALLOWED_DELAY + 1),
        view("fast", MONDAY_EPOCH + 99 * DAY, loaded=MONDAY_EPOCH),
    ]
    assert (
        deliver(
            HourlyShares,
            [view(), untimely_views[1], view(at=MONDAY_EPOCH + ALLOWED_DELAY - 60)],
        )
        .read()
        .isEmpty()
    )
    job = deliver(
        HourlyShares,
        [
            view(agent=mobile_agent, loaded=MONDAY_EPOCH + ALLOWED_DELAY),
            untimely_views[0],
            WATERMARK_ADVANCING_VIEW,
        ],
    )

    labels_by_report = {
        "browser": ["Fox", "Owl"],
        "os": ["Other", "Not available"],
        "device": ["mobile", "not_mobile"],
    }
    expected = [
        (MONDAY_EPOCH, report, label, 1, 50.0)
        for report, labels in labels_by_report.items()
        for label in labels
    ]
    assert_rows(job.read().where(f"hour_epoch = {MONDAY_EPOCH}"), expected)
    assert_rows(job.read_untimely().select("user_id"), [("slow",), ("fast",)])
    assert job.read().count() == 9
    job.flush()
    assert job.read().count() == 12


def test_query_failure_stops_concurrent_queries(spark, tmp_path):
    def fail_batch(batch_df, batch_id):
        raise ConnectionError

    table(spark, "page_views", [view()]).write.parquet(str(tmp_path / "feed"))
    stream_df = read_feed(spark, str(tmp_path / "feed"), "page_views")
    writers = {
        "healthy": stream_df.writeStream.format("noop"),
        "failing": stream_df.writeStream.foreachBatch(fail_batch),
    }
    queries = [
        start_query(writer, str(tmp_path / name), "1 second")
        for name, writer in writers.items()
    ]
    with pytest.raises(StreamingQueryException, match="ConnectionError"):
        await_queries(queries)
    assert not any(query.isActive for query in queries)


def test_trending_domains_keep_top_five_per_window(deliver):
    deliver(TrendingDomains, [view(url=f"http://{domain}/x") for domain in "gfedcb"])
    job = deliver(TrendingDomains, [view(at=MONDAY_EPOCH + 2 * HOUR, url="http://g/y")])
    job.flush()
    rankings = {-4: "bcdef", -2: "gbcde", 0: "gbcde", 2: "g"}
    expected = [
        (
            MONDAY_EPOCH + hour_offset * HOUR,
            rank,
            domain,
            2 if domain == "g" and hour_offset < 2 else 1,
        )
        for hour_offset, domains in rankings.items()
        for rank, domain in enumerate(domains, start=1)
    ]
    assert_rows(job.read(), expected)


def test_late_view_merges_previously_flushed_sessions(deliver):
    job = deliver(
        Sessions, [view(at=MONDAY_EPOCH + offset) for offset in (0, 3600, 5401)]
    )
    job.flush()
    assert job.read().count() == 3

    job = deliver(
        Sessions,
        [
            view(at=MONDAY_EPOCH + 1800, loaded=MONDAY_EPOCH + DAY),
            WATERMARK_ADVANCING_VIEW,
        ],
    )
    closed_sessions = [
        ("ann", MONDAY_EPOCH, MONDAY_EPOCH + 3600, 3),
        ("ann", MONDAY_EPOCH + 5401, MONDAY_EPOCH + 5401, 1),
    ]
    assert_rows(job.read(), closed_sessions)
    job.flush()
    assert_rows(
        job.read(),
        [
            *closed_sessions,
            ("clock", WATERMARK_ADVANCING_VIEW[2], WATERMARK_ADVANCING_VIEW[2], 1),
        ],
    )


def test_views_are_deduplicated_across_batches_and_replays(deliver):
    job = deliver(
        DistinctViews,
        [view(source="first"), view(source="first"), view("Ann", source="first")],
    )
    simulate_crash_before_commit(job.progress)
    deliver(
        DistinctViews,
        [
            view(source="second"),
            view("bob", MONDAY_EPOCH + ALLOWED_DELAY - 60, source="second"),
        ],
    )
    job = deliver(
        DistinctViews, [view(source="third", loaded=MONDAY_EPOCH + ALLOWED_DELAY)]
    )
    assert_rows(
        job.read().select("user_id", "source_path"),
        [("ann", "first"), ("Ann", "first"), ("bob", "second")],
    )
