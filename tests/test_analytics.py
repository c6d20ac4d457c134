"""Test analytics and data retention against hand-computed results. All IDs and log lines are synthetic."""

from datetime import date

from pyspark.sql import functions as F

from footfall.analytics import collectors, funnels, journeys
from footfall.functions.times import DAY, HOUR
from footfall.plans.store import RecordStore
from tests.support.compare import assert_rows
from tests.support.rows import MONDAY_EPOCH, log_line, to_line_rows, table, view


def test_finds_upload_gaps_for_paused_and_stopped_collectors(spark):
    hours_by_collector = {
        "steady": range(49),
        "pausing": [*range(10), *range(13, 49)],
        "dead": range(6),
        "once": [40],
    }
    uploads = [
        (name, MONDAY_EPOCH + HOUR * hour)
        for name, hours in hours_by_collector.items()
        for hour in hours
    ]
    listing = table(
        spark,
        "bucket_objects",
        [(f"data/x/{name}-{epoch}.gz", epoch + HOUR, 1) for name, epoch in uploads],
    )
    assert_rows(
        collectors.find_upload_gaps(listing, table(spark, "ingest_ledger", [])),
        [
            ("pausing", MONDAY_EPOCH + 9 * HOUR, MONDAY_EPOCH + 13 * HOUR, HOUR, 3),
            ("dead", MONDAY_EPOCH + 5 * HOUR, None, HOUR, 42),
            ("once", MONDAY_EPOCH + 40 * HOUR, None, HOUR, 7),
        ],
    )


def test_computes_collector_health(spark):
    on_time_line, future_line, stale_line = (
        log_line(day, "00:00:00") for day in ("2017-07-03", "2017-07-04", "2017-06-30")
    )
    files = {
        "data/a-1.gz": [on_time_line, future_line, stale_line, "noise"],
        "data/a-2.gz": [log_line(agent=None)],
        "data/b-1.gz": [],
    }
    listing = table(
        spark, "bucket_objects", [(path, MONDAY_EPOCH, 1) for path in files]
    )
    health = collectors.compute_collector_health(
        listing, table(spark, "log_lines", to_line_rows(files))
    )
    assert_rows(health, [("a", 2, 1, 5, 40.0, 1, 1), ("b", 1, 1, 0, None, 0, 0)])


def test_counts_concurrent_sessions(spark):
    offsets_by_user = {
        "ann": [100, 200],
        "bob": [200, 1900, 3700],
        "cy": [201],
        "di": [3701],
    }
    views = table(
        spark,
        "page_views",
        [
            view(user, MONDAY_EPOCH + offset)
            for user, offsets in offsets_by_user.items()
            for offset in offsets
        ],
    )
    expected = [
        (MONDAY_EPOCH, 3, 2, MONDAY_EPOCH + 200),
        (MONDAY_EPOCH + HOUR, 2, 1, MONDAY_EPOCH + HOUR),
    ]
    assert_rows(journeys.count_concurrent_sessions(views), expected)


def test_funnel_steps_must_occur_in_order_within_conversion_window(spark):
    visits_by_user = {
        "just in time": [("a", 1799), ("b", 1800), ("c", 3599)],
        "too slow": [("a", 0), ("b", 5), ("c", 1801)],
        "same second": [("a", 0), ("b", 0), ("c", 1)],
        "starts again": [("a", 0), ("b", 10), ("a", 1000), ("c", 1900)],
    }
    rows = [
        view(user, MONDAY_EPOCH + offset, f"http://shop/{page}")
        for user, visits in visits_by_user.items()
        for page, offset in visits
    ]
    funnels_df = funnels.compute_page_funnels(
        table(spark, "page_views", [*rows, view(url="http://small/a")])
    )
    assert_rows(
        funnels_df.drop("url"),
        [("shop", 1, 4, 100.0), ("shop", 2, 3, 75.0), ("shop", 3, 1, 25.0)],
    )


def test_expire_removes_whole_days_and_archives_late_arriving_views(spark, tmp_path):
    old_view = view(at=MONDAY_EPOCH - DAY, source="data/2017/07/02/a.gz")
    store = RecordStore.create(
        table(spark, "page_views", [old_view, view(at=MONDAY_EPOCH - 1), view()]),
        str(tmp_path),
    )
    store.expire(date(2017, 7, 3))
    assert len(store.table.superseded()) == 2
    store.add(table(spark, "page_views", [old_view]))
    for _ in range(2):
        store.expire(date(2017, 7, 3))
    assert_rows(store.read().select(F.unix_seconds("event_time")), [(MONDAY_EPOCH,)])
    counts = store.daily_shares().select(F.day("event_day"), "n_archived", "n_raw")
    assert_rows(counts, [(2, 3, 0), (3, 0, 1)])
