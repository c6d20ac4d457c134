"""Test tables that are updated in place: the commit log, record store, user summary and compacted records."""

from datetime import date

import pytest

from footfall.functions.times import DAY
from footfall.plans.exchange import CompactedRecordTable
from footfall.plans.reports import ReversedRange
from footfall.plans.store import RecordStore
from footfall.plans.user_summary import UserSummary
from footfall.storage.commits import CommitLog
from tests.support.compare import assert_rows
from tests.support.plans import count_files_read
from tests.support.rows import (
    AGENT_RULES,
    MONDAY_EPOCH,
    to_line_rows,
    record_line,
    table,
    view,
)


def test_uncommitted_writes_are_not_visible(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path / "odd [name] é"))
    assert commit_log.read_latest("id bigint").isEmpty()
    commit_log.write(spark.range(2), "first/one")
    with pytest.raises(ConnectionError), commit_log.open("second") as folder:
        spark.range(10, 20).write.parquet(folder)
        raise ConnectionError
    assert (
        commit_log.has("first/one")
        and not commit_log.has("second")
        and not commit_log.has("first")
    )
    assert_rows(commit_log.read_latest("id bigint"), [(0,), (1,)])

    commit_log.write(spark.range(5, 6))
    assert_rows(commit_log.read_latest("id bigint"), [(5,)])
    assert_rows(commit_log.read_all("id bigint"), [(0,), (1,), (5,)])


def test_reuploaded_file_replaces_only_its_own_records(spark, tmp_path):
    monday_file = "data/2017/07/03/a.gz"
    tuesday_file = "data/2017/07/04/a.gz"
    undated_file = "data/a.gz"
    old_rows = [
        view("old", source=source)
        for source in (
            monday_file,
            monday_file,
            tuesday_file,
            undated_file,
            "data/2017/07/03/b.gz",
        )
    ]
    store = RecordStore.create(
        table(spark, "page_views", old_rows), str(tmp_path / "store")
    )
    new_rows = [
        view("new", source=source)
        for source in (monday_file, undated_file, "data/2017/07/05/a.gz")
    ]

    actions_df = store.replace_files(table(spark, "page_views", new_rows))
    assert_rows(
        actions_df,
        [
            (monday_file, "replaced"),
            (undated_file, "replaced"),
            ("data/2017/07/05/a.gz", "added"),
        ],
    )
    assert len(list(tmp_path.glob("store/*/source_day=2017-07-04"))) == 1
    expected = table(
        spark, "page_views", [*new_rows, old_rows[2], old_rows[4]]
    ).collect()
    assert_rows(store.read(), expected)
    store.replace_files(table(spark, "page_views", new_rows))
    assert_rows(store.read(), expected)
    with pytest.raises(FileExistsError):
        RecordStore.create(table(spark, "page_views", []), str(tmp_path / "store"))


def test_reclassify_updates_only_classification_fields(spark, tmp_path):
    location = (1.0, 2.0, "Onetown", None)
    null_agent_row = view(agent=(True, None, "Kept", None))
    stale_row, updated_row = (
        view(place=location, agent=(mobile, "hoot Pocket", "Other", "O'Owl"))
        for mobile in (None, True)
    )
    store = RecordStore.create(
        table(spark, "page_views", [stale_row, stale_row, null_agent_row]),
        str(tmp_path / "store"),
    )
    rules_df = table(spark, "agent_rules", AGENT_RULES)

    assert_rows(store.reclassify(rules_df), [("mobile", "Not available", "true", 2, 1)])
    assert_rows(
        store.read(),
        table(
            spark, "page_views", [updated_row, updated_row, null_agent_row]
        ).collect(),
    )
    assert store.reclassify(rules_df).isEmpty()


def test_user_summary_merges_late_views_and_ignores_replayed_batch(spark, tmp_path):
    summary = UserSummary(spark, str(tmp_path / "summary"))
    initial_df = table(
        spark,
        "page_views",
        [
            view("ann", MONDAY_EPOCH + 5),
            view("bob", MONDAY_EPOCH + DAY),
            view("cy", -1),
        ],
    )
    late_df = table(
        spark,
        "page_views",
        [view("ann", MONDAY_EPOCH + 2), view("ann", MONDAY_EPOCH + 2)],
    )
    for batch_id, batch_df in (
        ("1", initial_df),
        ("2", late_df),
        ("2", late_df),
        ("3", table(spark, "page_views", [])),
    ):
        summary.merge(batch_df, batch_id)
    assert_rows(
        summary.read(),
        [
            (date(2017, 7, 3), "ann", 3, MONDAY_EPOCH + 2, MONDAY_EPOCH + 5),
            (date(2017, 7, 4), "bob", 1, MONDAY_EPOCH + DAY, MONDAY_EPOCH + DAY),
            (date(1969, 12, 31), "cy", 1, -1, -1),
        ],
    )
    assert_rows(summary.user_counts(date(2017, 7, 3), date(2017, 7, 4)), [(2, 1)])


def test_compaction_partitions_late_records_by_event_day(spark, tmp_path):
    invalid_lines = [
        "",
        record_line()[:-1],
        record_line(timestamp=-1),
        record_line(timestamp=1e15),
    ]
    files = {
        f"relay-{MONDAY_EPOCH}": [
            record_line("ann"),
            record_line("bob", MONDAY_EPOCH + DAY),
            *invalid_lines,
        ],
        f"relay-{MONDAY_EPOCH + 9 * DAY}": [
            record_line("late", MONDAY_EPOCH + DAY - 0.5),
            record_line("cy", MONDAY_EPOCH + 9 * DAY),
        ],
    }
    compacted_table = CompactedRecordTable(spark, str(tmp_path / "compact"))
    for _ in range(2):
        compacted_table.rebuild(table(spark, "record_lines", to_line_rows(files)))
    assert compacted_table.read().count() == 4
    assert_rows(
        compacted_table.read_quarantine().select("line"),
        [(line,) for line in invalid_lines],
    )

    monday_df = compacted_table.read_range(MONDAY_EPOCH, MONDAY_EPOCH + DAY - 1).select(
        "user_id"
    )
    assert_rows(monday_df, [("ann",)])
    assert count_files_read(monday_df) == 1
    assert_rows(
        compacted_table.read_range(MONDAY_EPOCH + 1, MONDAY_EPOCH + DAY).select(
            "user_id"
        ),
        [("late",), ("bob",)],
    )
    with pytest.raises(ReversedRange):
        compacted_table.read_range(2, 1)
