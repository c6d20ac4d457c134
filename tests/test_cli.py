"""End-to-end CLI tests, from raw input files to query results."""

import json
from pathlib import Path

import pytest

from footfall.cli import main
from tests.support.rows import MONDAY_EPOCH, table, view


@pytest.fixture
def footfall(spark, capsys):
    def run_cli(*args, **options):
        main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


def test_count_users_merge_is_idempotent(spark, footfall, tmp_path):
    table(spark, "page_views", [view("ann"), view("ann"), view("bob")]).write.parquet(
        str(tmp_path / "monday")
    )
    date_range = {"first_day": "2017-07-03", "last_day": "2017-07-03"}
    for _ in range(2):
        counts = footfall(
            "count-users",
            summary=tmp_path / "summary",
            merge=tmp_path / "monday",
            **date_range,
        )
        assert counts == [{"n_users": 2, "n_once": 1}]


def test_query_writes_parquet_output(spark, footfall, sample_tables, tmp_path):
    assert (
        footfall(
            "query", "high_water_mark", tables=sample_tables, output=tmp_path / "out"
        )
        == []
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "old_mark",
        "new_mark",
        "n_new",
        "n_missed",
    ]


def test_stream_flush_emits_open_sessions(spark, footfall, tmp_path):
    table(spark, "page_views", [view()]).write.parquet(str(tmp_path / "feed"))
    sessions = footfall(
        "stream",
        "sessions",
        "--flush",
        feed=tmp_path / "feed",
        state=tmp_path / "state",
    )
    assert sessions == [
        {
            "user_id": "ann",
            "start_epoch": MONDAY_EPOCH,
            "end_epoch": MONDAY_EPOCH,
            "n_views": 1,
        }
    ]


def test_start_after_end_is_a_usage_error(footfall, tmp_path, capsys):
    with pytest.raises(SystemExit):
        footfall("report", "stats_os", records=tmp_path, start=100, end=9)
    assert "lies after" in capsys.readouterr().err
