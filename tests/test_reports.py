"""Test the seven reports on files on disk against manually calculated results."""

import pytest

from footfall.plans.reports import ReversedRange, run_report
from footfall.plans.requests import _count_per_range, answer_requests
from footfall.plans.sql import REPORT_REQUEST_ANSWERS
from footfall.sources.tables import read_tables
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.plans import measure_shuffle_sizes
from tests.support.rows import to_line_rows, record_line, table, write_file


def record(user, timestamp, url, mobile, browser_family):
    agent = {"mobile": mobile, "browser_family": browser_family, "os_family": "Kite"}
    return record_line(user, timestamp, url, user_agent=agent)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("records")
    lines = [
        record("a", 10, "http://one/x", True, "Fox"),
        record("a", 20, "http://one/y", False, "Fox"),
        f"'{record('b', 20, 'http://one/two/x', False, 'Owl')}'",
        record("c", 30, "no-slash", "Not available", None),
        record("cut", 20, "http://cut/x", True, "Fox")[:-1],
    ]
    write_file(root / "relay-19", lines)
    write_file(root / "relay-5", [record("late", 20, "http://late/x", True, "Fox")])
    return str(root)


@pytest.mark.parametrize(
    ("name", "start", "end", "expected"),
    [
        ("users_total", 10, 30, [(3,)]),
        ("users_total", 20, 20, [(2,)]),
        ("users_total", 31, 40, [(0,)]),
        ("users_unique", 10, 30, [(2,)]),
        ("users_unique", 20, 30, [(3,)]),
        ("domains_total", 10, 30, [(2,)]),
        ("domains_unique", 10, 30, [(1,)]),
        (
            "stats_browser",
            10,
            30,
            [("Fox", 2, 50.0), ("Owl", 1, 25.0), ("Not available", 1, 25.0)],
        ),
        ("stats_browser", 31, 40, []),
        ("stats_os", 10, 30, [("Kite", 4, 100.0)]),
        ("stats_device", 10, 30, [(25.0, 50.0)]),
        ("stats_device", 20, 20, [(0.0, 100.0)]),
        ("stats_device", 31, 40, [(None, None)]),
    ],
)
def test_report(spark, folder, name, start, end, expected):
    assert_rows(
        run_report(spark, folder, name, start, end),
        [(*row, start, end) for row in expected],
    )


def test_file_pruning_by_name_can_be_disabled(spark, folder):
    assert run_report(spark, folder, "users_total", 21, 30).first().n_users == 0
    assert (
        run_report(spark, folder, "users_total", 10, 30, skip_by_name=False)
        .first()
        .n_users
        == 4
    )


def test_domains_can_be_counted_by_host(spark, folder):
    assert (
        run_report(spark, folder, "domains_total", 10, 30, by_host=True)
        .first()
        .n_domains
        == 1
    )


def test_default_bounds(spark, folder):
    assert_rows(
        run_report(spark, folder, "users_total"), [(0, 1_000_000_000, 1_500_000_000)]
    )
    assert_rows(
        run_report(spark, folder, "stats_os"), [("Kite", 5, 100.0, 0, 1_500_000_000)]
    )


def test_bounds_are_compared_as_numbers(spark, folder):
    assert run_report(spark, folder, "users_total", "9", "100").first().n_users == 3
    with pytest.raises(ReversedRange):
        run_report(spark, folder, "users_total", "100", "9")


def test_results_are_independent_of_range_batch_size(spark, sample_tables):
    requests_df, lines_df = read_tables(
        spark, sample_tables, "report_requests", "record_lines"
    )
    results_df = answer_requests(requests_df, lines_df, ranges_per_scan=20)
    assert_matches_sql(results_df, REPORT_REQUEST_ANSWERS, sample_tables)


def test_unmatched_ranges_do_not_inflate_shuffle_size(spark):
    lines_df = table(
        spark,
        "record_lines",
        to_line_rows({"relay-0": [record_line(f"user{n}", n) for n in range(3_000)]}),
    )
    matched = [(0, 99, "users")]
    unmatched = [(-n, -1, "users") for n in range(1, 3_000)] + [
        (n, n + 600, "users") for n in range(5_000, 8_000)
    ]
    baseline_bytes, combined_bytes = (
        sum(map(sum, measure_shuffle_sizes(_count_per_range(lines_df, ranges))))
        for ranges in (matched, matched + unmatched)
    )
    assert combined_bytes < 1.2 * baseline_bytes
    assert _count_per_range(lines_df, matched + unmatched).count() == 100
