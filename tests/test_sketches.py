"""Test that each estimate is within its stated error bound of the exact, brute-force count."""

import math
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import combinations, combinations_with_replacement, pairwise

import pytest

from footfall.operators.sql import DECODED_RECORDS
from footfall.sketches import cardinality, frequencies, queries, similarity
from footfall.sources.tables import read_table
from tests.support.brute import load_views, collect_sets_by_key
from tests.support.compare import assert_rows, run_sql
from tests.support.rows import to_line_rows, record_line, table, view


@pytest.fixture(params=["large", "awkward", "empty"])
def tables(request):
    return request.getfixturevalue(f"{request.param}_tables")


def is_within_tolerance(estimate, exact, rel_tol, abs_tol):
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def test_domain_users(spark, tables):
    views = load_views(tables)
    audiences = collect_sets_by_key((v.domain, v.user) for v in views)
    rows = queries.approx_domain_users(spark, tables).collect()
    assert {row.domain: row.n_views for row in rows} == Counter(
        v.domain for v in views if v.domain is not None
    )
    assert all(
        row.est_users >= 1
        and is_within_tolerance(row.est_users, len(audiences[row.domain]), 0.05, 1)
        for row in rows
    )


def test_range_totals(spark, tables):
    views = load_views(tables)
    users = collect_sets_by_key((v.day, v.user) for v in views)
    domains = collect_sets_by_key((v.day, v.domain) for v in views)
    daily_counts = Counter(v.day for v in views)
    rows = queries.approx_range_totals(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == list(
        combinations_with_replacement(sorted(daily_counts), 2)
    )
    for row in rows:
        days = [day for day in daily_counts if row.first_day <= day <= row.last_day]
        assert row.n_views == sum(daily_counts[day] for day in days)
        assert is_within_tolerance(
            row.est_users, len(set().union(*(users[day] for day in days))), 0.05, 2
        )
        assert is_within_tolerance(
            row.est_domains, len(set().union(*(domains[day] for day in days))), 0.05, 2
        )


@pytest.mark.parametrize("sampled_keys", [cardinality.KEY_SAMPLE_SIZE, 3000])
def test_singleton_estimates(spark, tables, sampled_keys):
    views = load_views(tables)
    counts = {
        "users": Counter(v.user for v in views),
        "domains": Counter(v.domain for v in views if "/" in v.url),
    }
    rows = cardinality.estimate_singletons(
        read_table(spark, tables, "page_views"), sampled_keys
    ).collect()
    assert sorted(row.subject for row in rows) == ["domains", "users"]
    for row in rows:
        exact_counts = counts[row.subject]
        tolerance = max(0.03 * len(exact_counts), 2) if exact_counts else 0
        assert abs(row.est_total - len(exact_counts)) <= tolerance
        assert abs(row.est_once - list(exact_counts.values()).count(1)) <= tolerance
        assert 0 <= row.est_once <= row.est_total


def test_browser_share(spark, tables):
    statement = f"WITH {DECODED_RECORDS} SELECT coalesce(browser_family, 'Not available') FROM records"
    counts = Counter(family for (family,) in run_sql(statement, tables)[1])
    exact_shares = {family: 100 * n / counts.total() for family, n in counts.items()}
    shares = dict(queries.approx_browser_share(spark, tables).collect())
    assert (
        {family for family, share in exact_shares.items() if share >= 1}
        <= shares.keys()
        <= exact_shares.keys()
    )
    assert all(
        abs(share - exact_shares[family]) <= 1.5 for family, share in shares.items()
    )
    assert sum(shares.values()) == pytest.approx(100 if exact_shares else 0)


def test_browser_sample_is_independent_of_partitioning(spark, sample_tables):
    lines_df = read_table(spark, sample_tables, "record_lines")
    shares = [
        dict(frequencies.estimate_browser_share(df, 500).collect())
        for df in (lines_df, lines_df.repartition(5))
    ]
    assert (
        shares[0]
        == shares[1]
        != dict(frequencies.estimate_browser_share(lines_df).collect())
    )


def test_browser_sample_grows_when_most_lines_are_invalid(spark):
    lines = [""] * 3000 + [record_line(user_agent={"browser_family": "Fox"})]
    shares_df = frequencies.estimate_browser_share(
        table(spark, "record_lines", to_line_rows({"f": lines})), 20
    )
    assert dict(shares_df.collect()) == {"Fox": 100.0}


def test_heavy_hitter_urls(spark, tables):
    counts = Counter(v.url for v in load_views(tables))
    total = counts.total()
    rows = queries.approx_heavy_urls(spark, tables).collect()
    assert {url for url, n in counts.items() if n >= total / 1000} <= {
        row.url for row in rows
    }
    for row in rows:
        assert counts[row.url] >= total / 2000 and row.total_views == total
        assert abs(row.est_views - counts[row.url]) <= math.ceil(total / 2000)


def test_heavy_hitter_urls_with_empty_merge_partitions(spark, no_coalescing):
    assert_rows(
        frequencies.find_heavy_hitter_urls(
            table(spark, "page_views", [view(url="a")] * 2)
        ),
        [("a", 2, 2)],
    )


def test_gap_quantiles(spark, tables):
    gaps_by_day = defaultdict(list)
    for epochs in collect_sets_by_key(
        (v.user, v.epoch) for v in load_views(tables)
    ).values():
        for prev_epoch, epoch in pairwise(sorted(epochs)):
            gaps_by_day[datetime.fromtimestamp(epoch, UTC).date()].append(
                epoch - prev_epoch
            )
    rows = queries.approx_gap_quantiles(spark, tables).collect()
    assert {row.event_day: row.n_gaps for row in rows} == {
        day: len(gaps) for day, gaps in gaps_by_day.items()
    }
    for row in rows:
        gaps = gaps_by_day[row.event_day]
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in frequencies.GAP_QUANTILES.items():
            assert row[name] in gaps
            assert sum(gap < row[name] for gap in gaps) <= (quantile + 0.01) * len(gaps)
            assert sum(gap <= row[name] for gap in gaps) >= math.floor(
                (quantile - 0.01) * len(gaps)
            )


def test_similar_domains(spark, tables):
    audiences = collect_sets_by_key((v.domain, v.user) for v in load_views(tables))
    eligible_domains = sorted(
        domain for domain, users in audiences.items() if len(users) >= 10
    )
    exact_jaccard = {}
    for a, b in combinations(eligible_domains, 2):
        intersection_size = len(audiences[a] & audiences[b])
        exact_jaccard[a, b] = intersection_size / (
            len(audiences[a]) + len(audiences[b]) - intersection_size
        )
    rows = queries.approx_similar_domains(spark, tables).collect()
    estimates = {row[:2]: row.est_similarity for row in rows}
    similar_pairs = [pair for pair, jaccard in exact_jaccard.items() if jaccard >= 0.5]
    assert len(estimates) == len(rows)
    assert sum(pair in estimates for pair in similar_pairs) >= math.floor(
        0.9 * len(similar_pairs)
    )
    assert all(
        exact_jaccard[pair] >= 0.3 and abs(estimate - exact_jaccard[pair]) <= 0.15
        for pair, estimate in estimates.items()
    )


def test_finds_pairs_exactly_at_similarity_threshold(spark):
    rows = [
        view(f"{pair}-{user}", url=f"http://{pair}{side}/x")
        for pair in range(100)
        for side, users in (("a", range(12)), ("b", range(4, 16)))
        for user in users
    ]
    similar_pairs = similarity.find_similar_domains(
        table(spark, "page_views", rows)
    ).collect()
    assert len(similar_pairs) == 100 and {
        row.est_similarity for row in similar_pairs
    } == {0.5}


@pytest.mark.parametrize("n_domains", [1_000, 4_000])
def test_crawlers_shared_by_all_domains_generate_no_candidates(spark, n_domains):
    domain_users = [
        (f"d{n}", user)
        for n in range(n_domains)
        for user in (*range(-5, 0), *range(10 * n, 10 * n + 10))
    ]
    assert similarity.generate_candidate_pairs(
        spark.createDataFrame(domain_users, "domain string, user bigint")
    ).isEmpty()


def test_candidates_include_all_pairs_meeting_similarity_threshold(spark):
    rng = random.Random(2)
    audiences = {
        f"d{n:03}": set(rng.sample(range(24), rng.randrange(3, 20))) for n in range(150)
    }
    domain_users = [
        (domain, user) for domain, users in audiences.items() for user in users
    ]
    candidates = similarity.generate_candidate_pairs(
        spark.createDataFrame(domain_users, "domain string, user bigint")
    ).collect()
    pairs = combinations(audiences.items(), 2)
    assert {
        (a, b)
        for (a, users_a), (b, users_b) in pairs
        if 2 * len(users_a & users_b) >= len(users_a | users_b)
    } <= set(candidates)


def test_pairs_all_identical_audiences_when_bucket_is_tiled(spark):
    rows = [(f"d{n:02}", user) for n in range(30) for user in range(50)]
    domain_users_df = spark.createDataFrame(rows, "domain string, user bigint")
    pairs = similarity.generate_candidate_pairs(
        domain_users_df, domains_per_tile=4
    ).collect()
    assert sorted(pairs) == list(combinations([f"d{n:02}" for n in range(30)], 2))


def test_pairs_domains_with_identical_and_similar_audiences(spark):
    audiences = (
        {name: range(20) for name in "ace"}
        | {name: range(5, 25) for name in "bd"}
        | {"f": range(90, 110)}
    )
    rows = [
        view(str(user), url=f"http://{name}/x")
        for name, users in audiences.items()
        for user in users
    ]
    expected = [
        (a, b, 1.0 if audiences[a] == audiences[b] else 0.6)
        for a, b in combinations("abcde", 2)
    ]
    assert_rows(
        similarity.find_similar_domains(table(spark, "page_views", rows)), expected
    )
