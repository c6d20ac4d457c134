"""Test that the models outperform their baselines on holdout data without data leakage."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.functions.times import DAY, HOUR, WEEK, event_epoch, day_start_epoch
from footfall.models import (
    agent_families,
    classifiers,
    clusters,
    forecast,
    queries,
    recommendations,
    robots,
)
from footfall.operators.sql import JUDGED_LINES, LOGGED_AGENTS
from footfall.sources.tables import read_table
from tests.support.brute import load_views, collect_sets_by_key
from tests.support.compare import assert_rows, run_sql
from tests.support.rows import AGENT_RULES, MONDAY_EPOCH, table, view

HOLDOUT_CUTOFF = day_start_epoch(queries.WEEK_HELD_OUT_FROM)


@pytest.fixture(params=["sample", "large"])
def real_tables(request):
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def sample_views(spark, sample_tables):
    return read_table(spark, sample_tables, "page_views")


def test_clusters_cover_every_location(spark, tables):
    location_counts = Counter((v.latitude, v.longitude) for v in load_views(tables))
    expected = {
        loc: n
        for loc, n in location_counts.items()
        if None not in loc and abs(loc[0]) <= 90 and abs(loc[1]) <= 180
    }
    rows = queries.location_clusters(spark, tables).collect()
    assert {row[:2]: row.n_views for row in rows} == expected
    assert {row.cluster_id for row in rows} == set(range(min(12, len(expected))))


def test_clusters_have_low_inertia(spark, real_tables):
    latitude, longitude, weight, cluster = np.array(
        queries.location_clusters(spark, real_tables).collect()
    ).T
    lat_rad, lon_rad, cluster = (
        np.radians(latitude),
        np.radians(longitude),
        cluster.astype(int),
    )
    points = np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )
    centroids = np.array(
        [
            np.average(points[cluster == k], axis=0, weights=weight[cluster == k])
            for k in range(12)
        ]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    single_cluster_cost = weight @ (
        (points - np.average(points, axis=0, weights=weight)) ** 2
    ).sum(axis=1)
    assert (
        weight @ squared_distances[np.arange(len(points)), cluster]
        <= 0.12 * single_cluster_cost
    )
    assert (
        weight[squared_distances.argmin(axis=1) == cluster].sum() >= 0.98 * weight.sum()
    )


def test_no_empty_clusters_for_nearby_locations_with_skewed_weights(spark):
    rows = [view(place=(50 + i / 1000, 8.0, None, None)) for i in range(13)]
    clustered_df = clusters.cluster_locations(
        table(spark, "page_views", rows + rows[:1] * 5000)
    )
    assert {row.cluster_id for row in clustered_df.collect()} == set(range(12))


def test_single_location_yields_single_cluster(spark):
    clustered_df = clusters.cluster_locations(
        table(spark, "page_views", [view(place=(1.0, 2.0, None, None))])
    )
    assert_rows(clustered_df, [(1.0, 2.0, 1, 0)])


def test_mobile_classifier_assigns_labels_and_splits(spark, tables):
    views_by_agent = defaultdict(list)
    for v in load_views(tables):
        views_by_agent[v.agent].append(v)
    views_by_agent.pop(None, None)
    expected = []
    for agent, views in views_by_agent.items():
        flag_counts = Counter(v.mobile for v in views)
        label = (
            flag_counts[True] > flag_counts[False]
            if flag_counts[True] + flag_counts[False]
            else None
        )
        seen_before_cutoff = min(v.epoch for v in views) < day_start_epoch(
            queries.AGENTS_HELD_OUT_FROM
        )
        expected.append(
            (
                agent,
                label,
                (
                    "unlabelled"
                    if label is None
                    else "train" if seen_before_cutoff else "test"
                ),
            )
        )
    scored_df = queries.mobile_classifier(spark, tables)
    assert_rows(scored_df.select("agent", "label", "split"), expected)
    assert all(
        0 <= row.p_mobile <= 1 and row.predicted == (row.p_mobile >= 0.5)
        for row in scored_df.collect()
    )


def test_mobile_classifier_is_accurate_without_label_leakage(spark, large_tables):
    scored_df = queries.mobile_classifier(spark, large_tables)
    test_rows = {row.agent: row for row in scored_df.where("split = 'test'").collect()}
    assert len(test_rows) >= 100
    assert np.mean([row.predicted == row.label for row in test_rows.values()]) >= 0.93

    flipped_label = F.col("user_agent.mobile") != F.col("user_agent.string").isin(
        list(test_rows)
    )
    views_df = read_table(spark, large_tables, "page_views")
    views_df = views_df.withColumn(
        "user_agent", F.col("user_agent").withField("mobile", flipped_label)
    )
    rescored_df = classifiers.predict_mobile_agents(
        views_df, day_start_epoch(queries.AGENTS_HELD_OUT_FROM)
    ).where("split = 'test'")
    assert_rows(
        rescored_df.select("agent", "label", "p_mobile"),
        [(a, not r.label, r.p_mobile) for a, r in test_rows.items()],
    )


def test_return_prediction_covers_users_seen_before_cutoff(spark, tables):
    views = load_views(tables)
    holdout_users = {
        v.user for v in views if HOLDOUT_CUTOFF <= v.epoch < HOLDOUT_CUTOFF + WEEK
    }
    history_counts = Counter(v.user for v in views if v.epoch < HOLDOUT_CUTOFF)
    predictions_df = queries.return_prediction(spark, tables)
    assert_rows(
        predictions_df.drop("p_return"),
        [(user, n, user in holdout_users) for user, n in history_counts.items()],
    )
    assert all(0 <= row.p_return <= 1 for row in predictions_df.collect())


def test_return_prediction_meets_auc_threshold(spark, real_tables):
    users = pd.DataFrame(
        row.asDict() for row in queries.return_prediction(spark, real_tables).collect()
    )
    positives = users.returned.sum()
    negatives = (~users.returned).sum()
    rank_sum = users.p_return.rank()[users.returned].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.85


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (classifiers.return_prediction, ["returned"]),
        (forecast.traffic_forecast, ["actual_views"]),
        (recommendations.recommend_domains, []),
    ],
)
def test_holdout_data_does_not_affect_predictions(sample_views, model, outcome):
    history_df = sample_views.where(event_epoch() < HOLDOUT_CUTOFF).repartition(3)
    assert_rows(
        model(history_df, HOLDOUT_CUTOFF).drop(*outcome),
        model(sample_views, HOLDOUT_CUTOFF).drop(*outcome).collect(),
    )


def test_recommends_up_to_ten_unvisited_domains_per_user(spark, tables):
    visited = collect_sets_by_key(
        (v.user, v.domain) for v in load_views(tables) if v.epoch < HOLDOUT_CUTOFF
    )
    known_domains = set().union(*visited.values())
    recommendations_by_user = defaultdict(list)
    for row in sorted(queries.domain_recommendations(spark, tables).collect()):
        recommendations_by_user[row.user_id].append(row)
    assert recommendations_by_user.keys() <= visited.keys()
    for user, seen_domains in visited.items():
        rows = recommendations_by_user[user]
        assert [row.place for row in rows] == list(
            range(1, min(10, len(known_domains - seen_domains)) + 1)
        )
        assert len(
            {row.domain for row in rows} & (known_domains - seen_domains)
        ) == len(rows)
        scores = [row.score for row in rows]
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )


def test_recommendations_outperform_popularity_baseline(spark, real_tables):
    views = load_views(real_tables)
    visited = collect_sets_by_key(
        (v.user, v.domain) for v in views if v.epoch < HOLDOUT_CUTOFF
    )
    user_counts = Counter(domain for domains in visited.values() for domain in domains)
    popular_domains = sorted(
        user_counts, key=lambda domain: (-user_counts[domain], domain)
    )
    holdout_visits = collect_sets_by_key(
        (v.user, v.domain)
        for v in views
        if v.user in visited
        and v.domain in user_counts
        and v.domain not in visited[v.user]
    )
    recommended = collect_sets_by_key(
        (row.user_id, row.domain)
        for row in queries.domain_recommendations(spark, real_tables).collect()
    )
    hits = sum(
        bool(new_domains & recommended[user])
        for user, new_domains in holdout_visits.items()
    )
    baseline_hits = sum(
        bool(
            new_domains
            & set([d for d in popular_domains if d not in visited[user]][:10])
        )
        for user, new_domains in holdout_visits.items()
    )
    assert len(holdout_visits) >= 100 and hits > 1.15 * baseline_hits


def test_forecast_covers_every_country_and_hour(spark, tables):
    views = load_views(tables)
    actual = Counter((v.country, v.epoch // HOUR * HOUR) for v in views)
    countries = {v.country for v in views if v.epoch < HOLDOUT_CUTOFF}
    hours = range(HOLDOUT_CUTOFF, HOLDOUT_CUTOFF + WEEK, HOUR)
    forecast_df = queries.traffic_forecast(spark, tables)
    assert_rows(
        forecast_df.drop("forecast_views"),
        [(c, hour, actual[c, hour]) for c in countries for hour in hours],
    )
    assert all(0 <= row.forecast_views < math.inf for row in forecast_df.collect())


def test_forecast_outperforms_seasonal_naive_baseline(spark, real_tables):
    actual = Counter(
        (v.country, v.epoch // HOUR * HOUR) for v in load_views(real_tables)
    )
    rows = queries.traffic_forecast(spark, real_tables).collect()
    forecast_error = sum((row.forecast_views - row.actual_views) ** 2 for row in rows)
    baseline_error = sum(
        (actual[row.country, row.hour_epoch - WEEK] - row.actual_views) ** 2
        for row in rows
    )
    assert forecast_error < 0.9 * baseline_error


def test_detects_robots_injected_into_real_traffic(spark, sample_views):
    crawler_views = [
        view("crawler", MONDAY_EPOCH + i, f"http://site{i}/x") for i in range(300)
    ]
    poller_views = [
        view("poller", MONDAY_EPOCH + 600 * i) for i in range(3 * DAY // 600)
    ]
    views_df = sample_views.unionByName(
        table(spark, "page_views", crawler_views + poller_views)
    )
    scored_df = robots.compute_robot_scores(views_df)
    scores = {row.user_id: row for row in scored_df.collect()}
    flagged = [row for row in scores.values() if row.is_robot]
    assert (
        scores["crawler"].is_robot
        and scores["poller"].is_robot
        and not scores[robots.OPT_OUT_ID].is_robot
    )
    assert scores["crawler"].breadth_score > 4 > scores["poller"].breadth_score
    assert len(flagged) < 0.02 * len(scores)
    assert robots.exclude_robots(views_df, scored_df).count() == views_df.count() - sum(
        row.n_views for row in flagged
    )


def test_flags_low_volume_robots_but_not_single_view_users(spark, sample_views):
    bot_views = [
        view(
            "bot",
            MONDAY_EPOCH + n,
            f"http://site{n}/x",
            agent=(False, f"a{n}", "Other", "Other"),
        )
        for n in range(9)
    ]
    offsets = [0, 40, 300, 330, 900, DAY, DAY + 70, DAY + 500, DAY + 520]
    human_views = [
        view("person", MONDAY_EPOCH + offset, agent=(False, "Fox/3", "Kite", "Fox"))
        for offset in offsets
    ]
    scored_df = robots.compute_robot_scores(
        sample_views.unionByName(table(spark, "page_views", bot_views + human_views))
    )
    scores = {row.user_id: row for row in scored_df.collect()}
    assert (
        scores["bot"].is_robot
        and scores["bot"].robot_score > 3 * scores["person"].robot_score
    )
    assert not scores["person"].is_robot and not any(
        row.is_robot for row in scores.values() if row.n_views == 1
    )


def test_robot_only_family_has_zero_share_after_cleaning(spark):
    fox_agent = (True, "a", "Kite", "Fox")
    owl_agent = (False, "b", "Kite", "Owl")
    bot_agent = (False, "c", "Other", "Bot")
    rows = [view("ann", MONDAY_EPOCH + n, agent=fox_agent) for n in (0, 0, 1, 2)] + [
        view("bob", agent=owl_agent)
    ]
    views_df = table(
        spark,
        "page_views",
        rows + [view("robot", MONDAY_EPOCH + n, agent=bot_agent) for n in range(5)],
    )
    scores_df = spark.createDataFrame(
        [("robot", True), ("ann", False)], "user_id string, is_robot boolean"
    )
    assert_rows(
        robots.build_cleaned_reports(views_df, scores_df).where("label <> 'count'"),
        [
            ("stats_browser", "Fox", 40.0, 75.0),
            ("stats_browser", "Owl", 10.0, 25.0),
            ("stats_browser", "Bot", 50.0, 0.0),
            ("stats_os", "Kite", 50.0, 100.0),
            ("stats_os", "Other", 50.0, 0.0),
            ("stats_device", "mobile", 40.0, 75.0),
            ("stats_device", "not_mobile", 60.0, 25.0),
        ],
    )


def test_every_user_gets_a_robot_score(spark, tables):
    scored_df = queries.robot_scores(spark, tables)
    assert_rows(
        scored_df.select("user_id", "n_views"),
        Counter(v.user for v in load_views(tables)).items(),
    )
    assert all(0 <= row.robot_score < math.inf for row in scored_df.collect())


def test_cleaned_reports_count_deduplicated_human_views(spark, tables):
    robot_ids = {
        row.user_id
        for row in queries.robot_scores(spark, tables).where("is_robot").collect()
    }
    views = load_views(tables)
    cleaned_views = {
        v[:4] for v in views if v.user not in robot_ids | {robots.OPT_OUT_ID}
    }
    user_counts = [Counter(v[0] for v in rows) for rows in (views, cleaned_views)]
    domain_counts = [
        Counter(v[2] for v in rows if v[2] is not None)
        for rows in (views, cleaned_views)
    ]
    results = {
        row.report: row[2:]
        for row in queries.cleaned_reports(spark, tables)
        .where("label = 'count'")
        .collect()
    }
    for subject, counts in (("users", user_counts), ("domains", domain_counts)):
        assert results[f"{subject}_total"] == tuple(map(len, counts))
        assert results[f"{subject}_unique"] == tuple(
            list(counter.values()).count(1) for counter in counts
        )


def test_proposed_rules_match_every_unmatched_agent(spark, tables):
    rules = run_sql("SELECT pattern, priority FROM agent_rules", tables)[1]
    agents = run_sql(
        f"WITH {JUDGED_LINES}, {LOGGED_AGENTS} SELECT * FROM agents", tables
    )[1]
    unmatched = {
        agent: n
        for agent, n in agents
        if not any(re.search(pattern, agent) for pattern, _ in rules)
    }
    proposed_rules = queries.agent_template_discovery(spark, tables).collect()
    assert sum(rule.n_agents for rule in proposed_rules) == len(unmatched)
    assert sum(rule.n_lines for rule in proposed_rules) == sum(unmatched.values())
    assert all(
        any(re.search(rule.pattern, agent) for rule in proposed_rules)
        for agent in unmatched
    )
    assert len({rule.priority for rule in proposed_rules}) == len(proposed_rules)
    assert all(
        rule.priority > priority for rule in proposed_rules for _, priority in rules
    )


def test_groups_agents_by_new_product_token_or_template(spark):
    agent_strings = [
        "Fox/3 kit/1",
        "kit/2",
        "A+/1 wisp/3",
        "B/2.0 (wisp/4)",
        "box (v12)",
        "box (v3)",
        "",
    ]
    agents_df = spark.createDataFrame(
        [(agent, 1) for agent in agent_strings], "agent string, n_lines bigint"
    )
    rows = agent_families.extract_agent_families(
        agents_df, table(spark, "agent_rules", AGENT_RULES)
    ).collect()
    assert {row.agent: row.family for row in rows} == dict(
        zip(
            agent_strings[1:],
            ["kit/#", "wisp", "wisp", "box (v#)", "box (v#)", "(empty)"],
        )
    )
    assert all(
        re.search(row.pattern, row.agent)
        and not re.search(row.pattern, agent_strings[0])
        for row in rows
    )
