"""Test PageRank, community detection and connected components against pure-Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from footfall.analytics import queries
from footfall.analytics.sql import DOMAIN_TRANSITIONS
from footfall.operators.communities import detect_communities
from footfall.operators.graphs import connected_components
from footfall.operators.sql import JUDGED_LINES
from tests.support.brute import load_views, collect_sets_by_key
from tests.support.compare import assert_rows, run_sql


def find_components_bfs(edges):
    neighbours = collect_sets_by_key(
        pair for a, b in edges for pair in ((a, b), (b, a))
    )
    seen = set()
    for start in neighbours:
        component, frontier = set(), {start} - seen
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        seen |= component
        if component:
            yield component


def modularity(edges, community_by_node):
    total_weight = sum(weight for *_, weight in edges)
    volumes = Counter()
    for *endpoints, weight in edges:
        for node in endpoints:
            volumes[community_by_node[node]] += weight
    internal_weight = sum(
        weight for a, b, weight in edges if community_by_node[a] == community_by_node[b]
    )
    return internal_weight / total_weight - sum(
        (volume / 2 / total_weight) ** 2 for volume in volumes.values()
    )


def modularity_by_annealing(edges, steps=300_000):
    rng = random.Random(0)
    adjacency = defaultdict(list)
    for a, b, weight in edges:
        adjacency[a] += [b] * weight
        adjacency[b] += [a] * weight
    nodes = sorted(adjacency)
    total_degree = sum(map(len, adjacency.values()))
    community_by_node = {node: node for node in nodes}
    volumes = {node: len(adjacency[node]) for node in nodes}
    for step in range(steps):
        node = rng.choice(nodes)
        neighbour_labels = [
            community_by_node[neighbour] for neighbour in adjacency[node]
        ]
        current = community_by_node[node]
        candidate = rng.choice(neighbour_labels)
        volumes[current] -= len(neighbour_labels)
        gain = (
            neighbour_labels.count(candidate)
            - neighbour_labels.count(current)
            - len(neighbour_labels)
            * (volumes[candidate] - volumes[current])
            / total_degree
        )
        if gain > -rng.expovariate(2) * (1 - step / steps):
            community_by_node[node] = candidate
        volumes[community_by_node[node]] += len(neighbour_labels)
    return modularity(edges, community_by_node)


def test_domain_communities(spark, tables):
    edges = sorted(row[:3] for row in run_sql(DOMAIN_TRANSITIONS, tables)[1])
    communities_df = queries.domain_communities(spark, tables)
    community_by_node = {row.domain: row.community for row in communities_df.collect()}
    self_loops = {
        (v.domain, v.domain) for v in load_views(tables) if v.domain is not None
    }
    components = find_components_bfs(
        [
            *self_loops,
            *(
                (a, b)
                for a, b, _ in edges
                if community_by_node[a] == community_by_node[b]
            ),
        ]
    )
    weighted_degrees = Counter(
        node for *endpoints, weight in edges for node in endpoints * weight
    )
    assert_rows(
        communities_df,
        [
            (domain, weighted_degrees[domain], min(component), len(component))
            for component in components
            for domain in component
        ],
    )
    assert (
        not edges
        or modularity(edges, community_by_node) > modularity_by_annealing(edges) - 0.02
    )


def test_detects_communities_in_ring_of_cliques_and_disjoint_star(spark):
    cliques = [list(range(start, start + 6)) for start in range(0, 48, 6)]
    star = list(range(100, 160))
    edges = [
        pair
        for clique in cliques
        for pair in (*combinations(clique, 2), (clique[0], (clique[0] + 7) % 48))
    ]
    edges += [(leaf, star[0]) for leaf in star[1:]]
    roots = detect_communities(
        spark.createDataFrame(
            [(*pair, 1) for pair in edges], "a bigint, b bigint, weight bigint"
        )
    )
    assert sorted(
        map(
            sorted,
            collect_sets_by_key(
                (row.root, row.node) for row in roots.collect()
            ).values(),
        )
    ) == [*cliques, star]


def test_domain_pagerank(spark, tables):
    domains = {v.domain for v in load_views(tables)} - {None}
    edges = [
        (source, target, share / 100)
        for source, target, _, _, share in run_sql(DOMAIN_TRANSITIONS, tables)[1]
    ]
    dangling_nodes = domains - {source for source, _, _ in edges}
    scores = {domain: 1 / len(domains) for domain in domains}
    for _ in range(20):
        dangling_mass = sum(scores[domain] for domain in dangling_nodes)
        contributions = Counter()
        for source, target, probability in edges:
            contributions[target] += scores[source] * probability
        scores = {
            domain: 0.15 / len(domains)
            + 0.85 * (contributions[domain] + dangling_mass / len(domains))
            for domain in domains
        }
    assert_rows(queries.domain_rank(spark, tables), scores.items())


def test_visitor_components(spark, tables):
    statement = f"""WITH {JUDGED_LINES}
        SELECT DISTINCT valid.user_id, address_number
        FROM valid LEFT JOIN (SELECT * FROM hops WHERE hop = 1) USING (path, line_no)"""
    edges = [
        (user, user if address is None else address)
        for user, address in run_sql(statement, tables)[1]
    ]
    components = [
        sorted(node for node in nodes if isinstance(node, str))
        for nodes in find_components_bfs(edges)
    ]
    expected = [(user, users[0], len(users)) for users in components for user in users]
    assert_rows(queries.visitor_components(spark, tables), expected)


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param(list(pairwise(range(3000))), id="long chain"),
        pytest.param(
            [(7, leaf) for leaf in range(2000)] + [(5000, 5001), (5001, 5000)],
            id="star",
        ),
        pytest.param(
            [tuple(random.Random(seed).sample(range(900), 2)) for seed in range(500)],
            id="scattered",
        ),
    ],
)
def test_connected_components(spark, edges):
    roots = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    components = collect_sets_by_key((row.root, row.node) for row in roots).values()
    assert len(roots) == sum(map(len, components))
    assert sorted(map(sorted, components)) == sorted(
        map(sorted, find_components_bfs(edges))
    )
