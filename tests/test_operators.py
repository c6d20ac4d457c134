"""Test operators against handwritten cases and brute-force results. All lines, even malformed ones, are synthetic."""

import json
import random
import re
from collections import defaultdict
from ipaddress import ip_network
from itertools import pairwise

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from footfall.operators import (
    agents,
    geo,
    queries,
    ranking,
    record_json,
    sequences,
    validation,
)
from tests.support import awkward
from tests.support.compare import assert_rows
from tests.support.plans import get_plan_text
from tests.support.rows import (
    AGENT_RULES,
    GEO_BLOCKS,
    log_line,
    to_line_rows,
    record_line,
    table,
)


def create_log_lines_df(spark, lines):
    return table(spark, "log_lines", to_line_rows({"f": lines}))


def test_validation_reports_first_failed_rule(spark):
    validated_df = validation.judge_lines(
        create_log_lines_df(spark, [line for line, _ in awkward.LOG_LINE_CASES])
    )
    assert_rows(validated_df.select("line", "reason"), awkward.LOG_LINE_CASES)


def test_long_proxy_chain_is_valid(spark):
    lines_df = create_log_lines_df(
        spark, [log_line(addresses=", ".join(["10.0.0.1"] * 50_000))]
    )
    assert (
        geo.explode_addresses(validation.filter_valid_lines(lines_df)).count() == 50_000
    )


def test_only_complete_json_objects_are_records(spark):
    decoded_df = record_json.decode_lines(
        create_log_lines_df(spark, awkward.VALID_RECORDS + awkward.MALFORMED_RECORDS)
    )
    expected = [
        (line, line in awkward.VALID_RECORDS)
        for line in awkward.VALID_RECORDS + awkward.MALFORMED_RECORDS
    ]
    assert_rows(decoded_df.select("line", "is_record"), expected)


def reference_decode_record(line: str) -> tuple:
    def parse_value(value, data_type, placeholder_as_null=True):
        if data_type == "double":
            return float(value) if type(value) in (int, float) else None
        type_matches = type(value) is {"string": str, "boolean": bool}[data_type]
        return (
            value
            if type_matches and not (placeholder_as_null and value == "Not available")
            else None
        )

    try:
        record = json.loads(line.replace("'", ""))
        required_values = [
            parse_value(record["user_id"], "string", False),
            parse_value(record["url"], "string", False),
        ]
        required_values.append(parse_value(record["timestamp"], "double"))
    except (ValueError, KeyError, TypeError):
        required_values = [None]
    if None in required_values:
        return (False, *[None] * 11)
    nested_values = [
        (
            parse_value(record[parent].get(name), data_type, name != "string")
            if isinstance(record.get(parent), dict)
            else None
        )
        for parent, fields in record_json.NESTED_FIELD_TYPES.items()
        for name, data_type in fields.items()
    ]
    return (True, *required_values, *nested_values)


def test_decoding_matches_json_library_on_fuzzed_lines(spark):
    rng = random.Random(5)
    values = [
        None,
        True,
        7,
        -0.5,
        "7",
        "true",
        "",
        "{x",
        "Not available",
        'é\\"',
        [],
        [1, {"a": 2}],
        {"city": "x"},
    ]
    lines = []
    for _ in range(4000):
        nested_fields = {
            parent: (
                {name: rng.choice(values) for name in fields}
                if rng.random() < 0.8
                else rng.choice(values)
            )
            for parent, fields in record_json.NESTED_FIELD_TYPES.items()
        }
        line = record_line(
            rng.choice([*values, *["ann"] * 20]),
            rng.choice([*values, *[5.5] * 30]),
            **nested_fields,
        )
        position = rng.randrange(len(line) + 1)
        inserted_char = rng.choice(["", "", "", "'", " ", *'{}[]",:\\x1'])
        lines.append(
            line[:position]
            + inserted_char
            + line[position + rng.choice([0, 0, 0, 1, 999]) :]
        )
    decoded_df = record_json.decode_lines(create_log_lines_df(spark, lines))
    flattened_df = decoded_df.select(
        "line",
        "is_record",
        "user_id",
        "url",
        "event_epoch",
        *record_json.flatten_nested_fields(),
    )
    assert_rows(
        flattened_df, [(line, *reference_decode_record(line)) for line in lines]
    )


@pytest.mark.parametrize("rules_per_pass", [agents.RULES_PER_PASS, 2])
def test_applies_matching_rule_with_lowest_priority_value(spark, rules_per_pass):
    agent_strings = [
        "Fox/3 Pocket",
        "Pocket Slate Fox/12",
        "fox/3",
        "Hoot Pebble",
        "",
        "Fox/3 Pocket",
        None,
    ]

    def match_family(agent, kind):
        sorted_rules = sorted(rule for rule in AGENT_RULES if rule[0] == kind)
        return next(
            (
                family
                for _, _, pattern, family in sorted_rules
                if re.search(pattern, agent)
            ),
            "Other",
        )

    def classify(agent):
        if agent is None:
            return None, None, None
        return (
            match_family(agent, "browser"),
            match_family(agent, "os"),
            match_family(agent, "mobile") == "mobile",
        )

    agents_df = spark.createDataFrame(
        [(agent,) for agent in agent_strings], "agent string"
    )
    classified_df = agents.classify_agents(
        agents_df, table(spark, "agent_rules", AGENT_RULES[::-1]), rules_per_pass
    )
    assert_rows(classified_df, [(agent, *classify(agent)) for agent in agent_strings])


@pytest.mark.parametrize(
    ("broadcast_bytes", "join"),
    [(geo.BROADCAST_THRESHOLD_BYTES, "BroadcastHashJoin"), (0, "SortMergeJoin")],
)
def test_geolocate_matches_only_the_containing_range(spark, broadcast_bytes, join):
    blocks = [
        *GEO_BLOCKS,
        (4095, 4096, 1.0, 1.0, "Border", None),
        (4097, 4097, 2.0, 2.0, "Next", None),
    ]
    addresses = [
        bound + offset
        for block in blocks
        for bound in block[:2]
        for offset in (-1, 0, 1)
    ] + [4096] * 50
    addresses_df = spark.createDataFrame(
        [(address,) for address in [*addresses, None]], "address_number bigint"
    )
    geolocated_df = geo.geolocate(
        addresses_df, table(spark, "geo_blocks", blocks), broadcast_bytes
    )
    expected = [
        (n, *next((block for block in blocks if block[0] <= n <= block[1]), [None] * 6))
        for n in addresses
    ]
    assert_rows(geolocated_df, [*expected, [None] * 7])
    assert join in get_plan_text(geolocated_df)


@pytest.mark.parametrize(
    "ranges",
    [
        [(5, 4)],
        [(1, 9), (9, 12)],
        [(1, 99), (5, 6), (200, 300)],
        [(1, 3 << 20), (2 << 20, 4 << 20)],
        [(1, 2), (1, 2)],
    ],
)
def test_rejects_reversed_and_overlapping_ranges(spark, ranges):
    with pytest.raises(ValueError, match="reversed or overlap"):
        geo.merge_blocks(
            table(
                spark,
                "geo_blocks",
                [(lo, hi, 0.0, 0.0, None, None) for lo, hi in ranges],
            )
        )


def create_networks_df(spark, rows):
    return spark.createDataFrame(
        rows,
        "network string, latitude double, longitude double, city string, country string",
    )


def test_converts_cidr_networks_to_ranges(spark):
    location = (1.0, 2.0, None, "Oneland")
    cidrs = ["0.0.0.0/0", "10.1.0.0/16", "255.255.255.255/32"]
    rows = [
        *((cidr, *location) for cidr in [*cidrs, "2001:db8::/32"]),
        ("9.0.0.0/8", None, None, None, "Nowhere"),
    ]
    expected = [
        (int(network[0]), int(network[-1]), *location)
        for network in map(ip_network, cidrs)
    ]
    assert_rows(geo.networks_to_blocks(create_networks_df(spark, rows)), expected)


@pytest.mark.parametrize(
    "network", ["10.1.0.0", "10.1.0.0/33", "10.1.0.1/16", "256.0.0.0/8", ""]
)
def test_rejects_malformed_network(spark, network):
    with pytest.raises(SparkRuntimeException, match="not a network"):
        geo.networks_to_blocks(
            create_networks_df(spark, [(network, 1.0, 2.0, None, None)])
        ).collect()


@pytest.mark.parametrize("slice_seconds", [1, 7, 10_000])
def test_pairs_consecutive_steps_across_time_slices(spark, slice_seconds):
    rng = random.Random(2)
    steps = [
        (
            rng.choice(["hot", "hot", f"u{rng.randrange(40)}"]),
            rng.randrange(-50, 200),
            rng.choice("ab"),
        )
        for _ in range(600)
    ]
    steps_by_user = defaultdict(set)
    for user, *step in steps:
        steps_by_user[user].add(tuple(step))
    steps_df = spark.createDataFrame(steps, "user_id string, epoch bigint, url string")
    pairs_df = sequences.pair_consecutive_steps(steps_df, slice_seconds)
    assert_rows(
        pairs_df,
        [
            (user, *pair)
            for user, user_steps in steps_by_user.items()
            for pair in pairwise(sorted(user_steps))
        ],
    )


def test_ranks_large_group_across_partitions(spark, no_coalescing):
    df = spark.range(3000).select(
        F.when(F.col("id") < 10, "small").otherwise("large").alias("key"), "id"
    )
    expected = [("small", row_id, 10 - row_id) for row_id in range(10)]
    expected += [("large", row_id, 3000 - row_id) for row_id in range(10, 3000)]
    assert_rows(ranking.rank_within_groups(df, ["key"], [F.desc("id")]), expected)
