"""Classify user-agent strings using a rule table.

A rule has a ``kind`` (browser, os or mobile), a ``priority``, a regex ``pattern`` and the ``family`` it
assigns. Within each kind, the matching rule with the lowest priority value wins.

Up to ``rules_per_pass`` rules are serialized with the tasks, so classification needs no shuffle. Larger rule
tables are applied in batches to the distinct agents only, and the results are joined back.

Instead of a rule table, callers can pass a parser: a function that maps a user-agent string to its browser family,
OS family and mobile flag, or to ``None`` if the string cannot be classified.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from footfall.functions.patterns import all_matches, first_match, parse_with_cache
from footfall.operators.joins import join_skewed
from footfall.storage.scratch import materialize

RULE_KINDS = ("browser", "os", "mobile")
CLASS_COLUMNS = ("browser_family", "os_family", "mobile")
OTHER = "Other"
RULES_PER_PASS = 2000
RULE_LABEL_TYPE = pa.struct(
    {"kind": pa.string(), "priority": pa.int32(), "family": pa.string()}
)
PARSED_CLASSES_TYPE = pa.struct(
    zip(CLASS_COLUMNS, (pa.string(), pa.string(), pa.bool_()))
)

AgentRules = DataFrame | Callable[[str], tuple[str, str, bool] | None]


def count_lines_by_agent(lines: DataFrame) -> DataFrame:
    """Return the log line count ``n_lines`` for each distinct ``agent``."""
    return lines.groupBy("agent").agg(F.count("*").alias("n_lines"))


def classify_agents(
    df: DataFrame, rules: AgentRules, rules_per_pass: int = RULES_PER_PASS
) -> DataFrame:
    """Add ``browser_family``, ``os_family`` and ``mobile`` based on ``agent``; all are null if ``agent`` is null."""
    if not isinstance(rules, DataFrame):
        parsed = df.withColumn(
            "_parsed", parse_with_cache("agent", rules, PARSED_CLASSES_TYPE)
        )
        return parsed.select(*df.columns, "_parsed.*")
    collected_rules = _collect_if_small(rules, rules_per_pass)
    if collected_rules is not None:
        return df.withColumns(
            _class_columns(
                {
                    kind: _first_matching_family(collected_rules, kind)
                    for kind in RULE_KINDS
                }
            )
        )
    agents = materialize(df.select("agent").dropna().distinct())
    families = {
        kind: F.min_by("family", F.when(F.col("kind") == kind, F.col("priority")))
        for kind in RULE_KINDS
    }
    class_cols = _class_columns(
        {kind: F.coalesce(family, F.lit(OTHER)) for kind, family in families.items()}
    )
    classified = (
        match_rules(agents, rules, rules_per_pass)
        .unionByName(agents, allowMissingColumns=True)
        .groupBy("agent")
        .agg(*[value.alias(name) for name, value in class_cols.items()])
    )
    return join_skewed(df, classified, ["agent"], "left").select(
        *df.columns, *CLASS_COLUMNS
    )


def match_rules(
    agents: DataFrame, rules: DataFrame, rules_per_pass: int = RULES_PER_PASS
) -> DataFrame:
    """Explode ``agents`` to one row per matching rule, adding the rule's ``kind``, ``priority`` and ``family``."""
    collected_rules = _collect_if_small(rules, rules_per_pass)
    if collected_rules is not None:
        return _match_rule_batch(agents, collected_rules)
    agents = materialize(agents)
    batch_matches = [
        materialize(_match_rule_batch(agents, batch))
        for batch in batched(rules.toLocalIterator(), rules_per_pass)
    ]
    return reduce(DataFrame.union, batch_matches)


def compute_rule_coverage(agents: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the agents and lines each rule matches and wins; unused and shadowed rules appear with zero wins.

    ``agents`` has one row per ``agent`` with its ``n_lines``.
    """
    winning_priority = F.min("priority").over(Window.partitionBy("agent", "kind"))
    usage = (
        match_rules(agents, rules)
        .withColumn("won", F.col("priority") == winning_priority)
        .groupBy("kind", "priority")
        .agg(
            F.count("*").alias("agents_matched"),
            F.count_if("won").alias("agents_won"),
            F.sum("n_lines").alias("lines_matched"),
            F.sum(F.when(F.col("won"), F.col("n_lines"))).alias("lines_won"),
        )
    )
    return (
        rules.join(usage, ["kind", "priority"], "left")
        .select(
            "kind",
            "priority",
            "family",
            "agents_matched",
            "agents_won",
            "lines_matched",
            "lines_won",
        )
        .fillna(0)
    )


def _collect_if_small(rules: DataFrame, limit: int) -> list[Row] | None:
    rows = rules.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def _class_columns(families: Mapping[str, Column]) -> dict[str, Column]:
    return dict(
        zip(
            CLASS_COLUMNS,
            (families["browser"], families["os"], families["mobile"] == "mobile"),
        )
    )


def _first_matching_family(rules: Sequence[Row], kind: str) -> Column:
    sorted_rules = sorted(
        (rule for rule in rules if rule.kind == kind), key=lambda rule: rule.priority
    )
    return first_match(
        "agent",
        [rule.pattern for rule in sorted_rules],
        [rule.family for rule in sorted_rules],
        OTHER,
    )


def _match_rule_batch(agents: DataFrame, rules: Sequence[Row]) -> DataFrame:
    labels = pa.array(
        [(rule.kind, rule.priority, rule.family) for rule in rules], RULE_LABEL_TYPE
    )
    return agents.select(
        "*", F.inline(all_matches("agent", [rule.pattern for rule in rules], labels))
    )
