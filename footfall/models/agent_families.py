"""Propose classification rules for user-agent strings that match no existing rule.

User agents contain product tokens of the form ``name/version``. Each unmatched agent is grouped by its most
common product, excluding products that also appear in matched agents. Agents without such a product are
grouped by template, i.e. the agent string with its numbers masked.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.agents import match_rules
from footfall.operators.joins import with_join_hint, join_skewed
from footfall.operators.ranking import rank_within_groups
from footfall.storage.scratch import materialize

SEPARATORS = r' ;,"/()\[\]'
PRODUCT_PATTERN = rf"(?<![^{SEPARATORS}])([^{SEPARATORS}]++)(?=/[0-9])"
PRIORITY_STEP = 10


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"[\\.^$|?*+()\[\]{}]", r"\\$0")


def extract_agent_families(agents: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the unmatched rows of ``agents`` (``agent``, ``n_lines``) with a ``family`` and its regex ``pattern``."""
    agents = materialize(agents)
    matched = (
        match_rules(agents, rules)
        .select("agent", F.lit(True).alias("matched"))
        .distinct()
    )
    agents = materialize(
        agents.join(matched, "agent", "left").fillna({"matched": False})
    )
    agent_products = agents.withColumn(
        "product",
        F.explode(
            F.array_distinct(F.regexp_extract_all("agent", F.lit(PRODUCT_PATTERN)))
        ),
    )
    new_products = (
        agent_products.groupBy("product")
        .agg(F.count("*").alias("spread"), F.some("matched").alias("known"))
        .where(~F.col("known"))
    )
    sort_key = F.struct(
        (-F.col("spread")).alias("rarity"),
        F.instr("agent", F.col("product")).alias("at"),
        "product",
    )
    candidates = join_skewed(agent_products, with_join_hint(new_products), ["product"])
    best_products = candidates.groupBy("agent").agg(F.min(sort_key).alias("best"))

    product = F.col("best.product")
    agent = F.col("agent")
    template = F.when(agent == "", "(empty)").otherwise(
        F.regexp_replace(agent, "[0-9]+", "#")
    )
    product_regex = F.concat(
        F.lit(f"(^|[{SEPARATORS}])"), _escape_regex(product), F.lit("/[0-9]")
    )
    template_regex = F.concat(
        F.lit("^"),
        F.regexp_replace(_escape_regex(agent), "[0-9]+", "[0-9]+"),
        F.lit("$"),
    )
    return (
        agents.where(~F.col("matched"))
        .join(best_products, "agent", "left")
        .select(
            "agent",
            "n_lines",
            F.coalesce(product, template).alias("family"),
            F.coalesce(product_regex, template_regex).alias("pattern"),
        )
    )


def propose_rules(agents: DataFrame, rules: DataFrame) -> DataFrame:
    """Propose one browser rule per family, using the rule table's columns plus the traffic it would classify.

    New rules are ordered by descending traffic and rank after all existing rules, so they never override one.
    """
    families = (
        extract_agent_families(agents, rules)
        .groupBy(F.lit("browser").alias("kind"), "pattern", "family")
        .agg(
            F.count("*").alias("n_agents"),
            F.sum("n_lines").alias("n_lines"),
            F.max(F.struct("n_lines", "agent"))["agent"].alias("example"),
        )
    )
    max_priority = rules.agg(F.coalesce(F.max("priority"), F.lit(0))).scalar()
    priority = (max_priority + PRIORITY_STEP * F.col("rank")).cast("int")
    ranked = rank_within_groups(families, ["kind"], [F.desc("n_lines"), "pattern"])
    return ranked.select(
        "kind",
        priority.alias("priority"),
        "pattern",
        "family",
        "n_agents",
        "n_lines",
        "example",
    )
