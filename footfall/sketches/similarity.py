"""Find domains with similar user sets, using prefix filtering to avoid an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.analytics.domains import get_domain_users
from footfall.operators.joins import join_skewed, repartition_by_keys
from footfall.operators.ranking import rank_within_groups
from footfall.storage.scratch import materialize

THETA_LG_K = 10
DOMAINS_PER_TILE = 256
USERS_PER_PART = 1000


def find_similar_domains(
    views: DataFrame, min_users: int = 10, min_similarity: float = 0.4
) -> DataFrame:
    """Find domain pairs whose user sets have a Jaccard similarity of at least 0.5, plus some down to ``min_similarity``.

    Domains with identical user sets are deduplicated, and only pairs from :func:`generate_candidate_pairs` are
    compared. The comparison uses theta sketches, which are exact up to 1,000 users and never exceed 16 kB.
    """
    domain_users = materialize(
        get_domain_users(views).select("domain", F.xxhash64("user_id").alias("user"))
    )
    domain_groups = materialize(_assign_representatives(domain_users, min_users))
    representatives = join_skewed(
        domain_users,
        domain_groups.where(F.col("domain") == F.col("leader")),
        ["domain"],
    )
    salt = F.pmod("user", F.ceil(F.col("n_users") / USERS_PER_PART))
    pairs = _estimate_pair_similarity(
        repartition_by_keys(representatives, "domain", salt).select("domain", "user")
    )
    return _expand_duplicate_domains(
        pairs.where(F.col("est_similarity") >= min_similarity),
        domain_groups.select("leader", "domain"),
    )


def _assign_representatives(domain_users: DataFrame, min_users: int) -> DataFrame:
    """Map each domain with at least ``min_users`` users to a ``leader``: the first by name with the same user set."""
    domains = (
        domain_users.groupBy("domain")
        .agg(F.count("*").alias("n_users"), F.bit_xor("user").alias("audience"))
        .where(F.col("n_users") >= min_users)
    )
    return join_skewed(
        domains,
        domains.groupBy("audience").agg(F.min("domain").alias("leader")),
        ["audience"],
    )


def _estimate_pair_similarity(domain_users: DataFrame) -> DataFrame:
    sketches = materialize(
        domain_users.groupBy("domain").agg(
            F.theta_sketch_agg("user", THETA_LG_K).alias("sketch")
        )
    )
    pairs = generate_candidate_pairs(domain_users)
    for side in ("a", "b"):
        pairs = join_skewed(
            pairs, sketches.toDF(f"domain_{side}", side), [f"domain_{side}"]
        )
    intersection_size = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", THETA_LG_K + 1))
    return pairs.select(
        "domain_a",
        "domain_b",
        F.least(intersection_size / union_size, F.lit(1.0)).alias("est_similarity"),
    )


def _expand_duplicate_domains(pairs: DataFrame, domain_groups: DataFrame) -> DataFrame:
    """Expand pairs of representatives to all domains in their groups. Pairs within a group have similarity 1.0."""
    self_pairs = (
        domain_groups.where(F.col("domain") != F.col("leader"))
        .select("leader", "leader", F.lit(1.0))
        .distinct()
    )
    pairs = pairs.union(self_pairs).toDF("leader_a", "leader_b", "est_similarity")
    left_expanded = repartition_by_keys(
        join_skewed(pairs, domain_groups.toDF("leader_a", "a"), ["leader_a"]), "a"
    )
    return (
        join_skewed(left_expanded, domain_groups.toDF("leader_b", "b"), ["leader_b"])
        .where((F.col("leader_a") != F.col("leader_b")) | (F.col("a") < F.col("b")))
        .select(
            F.least("a", "b").alias("domain_a"),
            F.greatest("a", "b").alias("domain_b"),
            "est_similarity",
        )
    )


def generate_candidate_pairs(
    domain_users: DataFrame, domains_per_tile: int = DOMAINS_PER_TILE
) -> DataFrame:
    """Return a superset of the domain pairs with similarity of at least 0.5 (Xiao, Wang, Lin and Yu, 2008).

    The overlap of such a pair is at least a third of the sum of their set sizes. With users sorted by ascending
    frequency, their first shared user is therefore in the first third of the smaller set and the first half of the
    larger. Only these prefixes generate candidates. Crawlers and the opt-out ID always sort last, so they generate none.
    """
    for key, count_col in (("domain", "size"), ("user", "n_domains")):
        domain_users = materialize(
            join_skewed(
                domain_users,
                domain_users.groupBy(key).agg(F.count("*").alias(count_col)),
                [key],
            )
        )
    prefixes = materialize(
        rank_within_groups(domain_users, ["domain"], ["n_domains", "user"])
        .withColumn("rest", F.col("size") - F.col("rank") + 1)
        .where((F.col("n_domains") > 1) & (2 * F.col("rest") >= F.col("size")))
        .select("user", F.struct("size", "domain", "rest").alias("side"))
    )
    # Hash each user's domains into buckets and give each pair of buckets its own join key to limit skew.
    n_buckets = F.ceil(F.col("count") / domains_per_tile)
    in_first_third = 3 * F.col("side.rest") >= 2 * F.col("side.size")
    user_stats = prefixes.groupBy("user").agg(
        F.count("*").alias("count"), F.some(in_first_third).alias("useful")
    )
    bucketed = join_skewed(prefixes, user_stats.where("useful"), ["user"]).select(
        "user",
        "side",
        F.pmod(F.xxhash64("side.domain"), n_buckets).alias("own_part"),
        F.explode(F.sequence(F.lit(0), n_buckets - 1)).alias("other_part"),
    )
    smaller = bucketed.where(in_first_third).toDF("user", "a", "part_a", "part_b")
    larger = bucketed.toDF("user", "b", "part_b", "part_a").hint("merge")
    positional_filter = 3 * F.least("a.rest", "b.rest") >= F.col("a.size") + F.col(
        "b.size"
    )
    return (
        smaller.join(larger, ["user", "part_a", "part_b"])
        .where((F.col("a") < F.col("b")) & positional_filter)
        .select(
            F.least("a.domain", "b.domain").alias("domain_a"),
            F.greatest("a.domain", "b.domain").alias("domain_b"),
        )
        .distinct()
    )
