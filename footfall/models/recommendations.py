"""Recommend domains based on the visits of each user's community.

Communities are detected by label propagation on the user-domain graph, guided by bipartite modularity
(Barber, 2007). Every step is a join and an aggregation over the visits, so no domain-domain or user-user pairs
are generated and the cost is linear in the number of visits. Users and domains are encoded as numeric
surrogate keys, and the original strings are joined back at the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import event_epoch
from footfall.functions.urls import has_domain, url_domain
from footfall.operators.joins import with_join_hint, join_skewed, repartition_by_keys
from footfall.operators.ranking import rank_within_groups, top_n_per_group
from footfall.storage.scratch import materialize

# Sentinel community id for the global ranking. Real communities reuse domain ids, which are never negative.
EVERYONE = -1
# Strength of the global popularity prior, in visits within a community.
PRIOR_VISITS = 50
# Cap each user's total weight at this many domains so that crawlers do not dominate the communities.
FULL_SAY_DOMAINS = 20
RANKS_PER_PAGE = 4096


def recommend_domains(
    views: DataFrame, cutoff: int, size: int = 10, iterations: int = 2
) -> DataFrame:
    """Return the top ``size`` domains not yet visited at the epoch ``cutoff`` for each user seen before it.

    A domain's score is its weighted visit count within the user's community plus a global popularity prior.
    """
    history = views.where(has_domain() & (event_epoch() < cutoff))
    user_domains = materialize(
        history.groupBy("user_id", url_domain()).agg(F.count("*").alias("n_views"))
    )
    users = _with_ordered_id(
        user_domains.groupBy("user_id").agg(F.count("*").alias("n_visited")), "user_no"
    )
    # Assign domain ids in name order so that ties are broken by name.
    audiences = _with_ordered_id(
        user_domains.groupBy("domain")
        .agg(F.count("*").alias("audience"))
        .orderBy("domain"),
        "domain_no",
    )
    n_users, n_pairs, total_weight = users.agg(
        F.count("*"),
        F.sum("n_visited"),
        F.sum(F.least("n_visited", F.lit(FULL_SAY_DOMAINS))),
    ).first()

    audience = F.col("audience")
    # TF-IDF-style weight: favour domains the user views often, and discount very common and very rare ones.
    relevance = (
        F.log1p("n_views")
        * F.pow(F.log(n_users / audience), 2)
        * (audience - 1)
        / (audience + 5)
    )
    visit_weight = F.least(F.lit(1.0), FULL_SAY_DOMAINS / F.col("n_visited"))
    visits = materialize(
        join_skewed(
            join_skewed(user_domains, users, ["user_id"]), audiences, ["domain"]
        )
        .select(
            "user_no",
            "domain_no",
            _quantize_weight(relevance),
            _quantize_weight(visit_weight),
        )
        .toDF("user_id", "domain", "telling", "say")
    )
    domains = materialize(
        visits.groupBy("domain").agg(
            (F.sum("say") / F.lit(total_weight)).alias("share"),
            (PRIOR_VISITS * F.count("*") / F.lit(n_pairs)).alias("prior"),
        )
    )

    memberships = _select_best_community(
        visits.withColumn("community", F.col("domain")), "user_id", F.col("telling")
    )
    for _ in range(iterations):
        memberships = _reassign_communities(visits, memberships, domains)
    memberships = materialize(
        users.select(F.col("user_no").alias("user_id"), "n_visited").join(
            memberships, "user_id"
        )
    )

    community_scores = join_skewed(
        _compute_domain_affinities(visits, memberships), domains, ["domain"]
    ).select("community", "domain", (F.col("say") + F.col("prior")).alias("score"))
    global_scores = domains.select(
        F.lit(EVERYONE).alias("community"), "domain", F.col("prior").alias("score")
    )
    rankings = rank_within_groups(
        community_scores.unionByName(global_scores),
        ["community"],
        [F.desc("score"), "domain"],
    )
    top_domains = _get_top_unvisited(memberships, rankings, visits, size).toDF(
        "user_no", "place", "domain_no", "score"
    )
    recommendations = join_skewed(top_domains, audiences, ["domain_no"]).join(
        users, "user_no"
    )
    return recommendations.select("user_id", "place", "domain", "score")


def _with_ordered_id(df: DataFrame, name: str) -> DataFrame:
    """Add an id that increases with row order, and materialize the result to keep the ids stable."""
    return materialize(df.withColumn(name, F.monotonically_increasing_id()))


def _quantize_weight(weight: Column) -> Column:
    """Round to a multiple of 2**-16 so that sums are exact and ties do not depend on summation order."""
    return F.rint(weight * 65536) / 65536


def _select_best_community(candidates: DataFrame, key: str, score: Column) -> DataFrame:
    """Return the highest-scoring ``community`` for each ``key``."""
    return candidates.groupBy(key).agg(
        F.max(F.struct(score.alias("merit"), "community"))["community"].alias(
            "community"
        )
    )


def _compute_domain_affinities(visits: DataFrame, memberships: DataFrame) -> DataFrame:
    return (
        join_skewed(visits, memberships, ["user_id"])
        .groupBy("community", "domain")
        .agg(F.sum("say").alias("say"))
    )


def _reassign_communities(
    visits: DataFrame, memberships: DataFrame, domains: DataFrame
) -> DataFrame:
    """Assign domains to communities by modularity gain, then reassign users by a weighted vote of their domains."""
    affinities = materialize(_compute_domain_affinities(visits, memberships))
    community_sizes = affinities.groupBy("community").agg(F.sum("say").alias("size"))
    candidates = join_skewed(
        join_skewed(affinities, community_sizes, ["community"]), domains, ["domain"]
    )
    domain_communities = _select_best_community(
        candidates, "domain", F.col("say") - F.col("size") * F.col("share")
    )
    labelled_visits = join_skewed(visits, domain_communities, ["domain"])
    votes = labelled_visits.groupBy("user_id", "community").agg(
        F.sum("telling").alias("votes")
    )
    return _select_best_community(votes, "user_id", F.col("votes"))


def _get_top_unvisited(
    memberships: DataFrame, rankings: DataFrame, visits: DataFrame, size: int
) -> DataFrame:
    """Return each user's exact top ``size`` unvisited domains from the community and global rankings.

    A user has visited at most ``n_visited`` domains in a ranking, so only its first ``n_visited + size`` entries
    are needed. Long rank ranges are split into pages to distribute the work across tasks.
    """
    max_rank = F.col("n_visited") + size
    page_end = F.least(F.col("page") + RANKS_PER_PAGE - 1, max_rank)
    pages = memberships.withColumn(
        "page", F.explode(F.sequence(F.lit(1), max_rank, F.lit(RANKS_PER_PAGE)))
    )
    lookup_keys = (
        repartition_by_keys(pages, "user_id", "page")
        .withColumn("community", F.explode(F.array("community", F.lit(EVERYONE))))
        .select(
            "user_id",
            "community",
            F.explode(F.sequence("page", page_end)).alias("rank"),
        )
    )
    candidates = join_skewed(
        lookup_keys, with_join_hint(rankings), ["community", "rank"]
    ).select("user_id", "domain", "score")
    visited = visits.select("user_id", "domain", F.lit(float("inf")).alias("score"))
    unvisited = (
        candidates.unionByName(visited)
        .groupBy("user_id", "domain")
        .agg(F.max("score").alias("score"))
        .where(F.col("score") < float("inf"))
    )
    top_domains = top_n_per_group(
        unvisited, ["user_id"], [F.desc("score"), "domain"], size
    )
    return top_domains.select("user_id", "place", "domain", "score")
