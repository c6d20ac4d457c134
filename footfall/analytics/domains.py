"""Audience and page metrics by domain. All functions take stored page views and exclude those without a domain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.labels import or_not_available, percent
from footfall.functions.urls import has_domain, url_domain
from footfall.operators import facets
from footfall.operators.ranking import top_n_per_group
from footfall.storage.scratch import materialize

WORD_BITS = 64


def get_domain_users(views: DataFrame) -> DataFrame:
    """Return the distinct (``domain``, ``user_id``) pairs."""
    return views.where(has_domain()).select(url_domain(), "user_id").distinct()


def domain_audience(views: DataFrame) -> DataFrame:
    """Count views, users, single-view users, pages and countries per domain, along with the mobile share of views."""
    rows = views.where(has_domain()).select(
        url_domain(), "user_id", "url", "location.country", "user_agent.mobile"
    )
    facet_columns = {
        "users": F.col("user_id"),
        "urls": F.col("url"),
        "countries": F.col("country"),
    }
    counts = facets.count_facet_values(
        rows, ["domain"], facet_columns, F.count_if("mobile").alias("n_mobile")
    )
    return counts.groupBy("domain").agg(
        facets.total("users").alias("n_views"),
        facets.distinct_count("users").alias("n_users"),
        facets.singleton_count("users").alias("once_users"),
        facets.distinct_count("urls").alias("n_urls"),
        facets.distinct_count("countries").alias("n_countries"),
        percent(facets.total("users", "n_mobile"), facets.total("users")).alias(
            "mobile_pct"
        ),
    )


def top_domains_by_country(views: DataFrame, size: int = 10) -> DataFrame:
    """Return the top ``size`` domains per country by user count, breaking ties by most views, then by name."""
    counts = (
        views.where(has_domain())
        .groupBy(or_not_available("location.country").alias("country"), url_domain())
        .agg(
            F.count_distinct("user_id").alias("n_users"), F.count("*").alias("n_views")
        )
    )
    top = top_n_per_group(
        counts, ["country"], [F.desc("n_users"), F.desc("n_views"), "domain"], size
    )
    return top.select("country", "place", "domain", "n_users", "n_views")


def top_pages_by_domain(views: DataFrame, size: int = 3) -> DataFrame:
    """Return the ``size`` most viewed URLs per domain, with each URL's share of the domain's views."""
    pages = (
        views.where(has_domain())
        .groupBy("url")
        .agg(F.count("*").alias("n_views"))
        .select(url_domain(), "*")
    )
    totals = pages.groupBy("domain").agg(F.sum("n_views").alias("domain_views"))
    top = top_n_per_group(pages, ["domain"], [F.desc("n_views"), "url"], size).join(
        totals, "domain"
    )
    return top.select(
        "domain",
        "place",
        "url",
        "n_views",
        percent("n_views", "domain_views").alias("share_pct"),
    )


def compute_audience_overlap(views: DataFrame, size: int = 100) -> DataFrame:
    """Compute shared user counts and Jaccard similarity for overlapping pairs of the ``size`` largest audiences.

    Each user's domains are encoded as a bitmask. Summing each bit over a domain's users gives its overlap with every
    other domain, which avoids generating all domain pairs per user.
    """
    domain_users = materialize(get_domain_users(views))
    top_domains = (
        domain_users.groupBy("domain")
        .count()
        .orderBy(F.desc("count"), "domain")
        .limit(size)
        .collect()
    )
    names, sizes = zip(*sorted(top_domains)) if top_domains else ((), ())
    domain_names = F.lit(list(names)).cast("array<string>")
    audience_sizes = F.lit(list(sizes)).cast("array<bigint>")

    domain_index = views.sparkSession.range(1).select(
        F.posexplode(domain_names).alias("a", "domain")
    )
    bitmask_words = [
        F.expr(
            f"bit_or(if(a div {WORD_BITS} = {word}, shiftleft(1L, a % {WORD_BITS}), 0L)) AS word_{word}"
        )
        for word in range(size // WORD_BITS + 1)
    ]
    bit_sums = ", ".join(
        f"sum(getbit(word_{bit // WORD_BITS}, {bit % WORD_BITS}))"
        for bit in range(size)
    )
    overlaps = (
        domain_users.join(domain_index, "domain")
        .groupBy("user_id")
        .agg(F.collect_list("a").alias("slots"), *bitmask_words)
        .where(F.size("slots") > 1)
        .withColumn("a", F.explode("slots"))
        .groupBy("a")
        .agg(F.expr(f"array({bit_sums})").alias("shared"))
        .select("a", F.posexplode("shared").alias("b", "n_shared"))
        .where((F.col("a") < F.col("b")) & (F.col("n_shared") > 0))
    )
    users_a = F.get(audience_sizes, "a")
    users_b = F.get(audience_sizes, "b")
    return overlaps.select(
        F.get(domain_names, "a").alias("domain_a"),
        F.get(domain_names, "b").alias("domain_b"),
        users_a.alias("users_a"),
        users_b.alias("users_b"),
        "n_shared",
        (F.col("n_shared") / (users_a + users_b - F.col("n_shared"))).alias("jaccard"),
    )
