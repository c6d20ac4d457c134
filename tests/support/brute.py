"""Page views as plain Python rows, for brute-force reference implementations of the queries."""

from collections import defaultdict, namedtuple

from tests.support.compare import run_sql

View = namedtuple(
    "View", "user url domain epoch day latitude longitude country mobile agent"
)


def load_views(data_dir: str) -> list[View]:
    statement = """
        SELECT user_id, url, string_split(url, '/')[-2], epoch(event_time)::BIGINT, event_time::DATE, location.latitude,
               location.longitude, coalesce(location.country, 'Not available'), user_agent.mobile, user_agent.string
        FROM page_views"""
    return [View(*row) for row in run_sql(statement, data_dir)[1]]


def collect_sets_by_key(pairs) -> dict:
    """Group values into a set per key, skipping pairs whose key or value is None."""
    values_by_key = defaultdict(set)
    for key, value in pairs:
        if key is not None and value is not None:
            values_by_key[key].add(value)
    return values_by_key
