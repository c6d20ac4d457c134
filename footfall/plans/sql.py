"""DuckDB reference queries that compute the expected job results for the tests."""

from footfall.operators.sql import (
    CLASSES_OF_AGENTS,
    DECODED_RECORDS,
    ENRICHED_LINES,
    JUDGED_FILES,
    JUDGED_LINES,
    LISTED_FILES,
)

# Computes the report answers for each scope in "scopes" from its rows in "scoped".
REPORT_ANSWERS = """
key_counts AS (
    SELECT scope, 'users' AS subject, count(*) AS n FROM scoped GROUP BY scope, user_id
    UNION ALL
    SELECT scope, 'domains', count(*) FROM scoped WHERE contains(url, '/') GROUP BY scope, string_split(url, '/')[-2]
), family_counts AS (
    SELECT scope, 'stats_browser' AS report, coalesce(browser_family, 'Not available') AS label, count(*) AS n
    FROM scoped GROUP BY 1, 2, 3
    UNION ALL
    SELECT scope, 'stats_os', coalesce(os_family, 'Not available'), count(*) FROM scoped GROUP BY 1, 2, 3
), answers AS (
    SELECT scope, subject || '_' || measure AS report, 'count' AS label,
           (count(n) FILTER (measure = 'total' OR n = 1))::DOUBLE AS answer
    FROM (SELECT * FROM scopes, (VALUES ('users'), ('domains')) s(subject), (VALUES ('total'), ('unique')) m(measure))
    LEFT JOIN key_counts USING (scope, subject) GROUP BY scope, subject, measure
    UNION ALL
    SELECT scope, report, label, n * 100 / sum(n) OVER (PARTITION BY scope, report) FROM family_counts
    UNION ALL
    SELECT scope, 'stats_device', label, count(*) FILTER (mobile = flag) * 100 / nullif(count(user_id), 0)
    FROM (SELECT * FROM scopes, (VALUES ('mobile', true), ('not_mobile', false)) d(label, flag))
    LEFT JOIN scoped USING (scope) GROUP BY scope, label
)"""

ALL_REPORTS = f"""scopes AS (SELECT 0 AS scope), scoped AS (SELECT 0 AS scope, * FROM chosen), {REPORT_ANSWERS}
SELECT report, label, answer, (SELECT min(event_epoch) FROM chosen) AS start_date,
       (SELECT max(event_epoch) FROM chosen) AS end_date
FROM answers"""

REPORTS_OPEN_RANGE = (
    f"WITH {DECODED_RECORDS}, chosen AS (SELECT * FROM records), {ALL_REPORTS}"
)

COMPACTED_RANGE_REPORTS = f"""WITH {DECODED_RECORDS},
chosen AS (SELECT * FROM records WHERE event_epoch BETWEEN 1499320800 AND 1499644799), {ALL_REPORTS}"""

STORE_RANGE_REPORTS = f"""WITH chosen AS (
    SELECT user_id, url, epoch(event_time) AS event_epoch, user_agent.* FROM page_views
    WHERE epoch(event_time) BETWEEN 1499320800 AND 1499644799
), {ALL_REPORTS}"""

CHECKED_REQUESTS = """
typed AS (
    SELECT request_id, route, replace(trim(route, '/'), '/', '_') AS report,
           trim(coalesce(start_date, if(route IN ('/stats/os/', '/stats/device/'), '0', '1000000000')), ' ') AS s,
           trim(coalesce(end_date, '1500000000'), ' ') AS e
    FROM report_requests
), calls AS (
    SELECT request_id AS scope, report, try_cast(s AS BIGINT) AS low, try_cast(e AS BIGINT) AS high, CASE
        WHEN NOT regexp_full_match(route, '/((users|domains)/(total|unique)|stats/(browser|os|device))/')
            THEN 'unknown_route'
        WHEN NOT (regexp_full_match(s, '-?[0-9]{1,18}') AND regexp_full_match(e, '-?[0-9]{1,18}')) THEN 'bad_bounds'
        WHEN low > high THEN 'wrong_dates'
    END AS fault
    FROM typed
)"""

REPORT_REQUEST_ANSWERS = f"""WITH {DECODED_RECORDS}, {CHECKED_REQUESTS},
scopes AS (SELECT scope FROM calls WHERE fault IS NULL),
scoped AS (
    SELECT scope, records.* FROM calls, records
    WHERE fault IS NULL AND name_epoch BETWEEN low - 1 AND high + 1 AND event_epoch BETWEEN low AND high
), {REPORT_ANSWERS}
SELECT scope AS request_id, label, answer FROM calls JOIN answers USING (scope, report)
UNION ALL
SELECT scope, fault, NULL FROM calls WHERE fault IS NOT NULL"""

PRUNE_BY_NAME = f"""WITH {DECODED_RECORDS}
SELECT file_name, name_epoch, coalesce(name_epoch BETWEEN 1499320799 AND 1499644800, false) AS selected,
       n_in_range, if(selected, 0, n_in_range) AS n_lost
FROM (
    SELECT file_name, checked.name_epoch, count(*) FILTER (event_epoch BETWEEN 1499320800 AND 1499644799) AS n_in_range
    FROM checked LEFT JOIN records USING (file_name, line_no) GROUP BY 1, 2
)"""

FILES_TO_PUBLISH = f"""WITH {JUDGED_LINES}, {LISTED_FILES}, {JUDGED_FILES}
SELECT path, 'processed/' || folder || '/' || base_name AS target, n_valid AS n_records,
       path IN (SELECT path FROM ingest_ledger WHERE status = 'failed') AS failed_before
FROM files WHERE is_new AND is_good"""

FILE_NAME_COLLISIONS = f"""WITH {LISTED_FILES},
contents AS (
    SELECT path, count(*) AS n, string_agg(line_no || ' ' || line, chr(10) ORDER BY line_no) AS content
    FROM log_lines GROUP BY path
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY base_name ORDER BY modified_epoch DESC, path DESC) AS age
    FROM log_files LEFT JOIN contents USING (path)
)
SELECT base_name, list(path ORDER BY path) AS paths, arg_min(path, age) AS newest_path,
       coalesce(sum(n) FILTER (age > 1), 0)::BIGINT AS hidden_lines,
       count(DISTINCT coalesce(content, '')) = 1 AS same_content
FROM ranked GROUP BY base_name HAVING count(*) > 1"""

LEDGER_DOCUMENT = """
WITH attempts AS (SELECT DISTINCT run_id, path, status, string_split(path, '/')[-1] AS name FROM ingest_ledger)
SELECT *, (SELECT max(final_date) FROM ingest_ledger) AS final_date FROM (
    SELECT 'processed_files' AS list_name, regexp_replace(name, '[.]gz$', '') AS entry, count(*) AS n_times
    FROM attempts WHERE status = 'processed' GROUP BY entry
    UNION ALL
    SELECT DISTINCT 'not_processed_files', name, 1 FROM attempts WHERE status = 'failed'
)"""

INGEST_RUN_HISTORY = """
WITH attempts AS (SELECT DISTINCT * FROM ingest_ledger)
SELECT run_id, count(*) AS n_files, count(*) FILTER (status = 'failed') AS n_failed, count(earlier) AS n_tried_before,
       count(*) FILTER (earlier = 'failed' AND status = 'processed') AS n_recovered,
       count(*) FILTER (earlier = 'processed' AND status = 'failed') AS n_broken, max(final_date) AS final_date
FROM (
    SELECT *, (SELECT arg_max(status, run_id) FROM attempts e WHERE e.path = a.path AND e.run_id < a.run_id) AS earlier
    FROM attempts a
) GROUP BY run_id"""

RECORD_FOLDER_COMPACTION = f"""WITH {DECODED_RECORDS}
SELECT DATE '1970-01-01' + floor(event_epoch / 86400)::INT AS event_day, count(*) AS n_records,
       count(DISTINCT file_name) AS n_source_files, count(DISTINCT user_id) AS n_users, count(latitude) AS n_located
FROM records WHERE event_epoch BETWEEN 0 AND 253402300799 GROUP BY event_day"""

# The expected export, excluding the "line" column because its number formatting is unspecified.
EXPORTED_MEMBERS = """
SELECT user_id, url, epoch(event_time)::BIGINT AS event_epoch, location.latitude, location.longitude,
       coalesce(location.city, 'Not available') AS city, coalesce(location.country, 'Not available') AS country,
       coalesce(user_agent.mobile::VARCHAR, '"Not available"') AS mobile_json,
       coalesce(user_agent.string, 'Not available') AS agent,
       coalesce(user_agent.os_family, 'Not available') AS os_family,
       coalesce(user_agent.browser_family, 'Not available') AS browser_family
FROM page_views"""

GEO_BLOCK_MERGE = """
WITH flagged AS (
    SELECT *, (lo - 1, latitude, longitude, city, country)
        IS DISTINCT FROM lag((hi, latitude, longitude, city, country)) OVER (ORDER BY lo) AS opens
    FROM geo_blocks
), runs AS (
    SELECT min(lo) AS lo, max(hi) AS hi, latitude, longitude, city, country, count(*) AS n_blocks
    FROM (SELECT *, sum(opens::INT) OVER (ORDER BY lo) AS run FROM flagged)
    GROUP BY run, latitude, longitude, city, country
)
SELECT *, lead(lo) OVER (ORDER BY lo) - hi - 1 AS gap_after FROM runs"""

STORE_REPLACE_FILES = f"""WITH {ENRICHED_LINES}, {LISTED_FILES}, {JUDGED_FILES},
uploads AS (SELECT path FROM files WHERE is_new AND is_good),
merged AS (
    SELECT source_path, 'kept' AS action, user_id, location.latitude, user_agent.mobile,
           epoch(event_time)::BIGINT AS event_epoch
    FROM page_views WHERE source_path NOT IN (SELECT path FROM uploads)
    UNION ALL
    SELECT path, if(path IN (SELECT source_path FROM page_views), 'replaced', 'added'), user_id, latitude, mobile,
           event_epoch
    FROM enriched WHERE path IN (SELECT path FROM uploads)
)
SELECT source_path, action, count(*) AS n_records, count(DISTINCT user_id) AS n_users, count(latitude) AS n_located,
       count(*) FILTER (mobile) AS n_mobile, max(event_epoch) AS last_epoch
FROM merged GROUP BY source_path, action"""

STORE_RECLASSIFY_AGENTS = f"""
WITH agents AS (SELECT DISTINCT user_agent.string AS agent FROM page_views), {CLASSES_OF_AGENTS},
compared AS (
    SELECT agent, unnest(['browser_family', 'os_family', 'mobile']) AS field_name,
           unnest([user_agent.browser_family, user_agent.os_family, user_agent.mobile::VARCHAR]) AS stored_value,
           unnest([browser_family, os_family, mobile::VARCHAR]) AS new_value
    FROM page_views JOIN classes ON agent = user_agent.string
)
SELECT field_name, coalesce(stored_value, 'Not available') AS old_value, new_value, count(*) AS n_views,
       count(DISTINCT agent) AS n_agents
FROM compared WHERE old_value <> new_value GROUP BY 1, 2, 3"""
