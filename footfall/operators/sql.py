"""The operators stated in plain DuckDB SQL, which the tests compare them with.

The fragments at the top are common table expressions that the statements of other packages build on.
"""

JUDGED_LINES = r"""
fields AS (
    SELECT path, line_no, line, len(f)::INT AS n_fields, f[1] AS date_text, f[2] AS time_text, f[3] AS user_id,
           f[4] AS url, f[5] AS addresses, f[6] AS agent,
           coalesce(array_to_string(p[greatest(len(p) - 3, 1):len(p) - 1], '/'), '') AS folder
    FROM (SELECT *, string_split(line, chr(9)) AS f, string_split(path, '/') AS p FROM log_lines)
), faults AS (
    SELECT *, CASE
        WHEN n_fields < 5 THEN 'too_few_fields'
        WHEN NOT regexp_matches(date_text, '^\d{4}-\d\d-\d\d') THEN 'bad_date'
        WHEN NOT regexp_matches(time_text, '^\d\d:\d\d:\d\d') THEN 'bad_time'
        WHEN NOT regexp_matches(user_id, '^[[:alnum:]]{40}') THEN 'bad_user'
        WHEN NOT regexp_matches(url, '^https?://[[:alnum:]]{40}/[[:alnum:]]{40}') THEN 'bad_url'
        WHEN addresses <> '-'
            AND NOT regexp_full_match(replace(addresses, ' ', '') || ',', '((\d{1,3}\.){3}\d{1,3},)+')
            THEN 'bad_address'
        WHEN n_fields = 5 THEN 'no_agent'
        WHEN date_text LIKE '0000%' OR strftime(moment, '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM spelled THEN 'bad_moment'
    END AS reason
    FROM (
        SELECT *, rtrim(date_text, ' ') || ' ' || time_text AS spelled,
               try_strptime(spelled, '%Y-%m-%d %H:%M:%S') AS moment
        FROM fields
    )
), judged AS (
    SELECT *, CASE WHEN reason IS NULL THEN 'valid' WHEN reason IN ('no_agent', 'bad_moment') THEN 'poison'
                   ELSE 'rejected' END AS state,
           CASE WHEN reason IS NULL THEN epoch(moment)::BIGINT END AS event_epoch
    FROM faults
), valid AS (
    SELECT * FROM judged WHERE state = 'valid'
), hops AS (
    SELECT path, line_no, user_id, agent, hop::INT AS hop, chain[hop] AS address, hop = len(chain) AS is_last,
           string_split(chain[hop], '.')::BIGINT[] AS g,
           CASE WHEN list_max(g) <= 255 THEN g[1] * 16777216 + g[2] * 65536 + g[3] * 256 + g[4] END AS address_number
    FROM (
        SELECT *, unnest(range(1, len(chain) + 1)) AS hop
        FROM (SELECT *, string_split(replace(addresses, ' ', ''), ',') AS chain FROM valid WHERE addresses <> '-')
    )
)"""

LOCATED_LINES = """
last_hops AS (
    SELECT * FROM (SELECT * FROM hops WHERE is_last) LEFT JOIN geo_blocks ON address_number BETWEEN lo AND hi
), located AS (
    SELECT valid.*, address AS last_address, lo AS block_lo, latitude, longitude, city, country
    FROM valid LEFT JOIN last_hops USING (path, line_no)
)"""

CLASSES_OF_AGENTS = """
classes AS (
    SELECT agent,
           coalesce(arg_min(family, priority) FILTER (kind = 'browser'), 'Other') AS browser_family,
           coalesce(arg_min(family, priority) FILTER (kind = 'os'), 'Other') AS os_family,
           coalesce(arg_min(family, priority) FILTER (kind = 'mobile') = 'mobile', false) AS mobile
    FROM agents LEFT JOIN agent_rules ON regexp_matches(agent, pattern)
    GROUP BY agent
)"""

LOGGED_AGENTS = (
    "agents AS (SELECT agent, count(*) AS n_lines FROM valid GROUP BY agent)"
)

ENRICHED_LINES = f"""{JUDGED_LINES}, {LOCATED_LINES}, {LOGGED_AGENTS}, {CLASSES_OF_AGENTS},
enriched AS (SELECT * FROM located JOIN classes USING (agent))"""

LISTED_FILES = """
marks AS (
    SELECT (SELECT coalesce(max(final_date), 1000000000) FROM ingest_ledger) AS old_mark,
           (SELECT max(epoch(modified_at)) FROM bucket_objects WHERE starts_with(path, 'data/')) AS latest_upload
), log_files AS (
    SELECT path, size_bytes, epoch(modified_at)::BIGINT AS modified_epoch, string_split(path, '/') AS p,
           p[-1] AS base_name, array_to_string(p[greatest(len(p) - 3, 1):len(p) - 1], '/') AS folder,
           epoch(modified_at) > (SELECT old_mark FROM marks) AS is_new
    FROM bucket_objects WHERE starts_with(path, 'data/') AND contains(path, '.gz')
)"""

JUDGED_FILES = """
file_counts AS (
    SELECT path, count(*) FILTER (state = 'valid') AS n_valid, count(*) FILTER (state = 'rejected') AS n_rejected,
           count(*) FILTER (state = 'poison') AS n_poison, count(state) AS n_lines,
           min(line_no) FILTER (state = 'poison') AS first_poison_line
    FROM log_files LEFT JOIN judged USING (path) GROUP BY path
), files AS (
    SELECT *, n_valid > 0 AND n_poison = 0 AS is_good FROM log_files JOIN file_counts USING (path)
)"""

DECODED_RECORDS = """
documents AS (
    SELECT file_name, line_no, try_cast(regexp_extract(file_name, '-([0-9]{1,18})$', 1) AS BIGINT) AS name_epoch,
           CASE WHEN json_valid(replace(line, '''', '')) THEN replace(line, '''', '') ELSE '{}' END AS j
    FROM record_lines
), checked AS (
    SELECT *, coalesce(json_type(j, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND json_type(j, '$.url') = 'VARCHAR' AND json_type(j, '$.user_id') = 'VARCHAR', false) AS is_record,
        j -> 'location' AS l, j -> 'user_agent' AS a
    FROM documents
), records AS (
    SELECT file_name, line_no, name_epoch, j ->> 'user_id' AS user_id, j ->> 'url' AS url,
        try_cast(j ->> 'timestamp' AS DOUBLE) AS event_epoch,
        if(json_type(l, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), (l ->> 'latitude')::DOUBLE, NULL) AS latitude,
        if(json_type(l, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), (l ->> 'longitude')::DOUBLE, NULL)
            AS longitude,
        if(json_type(l, '$.city') = 'VARCHAR', nullif(l ->> 'city', 'Not available'), NULL) AS city,
        if(json_type(l, '$.country') = 'VARCHAR', nullif(l ->> 'country', 'Not available'), NULL) AS country,
        if(json_type(a, '$.mobile') = 'BOOLEAN', (a ->> 'mobile') = 'true', NULL) AS mobile,
        if(json_type(a, '$.string') = 'VARCHAR', a ->> 'string', NULL) AS agent,
        if(json_type(a, '$.os_family') = 'VARCHAR', nullif(a ->> 'os_family', 'Not available'), NULL) AS os_family,
        if(json_type(a, '$.browser_family') = 'VARCHAR', nullif(a ->> 'browser_family', 'Not available'), NULL)
            AS browser_family
    FROM checked WHERE is_record
)"""

LIST_NEW_FILES = f"""WITH {LISTED_FILES}
SELECT path, modified_epoch, size_bytes, path IN (SELECT path FROM ingest_ledger) AS seen_before
FROM log_files WHERE is_new"""

HIGH_WATER_MARK = f"""WITH {LISTED_FILES}
SELECT old_mark, if(n_new > 0, latest_upload, old_mark) AS new_mark, n_new, n_missed
FROM marks, (
    SELECT count(*) FILTER (is_new) AS n_new,
           count(*) FILTER (NOT is_new AND path NOT IN (SELECT path FROM ingest_ledger)) AS n_missed
    FROM log_files
)"""

FILE_STATUS = f"""WITH {JUDGED_LINES}, {LISTED_FILES}, {JUDGED_FILES}
SELECT path, CASE WHEN n_lines = 0 THEN 'empty' WHEN n_poison > 0 THEN 'poison' WHEN n_valid = 0 THEN 'no_valid_line'
                  ELSE 'processed' END AS outcome,
       n_valid, n_rejected, n_poison, first_poison_line
FROM files"""

LOG_TOKENS = f"""WITH {JUDGED_LINES}
SELECT path, line_no, n_fields, date_text, time_text, user_id, url, addresses, agent FROM fields"""

VALIDATE_LINES = (
    f"WITH {JUDGED_LINES} SELECT path, line_no, state, event_epoch FROM judged"
)

CLIENT_ADDRESSES = f"WITH {JUDGED_LINES} SELECT path, line_no, hop, address, address_number, is_last FROM hops"

GEO_LOOKUP = f"""WITH {JUDGED_LINES}, {LOCATED_LINES}
SELECT path, line_no, last_address, block_lo, latitude, longitude, city, country FROM located"""

UA_CLASSIFY = f"""WITH {JUDGED_LINES}, {LOGGED_AGENTS}, {CLASSES_OF_AGENTS}
SELECT agent, n_lines, browser_family, os_family, mobile FROM agents JOIN classes USING (agent)"""

AGENT_RULE_COVERAGE = f"""WITH {JUDGED_LINES}, {LOGGED_AGENTS},
matches AS (
    SELECT kind, priority, n_lines, priority = min(priority) OVER (PARTITION BY agent, kind) AS won
    FROM agents JOIN agent_rules ON regexp_matches(agent, pattern)
)
SELECT kind, priority, family, count(won) AS agents_matched, count(*) FILTER (won) AS agents_won,
       coalesce(sum(n_lines), 0)::BIGINT AS lines_matched, coalesce(sum(n_lines) FILTER (won), 0)::BIGINT AS lines_won
FROM agent_rules LEFT JOIN matches USING (kind, priority) GROUP BY kind, priority, family"""

ENRICHED_RECORDS = f"""WITH {ENRICHED_LINES}
SELECT path, line_no, user_id, url, event_epoch, struct_pack(latitude, longitude, city, country) AS location,
       struct_pack(mobile := mobile, string := agent, os_family := os_family, browser_family := browser_family)
           AS user_agent
FROM enriched"""

RECORD_DECODE = f"""WITH {DECODED_RECORDS}
SELECT file_name, line_no, is_record, records.* EXCLUDE (file_name, line_no, name_epoch)
FROM checked LEFT JOIN records USING (file_name, line_no)"""
