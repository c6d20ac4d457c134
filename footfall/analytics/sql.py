"""Reference DuckDB SQL for the analytics queries. Used for expected results in tests and not optimized for scale."""

from footfall.operators.sql import (
    JUDGED_FILES,
    JUDGED_LINES,
    LISTED_FILES,
    LOCATED_LINES,
)

VIEWS = """
v AS (
    SELECT user_id, url, source_path, loaded_at, epoch(event_time)::BIGINT AS t, event_time::DATE AS event_day,
           date_trunc('week', event_time)::DATE AS week_start, hour(event_time)::INT AS hour_of_day,
           string_split(url, '/')[-2] AS domain, location.latitude, location.longitude, location.city, location.country,
           user_agent.mobile, coalesce(user_agent.browser_family, 'Not available') AS browser_family,
           coalesce(user_agent.os_family, 'Not available') AS os_family,
           CASE user_agent.mobile WHEN true THEN 'mobile' WHEN false THEN 'not_mobile' ELSE 'Not available' END
               AS device
    FROM page_views
), visits AS (
    SELECT * FROM v WHERE domain IS NOT NULL
), placed AS (
    SELECT * FROM v WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), days AS (
    SELECT DISTINCT event_day FROM v
)"""

SESSIONS = """
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY t)::BIGINT AS session_no
    FROM (SELECT *, if(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) <= 1800, 0, 1) AS opens FROM v)
), sessions AS (
    SELECT user_id, session_no, min(t) AS start_epoch, max(t) AS end_epoch, count(*) AS n_views,
           first(url ORDER BY t, url) AS entry_url, last(url ORDER BY t, url) AS exit_url, count(DISTINCT url) AS n_urls
    FROM numbered GROUP BY user_id, session_no
)"""

MOVES = """
moves AS (
    SELECT user_id, lag(domain) OVER w AS from_domain, domain AS to_domain FROM visits
    WINDOW w AS (PARTITION BY user_id ORDER BY t, url)
    QUALIFY from_domain <> to_domain AND t - lag(t) OVER w <= 1800
)"""

DAILY_TRAFFIC = f"""WITH {VIEWS}
SELECT event_day, count(*) AS n_views, count(DISTINCT user_id) AS n_users, count(*) FILTER (by_user = 1) AS once_users,
       count(DISTINCT domain) AS n_domains, count(*) FILTER (by_domain = 1) AS once_domains
FROM (
    SELECT *, count(*) OVER (PARTITION BY event_day, user_id) AS by_user,
           count(domain) OVER (PARTITION BY event_day, domain) AS by_domain
    FROM v
) GROUP BY event_day"""

HOURLY_DEVICE_TRAFFIC = f"""WITH {VIEWS}
SELECT event_day, hour_of_day, count(user_id) AS n_views, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (v.mobile) * 100 / nullif(n_views, 0) AS mobile,
       count(*) FILTER (NOT v.mobile) * 100 / nullif(n_views, 0) AS not_mobile
FROM (SELECT event_day, unnest(range(24))::INT AS hour_of_day FROM days) LEFT JOIN v USING (event_day, hour_of_day)
GROUP BY event_day, hour_of_day"""

LOCATION_ROLLUP = f"""WITH {VIEWS}
SELECT CASE grouping(k, c) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS grain,
       coalesce(k, 'All') AS country, coalesce(c, 'All') AS city, count(*) AS n_views,
       count(DISTINCT user_id) AS n_users, count(*) * 100 / (SELECT count(*) FROM v) AS share_pct
FROM (SELECT user_id, coalesce(country, 'Not available') AS k, coalesce(city, 'Not available') AS c FROM v)
GROUP BY ROLLUP (k, c) HAVING count(*) > 0"""

LOCATION_GRID = f"""WITH {VIEWS},
cells AS (SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, user_id, city FROM placed)
SELECT cell_lat, cell_lon, count(*) AS n_views, count(DISTINCT user_id) AS n_users,
       first(city ORDER BY by_city DESC, city) AS top_city
FROM (SELECT *, count(city) OVER (PARTITION BY cell_lat, cell_lon, city) AS by_city FROM cells)
GROUP BY cell_lat, cell_lon"""

AGENT_CUBE = f"""WITH {VIEWS}
SELECT grouping(b, o, d)::INT AS rolled_up, coalesce(b, 'All') AS browser_family, coalesce(o, 'All') AS os_family,
       coalesce(d, 'All') AS device, count(*) AS n_views, count(DISTINCT user_id) AS n_users,
       count(*) * 100 / (SELECT count(*) FROM v) AS share_pct
FROM (SELECT user_id, browser_family AS b, os_family AS o, device AS d FROM v)
GROUP BY CUBE (b, o, d) HAVING count(*) > 0"""

BROWSER_SHARE_TREND = f"""WITH {VIEWS},
shares AS (
    SELECT week_start, browser_family, count(*) AS n_views,
           count(*) * 100 / sum(count(*)) OVER (PARTITION BY week_start) AS share_pct
    FROM v GROUP BY week_start, browser_family
)
SELECT s.*, if(s.week_start - 7 IN (SELECT week_start FROM shares), coalesce(p.share_pct, 0), NULL) AS previous_pct
FROM shares s LEFT JOIN shares p ON p.week_start = s.week_start - 7 AND p.browser_family = s.browser_family"""

DOMAIN_TRAFFIC_SPIKES = f"""WITH {VIEWS},
daily AS (SELECT domain, event_day, count(*) AS n_views, count(DISTINCT user_id) AS n_users FROM visits GROUP BY 1, 2)
SELECT d.domain, d.event_day, d.n_views, coalesce(sum(p.n_views), 0)::BIGINT AS prior_views, d.n_users
FROM daily d LEFT JOIN daily p ON p.domain = d.domain AND d.event_day - p.event_day BETWEEN 1 AND 7
WHERE d.n_views >= 10 AND (SELECT count(*) FROM days WHERE d.event_day - days.event_day BETWEEN 1 AND 7) = 7
GROUP BY 1, 2, 3, 5 HAVING 7 * d.n_views > 5 * prior_views"""

DOMAIN_AUDIENCE = f"""WITH {VIEWS}
SELECT domain, count(*) AS n_views, count(DISTINCT user_id) AS n_users, count(*) FILTER (by_user = 1) AS once_users,
       count(DISTINCT url) AS n_urls, count(DISTINCT country) AS n_countries,
       count(*) FILTER (mobile) * 100 / count(*) AS mobile_pct
FROM (SELECT *, count(*) OVER (PARTITION BY domain, user_id) AS by_user FROM visits) GROUP BY domain"""

TOP_DOMAINS_BY_COUNTRY = f"""WITH {VIEWS}
SELECT country, row_number() OVER (PARTITION BY country ORDER BY n_users DESC, n_views DESC, domain)::INT AS place,
       domain, n_users, n_views
FROM (
    SELECT coalesce(country, 'Not available') AS country, domain, count(DISTINCT user_id) AS n_users,
           count(*) AS n_views
    FROM visits GROUP BY 1, 2
) QUALIFY place <= 10"""

TOP_PAGES_BY_DOMAIN = f"""WITH {VIEWS}
SELECT domain, row_number() OVER (PARTITION BY domain ORDER BY count(*) DESC, url)::INT AS place, url,
       count(*) AS n_views, count(*) * 100 / sum(count(*)) OVER (PARTITION BY domain) AS share_pct
FROM visits GROUP BY domain, url QUALIFY place <= 3"""

DOMAIN_AUDIENCE_OVERLAP = f"""WITH {VIEWS},
largest AS (SELECT domain, count(DISTINCT user_id) AS n FROM visits GROUP BY domain ORDER BY n DESC, domain LIMIT 100),
members AS (SELECT DISTINCT domain, n, user_id FROM visits JOIN largest USING (domain))
SELECT a.domain AS domain_a, b.domain AS domain_b, a.n AS users_a, b.n AS users_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM members a JOIN members b ON a.user_id = b.user_id AND a.domain < b.domain GROUP BY 1, 2, 3, 4"""

USER_PROFILES = f"""WITH {VIEWS}
SELECT user_id, count(*) AS n_views, count(*) FILTER (mobile) AS mobile_views, count(DISTINCT event_day) AS active_days,
       count(DISTINCT domain) AS n_domains, min(t) AS first_epoch, max(t) AS last_epoch,
       first(domain ORDER BY by_domain DESC, domain) AS top_domain,
       first(country ORDER BY t DESC, country) FILTER (country IS NOT NULL) AS last_country
FROM (SELECT *, count(domain) OVER (PARTITION BY user_id, domain) AS by_domain FROM v) GROUP BY user_id"""

ROLLING_ACTIVE_USERS = f"""WITH {VIEWS},
seen AS (SELECT DISTINCT user_id, event_day AS day, min(event_day) OVER (PARTITION BY user_id) AS first_day FROM v)
SELECT event_day, count(DISTINCT user_id) FILTER (day = event_day) AS users_1d,
       count(DISTINCT user_id) FILTER (day > event_day - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_day = event_day) AS new_users
FROM days JOIN seen ON day BETWEEN event_day - 27 AND event_day GROUP BY event_day"""

COHORT_RETENTION = f"""WITH {VIEWS},
members AS (
    SELECT user_id, min(week_start) AS cohort_week, count(*) OVER (PARTITION BY min(week_start)) AS cohort_size
    FROM v GROUP BY user_id
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_later, count(DISTINCT user_id) AS n_users,
       cohort_size, n_users * 100 / cohort_size AS retained_pct
FROM v JOIN members USING (user_id) GROUP BY cohort_week, weeks_later, cohort_size"""

USER_SESSIONS = f"WITH {VIEWS}, {SESSIONS} SELECT * EXCLUDE (n_urls) FROM sessions"

LANDING_DOMAIN_BOUNCE = f"""WITH {VIEWS}, {SESSIONS}
SELECT string_split(entry_url, '/')[-2] AS domain, count(*) AS n_sessions, count(*) FILTER (n_urls = 1) AS n_bounces,
       n_bounces * 100 / n_sessions AS bounce_pct, avg(end_epoch - start_epoch) AS mean_seconds
FROM sessions WHERE contains(entry_url, '/') GROUP BY domain"""

CONCURRENT_SESSIONS = f"""WITH {VIEWS}, {SESSIONS},
seconds AS (SELECT user_id, session_no, unnest(range(start_epoch, end_epoch + 1)) AS t FROM sessions)
SELECT floor(t / 3600)::BIGINT * 3600 AS hour_epoch, count(DISTINCT (user_id, session_no)) AS n_sessions,
       max(n_open) AS peak_sessions, first(t ORDER BY n_open DESC, t) AS peak_epoch
FROM (SELECT *, count(*) OVER (PARTITION BY t) AS n_open FROM seconds) GROUP BY hour_epoch"""

DOMAIN_TRANSITIONS = f"""WITH {VIEWS}, {MOVES}
SELECT from_domain, to_domain, count(*) AS n_moves, count(DISTINCT user_id) AS n_users,
       count(*) * 100 / sum(count(*)) OVER (PARTITION BY from_domain) AS share_pct
FROM moves GROUP BY from_domain, to_domain"""

IMPOSSIBLE_TRAVEL = f"""WITH {VIEWS},
hops AS (
    SELECT user_id, t, t - lag(t) OVER w AS seconds,
           pow(sin(radians(latitude - lag(latitude) OVER w) / 2), 2)
           + cos(radians(latitude)) * cos(radians(lag(latitude) OVER w))
             * pow(sin(radians(longitude - lag(longitude) OVER w) / 2), 2) AS h
    FROM placed WINDOW w AS (PARTITION BY user_id ORDER BY t, latitude, longitude)
)
SELECT user_id, count(*) AS n_jumps, max(km) AS max_km, min(t) AS first_jump_epoch
FROM (SELECT *, 2 * 6371 * asin(sqrt(least(h, 1))) AS km FROM hops WHERE h IS NOT NULL)
WHERE km > 500 AND km > 1000 * seconds / 3600 GROUP BY user_id"""

BURST_USERS = f"""WITH {VIEWS}
SELECT user_id, max(n) AS peak_views, first(t ORDER BY n DESC, t) AS peak_epoch, count(*) AS n_views
FROM (SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY t RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS n FROM v)
GROUP BY user_id HAVING peak_views >= 20"""

URL_DOMAIN_AUDIT = f"""WITH {VIEWS}
SELECT host, count(*) AS n_views, count(*) FILTER (domain <> host) AS n_off,
       count(DISTINCT domain) FILTER (domain <> host) AS n_false_domains
FROM (SELECT domain, string_split(url, '/')[3] AS host FROM v) GROUP BY host HAVING n_off > 0"""

LATE_ARRIVAL_PROFILE = f"""WITH {VIEWS}
SELECT *, sum(n_views) OVER (PARTITION BY event_day ORDER BY days_late) * 100
          / sum(n_views) OVER (PARTITION BY event_day) AS complete_pct
FROM (
    SELECT event_day, (loaded_at::DATE - event_day)::INT AS days_late, count(*) AS n_views,
           count(DISTINCT source_path) AS n_files
    FROM v GROUP BY 1, 2
)"""

STORE_LEDGER_RECONCILE = """
SELECT path, ledger_status, coalesce(n, 0) AS n_records, CASE
    WHEN ledger_status IS NULL THEN 'unrecorded'
    WHEN ledger_status = 'processed' AND n IS NULL THEN 'missing_records'
    WHEN ledger_status = 'failed' AND n > 0 THEN 'stale_records'
    ELSE 'ok'
END AS finding
FROM (SELECT path, arg_max(status, run_id) AS ledger_status FROM ingest_ledger GROUP BY path)
FULL JOIN (SELECT source_path AS path, count(*) AS n FROM page_views GROUP BY source_path) USING (path)"""

COLLECTOR_GAPS = r"""
WITH uploads AS (
    SELECT DISTINCT regexp_extract(path, '([^/]+)-[0-9]{1,18}\.gz$', 1) AS collector,
           try_cast(regexp_extract(path, '-([0-9]{1,18})\.gz$', 1) AS BIGINT) AS e
    FROM (SELECT path FROM bucket_objects UNION SELECT path FROM ingest_ledger) WHERE starts_with(path, 'data/')
), steps AS (
    SELECT a.collector, a.e AS last_before, min(b.e) AS first_after, min(b.e) - a.e AS step
    FROM uploads a LEFT JOIN uploads b ON a.collector = b.collector AND a.e < b.e WHERE a.collector <> '' GROUP BY 1, 2
), cadences AS (
    SELECT collector, first(step ORDER BY n DESC, step) AS cadence
    FROM (SELECT collector, step, count(*) AS n FROM steps WHERE step > 0 GROUP BY 1, 2) GROUP BY collector
), timed AS (
    SELECT collector, last_before, first_after,
           coalesce(cadence, (SELECT step FROM steps WHERE step > 0 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS c,
           least((SELECT max(last_before) FROM steps),
                 (SELECT max(epoch(modified_at))::BIGINT FROM bucket_objects WHERE starts_with(path, 'data/'))) AS now
    FROM steps LEFT JOIN cadences USING (collector)
)
SELECT collector, last_before, first_after, c AS cadence,
       (coalesce(first_after, now) - last_before) // c - 1 AS n_missing
FROM timed WHERE n_missing > 0"""

COLLECTOR_HEALTH = rf"""WITH {JUDGED_LINES}, {LISTED_FILES}, {JUDGED_FILES}
SELECT regexp_extract(base_name, '^(.+)-[0-9]{{1,18}}\.gz$', 1) AS collector, count(DISTINCT path) AS n_files,
       count(DISTINCT path) FILTER (NOT is_good) AS n_failing, count(state) AS n_lines,
       count(reason) * 100 / nullif(count(state), 0) AS bad_pct,
       count(*) FILTER (event_epoch > modified_epoch) AS n_ahead,
       count(*) FILTER (event_epoch < modified_epoch - 172800) AS n_stale
FROM files LEFT JOIN judged USING (path) GROUP BY collector HAVING collector <> ''"""

REJECT_COUNTS = f"""WITH {JUDGED_LINES}
SELECT folder, reason, count(*) AS n_lines, count(DISTINCT path) AS n_files,
       count(*) * 100 / sum(count(*)) OVER (PARTITION BY folder) AS share_pct
FROM judged GROUP BY folder, reason QUALIFY reason IS NOT NULL"""

REPEATED_LINES = f"""WITH {JUDGED_LINES}
SELECT path, count(*) FILTER (nth = 1) AS n_original, count(*) FILTER (nth > 1 AND home = path) AS n_repeat_within,
       count(*) FILTER (home <> path) AS n_repeat_across
FROM (
    SELECT path, row_number() OVER w AS nth, first_value(path) OVER w AS home FROM valid
    WINDOW w AS (PARTITION BY line ORDER BY path, line_no)
) GROUP BY path"""

UNLOCATED_NETWORKS = f"""WITH {JUDGED_LINES}, {LOCATED_LINES}
SELECT g[1] || '.' || g[2] AS network, count(*) AS n_lines, count(*) FILTER (lo IS NULL) AS n_unlocated,
       count(DISTINCT address_number) FILTER (lo IS NULL) AS n_addresses,
       count(DISTINCT user_id) FILTER (lo IS NULL) AS n_users
FROM last_hops WHERE address_number IS NOT NULL GROUP BY network HAVING n_unlocated > 0"""

SHARED_ADDRESSES = f"""WITH {JUDGED_LINES}, {LOCATED_LINES}
SELECT address_number, count(DISTINCT user_id) AS n_users, count(DISTINCT agent) AS n_agents, count(*) AS n_lines,
       count(*) FILTER (hop > 1) AS n_forwarded, country
FROM last_hops WHERE address_number IS NOT NULL GROUP BY address_number, country HAVING n_users >= 5"""

PAGE_FUNNELS = """
WITH steps AS (
    SELECT string_split(url, '/')[-2] AS domain, url,
           row_number() OVER (PARTITION BY domain ORDER BY count(*) DESC, url)::INT AS step_no
    FROM page_views WHERE contains(url, '/') GROUP BY url
    QUALIFY step_no <= 3 AND count(*) OVER (PARTITION BY domain) >= 3
), visits AS (
    SELECT DISTINCT domain, step_no, user_id, epoch(event_time) AS t FROM page_views JOIN steps USING (url)
), second AS (
    SELECT domain, user_id, a.t AS began, b.t FROM visits a JOIN visits b USING (domain, user_id)
    WHERE a.step_no = 1 AND b.step_no = 2 AND b.t > a.t AND b.t <= a.t + 1800
), reached AS (
    SELECT domain, step_no, user_id FROM visits WHERE step_no = 1
    UNION SELECT domain, 2, user_id FROM second
    UNION SELECT domain, 3, user_id FROM second b JOIN visits c USING (domain, user_id)
          WHERE c.step_no = 3 AND c.t > b.t AND c.t <= began + 1800
)
SELECT domain, step_no, url, count(user_id) AS n_users,
       count(user_id) * 100 / first(count(user_id)) OVER (PARTITION BY domain ORDER BY step_no) AS conversion_pct
FROM steps LEFT JOIN reached USING (domain, step_no) GROUP BY domain, step_no, url"""
