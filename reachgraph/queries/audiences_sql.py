"""DuckDB reference SQL for the exact audience queries."""

from reachgraph.queries.inputs import PORTAL_HOST
from reachgraph.queries.inputs_sql import PAGEVIEWS

DISTINCT_HOSTS = f"WITH {PAGEVIEWS} SELECT DISTINCT host FROM pageviews"

HOST_AUDIENCE = (
    f"WITH {PAGEVIEWS} SELECT visitor_id FROM visits WHERE host = '{PORTAL_HOST}'"
)

FIRST_SEEN = f"""
WITH {PAGEVIEWS}
SELECT host, visitor_id, min(visit_date) AS first_date, max(visit_date) AS last_date,
    count(*) AS page_views
FROM identified GROUP BY ALL"""

MERGE_FIRST_SEEN = FIRST_SEEN

NEW_VISITORS_DAILY = f"""
SELECT first_date AS visit_date, count(*) AS visitors
FROM ({FIRST_SEEN}) WHERE host = '{PORTAL_HOST}' GROUP BY ALL"""

HOST_GROWTH = f"""
SELECT host, first_date AS visit_date, count(*) AS new_visitors,
    (sum(count(*)) OVER (PARTITION BY host ORDER BY first_date))::BIGINT AS audience
FROM ({FIRST_SEEN}) WHERE first_date IS NOT NULL GROUP BY host, first_date"""

VISIT_FREQUENCY = f"""
SELECT host, page_views, count(*) AS visitors,
    (sum(count(*)) OVER (PARTITION BY host ORDER BY page_views DESC))::BIGINT AS visitors_at_least
FROM ({FIRST_SEEN}) GROUP BY host, page_views"""

SECTION_AUDIENCES = f"""
WITH {PAGEVIEWS}
SELECT depth, host, if(depth >= 1, path1, NULL) AS path1, if(depth >= 2, path2, NULL) AS path2,
    count(*) AS page_views, count(DISTINCT visitor_id) AS visitors
FROM (SELECT *, unnest([0, 1, 2]) AS depth FROM identified) GROUP BY 1, 2, 3, 4"""

VISITOR_RETENTION = f"""
WITH {PAGEVIEWS},
weeks AS (
    SELECT host, visitor_id, week, min(week) OVER (PARTITION BY host, visitor_id) AS cohort_week
    FROM (SELECT *, visit_date - (isodow(visit_date) - 1)::INT AS week FROM identified)
    WHERE week IS NOT NULL
),
cohorts AS (SELECT host, cohort_week, count(DISTINCT visitor_id) AS size FROM weeks GROUP BY ALL)
SELECT host, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later,
    count(DISTINCT visitor_id) AS visitors, count(DISTINCT visitor_id) / size AS share
FROM weeks JOIN cohorts USING (host, cohort_week) GROUP BY host, cohort_week, week, size"""

HOST_OVERLAP = f"""
WITH {PAGEVIEWS}, sized AS (SELECT *, count(*) OVER (PARTITION BY host) AS size FROM visits)
SELECT a.host AS host_a, b.host AS host_b, a.size AS size_a, b.size AS size_b,
    count(*) AS size_all, a.size + b.size - count(*) AS size_any,
    count(*) / sqrt(a.size * b.size) AS similarity
FROM sized a JOIN sized b ON a.visitor_id = b.visitor_id AND a.host < b.host
GROUP BY a.host, b.host, a.size, b.size"""

_TIMESTAMP_PATTERN = (
    r"^[\s\v]*(\d{4}-\d\d?-\d\d?)[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)"
)

VISITOR_SESSIONS = f"""
WITH {PAGEVIEWS},
timed AS (
    SELECT visitor_id, host,
        visit_date + TRY_CAST(regexp_extract(hit_time, '{_TIMESTAMP_PATTERN}', 2) AS TIME) AS seen
    FROM identified WHERE seen IS NOT NULL
),
paused AS (
    SELECT *, seen - lag(seen) OVER (PARTITION BY visitor_id ORDER BY seen) AS pause FROM timed
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > INTERVAL 30 MINUTE)
        OVER (PARTITION BY visitor_id ORDER BY seen) AS session_no
    FROM paused
)
SELECT visitor_id, session_no, min(seen) AS started_at,
    date_diff('second', min(seen), max(seen)) AS seconds, count(*) AS page_views,
    count(DISTINCT host) AS n_hosts, first(host ORDER BY seen, host) AS entry_host,
    last(host ORDER BY seen, host) AS exit_host
FROM numbered GROUP BY visitor_id, session_no"""
