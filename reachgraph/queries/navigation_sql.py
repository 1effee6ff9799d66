"""DuckDB reference SQL for the navigation queries."""

from reachgraph.queries.inputs_sql import (
    PAGEVIEWS,
    PAGEVIEWS_FROM_LINES,
    parse_date_sql,
)

_TRAFFIC_AGGREGATES = (
    "count(*) AS page_views, count(DISTINCT visitor_id) AS visitors FROM pageviews"
)

READ_NAVIGATION_LOG = f"WITH {PAGEVIEWS_FROM_LINES} SELECT * FROM hits"

ENRICH_PAGEVIEWS = f"WITH {PAGEVIEWS_FROM_LINES} SELECT * FROM pageviews"

VALIDATE_NAVIGATION_LOG = f"""
SELECT file_name, count(*) AS lines,
    count(*) FILTER (len(f) < 19) AS short_lines,
    count(*) FILTER (len(f) > 19) AS long_lines,
    count(*) FILTER (len(f) >= 19 AND f[3] = '') AS no_visitor,
    count(*) FILTER (len(f) >= 19 AND NOT contains(f[10], '//')) AS no_host,
    count(*) FILTER (len(f) >= 19 AND {parse_date_sql("f[6]")} IS NULL) AS no_date
FROM (SELECT file_name, string_split(line, ',') AS f FROM nav_lines)
GROUP BY file_name"""

VISIT_DATE = (
    f"WITH {PAGEVIEWS} SELECT visit_date, log_date, {_TRAFFIC_AGGREGATES} GROUP BY ALL"
)

URL_STRIP_SCHEME = (
    f"WITH {PAGEVIEWS} SELECT url_clean, {_TRAFFIC_AGGREGATES} GROUP BY ALL"
)

URL_HOST = f"WITH {PAGEVIEWS} SELECT host, {_TRAFFIC_AGGREGATES} GROUP BY ALL"

URL_PATH_LEVELS = f"""
WITH {PAGEVIEWS}
SELECT url, url_clean, host, path1, path2,
    coalesce(string_split(url_clean, '/')[4], '0') AS path3,
    coalesce(string_split(url_clean, '/')[5], '0') AS path4,
    count(*) AS page_views
FROM pageviews GROUP BY ALL"""

DAILY_PAGE_VIEWS = f"""
WITH {PAGEVIEWS}
SELECT visit_date, count(*) AS visits, count(DISTINCT visitor_id) AS visitors
FROM pageviews GROUP BY ALL"""

DROP_NULL_ROWS = """
SELECT visitor_id, hit_time, url, action, country, province FROM page_hits
WHERE coalesce(visitor_id, hit_time, url, action, country, province) IS NOT NULL"""
