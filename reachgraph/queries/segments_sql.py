"""DuckDB reference SQL for the exact results of the segment queries."""

from reachgraph.queries.inputs import CAMPAIGN_HOST, PARTNER_HOST, PORTAL_HOST
from reachgraph.queries.inputs_sql import PAGEVIEWS, REQUEST_MEMBERS, SEGMENTS

_CAMPAIGN_VISITORS = f"SELECT visitor_id FROM visits WHERE host = '{CAMPAIGN_HOST}'"
_PARTNER_VISITORS = f"SELECT visitor_id FROM visits WHERE host = '{PARTNER_HOST}'"

SEGMENT_UNION = f"WITH {PAGEVIEWS} {_CAMPAIGN_VISITORS} UNION {_PARTNER_VISITORS}"

SEGMENT_INTERSECTION = (
    f"WITH {PAGEVIEWS} {_CAMPAIGN_VISITORS} INTERSECT {_PARTNER_VISITORS}"
)

FLEXIBLE_SEGMENT = f"""
WITH {PAGEVIEWS}
SELECT visitor_id, portal + elsewhere AS page_views
FROM (
    SELECT visitor_id, count(*) FILTER (host = '{PORTAL_HOST}') AS portal,
        count(*) FILTER (host = '{CAMPAIGN_HOST}' OR host = '{PARTNER_HOST}' AND path1 = 'news')
            AS elsewhere
    FROM identified GROUP BY visitor_id
)
WHERE portal > 0 AND elsewhere > 0"""

CREATE_SEGMENT = f"""
WITH {PAGEVIEWS}, {REQUEST_MEMBERS}
SELECT request_id, name, visitor_id, count(visitor_id) OVER (PARTITION BY request_id) AS size
FROM segment_requests LEFT JOIN request_members USING (request_id)"""

SEGMENT_SUMMARY = f"SELECT DISTINCT request_id, name, size FROM ({CREATE_SEGMENT})"

SAVE_SEGMENT = f"""
WITH {PAGEVIEWS}, {REQUEST_MEMBERS}, {SEGMENTS},
added AS (
    SELECT name, min(request_id) AS request_id FROM segment_requests
    WHERE save = 1 AND name NOT IN (SELECT name FROM entries) GROUP BY name
),
held AS (
    SELECT name, NULL AS request_id, member_id FROM entries LEFT JOIN members USING (name)
    UNION ALL
    SELECT name, request_id, visitor_id FROM added LEFT JOIN request_members USING (request_id)
)
SELECT name, request_id, count(member_id) AS size, min(member_id) AS first_member,
    max(member_id) AS last_member
FROM held GROUP BY ALL"""

OVERWRITE_SEGMENTS = f"""
WITH {PAGEVIEWS}, {REQUEST_MEMBERS}, {SEGMENTS},
saved AS (
    SELECT name, max(request_id) AS request_id FROM segment_requests WHERE save = 1 GROUP BY name
),
old_sizes AS (
    SELECT name, count(member_id) AS old_size
    FROM entries LEFT JOIN members USING (name) GROUP BY name
),
new_sizes AS (
    SELECT saved.name, count(visitor_id) AS new_size, count(member_id) AS stayed
    FROM saved LEFT JOIN request_members USING (request_id)
    LEFT JOIN members ON members.name = saved.name AND member_id = visitor_id
    GROUP BY saved.name
)
SELECT name,
    CASE WHEN new_size IS NULL THEN 'kept' WHEN old_size IS NULL THEN 'added' ELSE 'replaced' END
        AS change,
    coalesce(new_size, old_size) AS size,
    coalesce(new_size - stayed, 0) AS gained, coalesce(old_size - stayed, 0) AS lost
FROM old_sizes FULL JOIN new_sizes USING (name)"""

READ_SEGMENTS = """
SELECT entry_no, name, stated_size, coalesce(len(member_ids), 0) AS listed,
    coalesce(list_unique(member_ids), 0)::BIGINT AS size,
    stated_size IS NOT DISTINCT FROM size AS size_ok,
    entry_no = min(entry_no) OVER (PARTITION BY name) AS in_force
FROM segment_store"""

SEGMENT_MEMBERS = f"""
WITH {SEGMENTS}
SELECT name, member_id,
    CASE WHEN entry_no IS NULL THEN 'unknown' WHEN member_id IS NULL THEN 'empty' ELSE 'found' END
        AS status
FROM (SELECT DISTINCT name FROM lookalike_requests)
LEFT JOIN entries USING (name) LEFT JOIN members USING (name)"""

SEGMENT_OVERLAP = f"""
WITH {SEGMENTS}, sized AS (SELECT *, count(*) OVER (PARTITION BY name) AS size FROM members)
SELECT a.name AS name_a, b.name AS name_b, count(*) AS size_all,
    a.size + b.size - count(*) AS size_any, size_all / size_any AS overlap
FROM sized a JOIN sized b ON a.member_id = b.member_id AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size"""

SEGMENT_MATCH_RATE = f"""
WITH {SEGMENTS},
flagged AS (
    SELECT name, member_id,
        member_id IN (SELECT visitor_id FROM page_hits) AS navigated,
        member_id IN (SELECT user_id::VARCHAR FROM impressions) AS shown,
        member_id IN (SELECT user_id::VARCHAR FROM neighbor_store) AS linked
    FROM entries LEFT JOIN members USING (name)
)
SELECT name, count(member_id) AS size, count(*) FILTER (navigated) AS in_navigation,
    count(*) FILTER (shown) AS in_impressions, count(*) FILTER (linked) AS in_graph,
    in_graph / nullif(size, 0) AS match_rate
FROM flagged GROUP BY name"""

SEGMENT_HOST_PROFILE = f"""
WITH {PAGEVIEWS}, {SEGMENTS},
member_visits AS (SELECT name, member_id, host FROM members JOIN visits ON member_id = visitor_id),
counts AS (SELECT name, host, count(*) AS members FROM member_visits GROUP BY ALL),
seen AS (SELECT name, count(DISTINCT member_id) AS seen FROM member_visits GROUP BY name),
shares AS (
    SELECT host, count(*) / (SELECT count(DISTINCT visitor_id) FROM visits) AS share
    FROM visits GROUP BY host
)
SELECT name, (row_number() OVER (PARTITION BY name ORDER BY members DESC, host))::INT AS rank,
    host, members, members / seen / share AS lift
FROM counts JOIN seen USING (name) JOIN shares USING (host)
QUALIFY rank <= 5"""

EXPORT_SEGMENTS = f"""
WITH {SEGMENTS}
SELECT dense_rank() OVER (ORDER BY entry_no) - 1 AS position, name,
    count(member_id) OVER (PARTITION BY name) AS size, member_id
FROM entries LEFT JOIN members USING (name)"""
