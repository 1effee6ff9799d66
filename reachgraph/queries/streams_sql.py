"""DuckDB reference SQL for the streaming query results after all input is processed."""

from reachgraph.queries.audiences_sql import FIRST_SEEN
from reachgraph.queries.inputs import CAMPAIGN_HOST
from reachgraph.queries.inputs_sql import (
    INTERACTIONS,
    ITEM_PAIRS,
    PAGEVIEWS,
    PAGEVIEWS_FROM_LINES,
    STORED_EDGES,
    UPLOADED_RATINGS,
    USABLE_RATINGS,
)

STREAM_PAGEVIEW_LOAD = f"""
WITH {PAGEVIEWS_FROM_LINES}
SELECT host, visit_date, count(*) AS page_views, count(DISTINCT visitor_id) AS visitors
FROM pageviews GROUP BY ALL"""

STREAM_NEW_VISITORS = f"""
SELECT host, first_date AS visit_date, count(*) AS visitors FROM ({FIRST_SEEN}) GROUP BY ALL"""

STREAM_SEGMENT_MEMBERS = f"""
WITH {PAGEVIEWS},
progress AS (
    SELECT request_id, visitor_id, log_date, if(conj = 1, list_unique(hosts), 1) AS needed,
        count(DISTINCT host) OVER (PARTITION BY request_id, visitor_id ORDER BY log_date) AS so_far
    FROM segment_requests JOIN identified ON list_contains(hosts, host)
)
SELECT request_id, visitor_id, min(log_date) AS member_since
FROM progress WHERE so_far >= needed GROUP BY ALL"""

STREAM_LOOKALIKE = f"""
WITH {PAGEVIEWS}, {STORED_EDGES}
SELECT neighbor_id AS user_id, avg(similarity) AS score, count(*) AS n_seeds
FROM close_edges e JOIN visits ON visitor_id = e.user_id::VARCHAR
WHERE host = '{CAMPAIGN_HOST}' GROUP BY neighbor_id"""

STREAM_ACTIVE_USERS = f"""
WITH {INTERACTIONS}
SELECT user_id, count(*) AS n_interactions, sum(rating)::BIGINT AS n_clicks,
    list(log_date ORDER BY log_date)[3] AS active_since
FROM interactions GROUP BY user_id HAVING count(*) >= 3"""

STREAM_ITEM_SIMILARITY = f"""
WITH {INTERACTIONS}, {ITEM_PAIRS} SELECT id_a, id_b, n, cosine, correlation FROM item_pairs"""

STREAM_RATING_UPLOADS = f"""
WITH {USABLE_RATINGS}, {UPLOADED_RATINGS}
SELECT user_id, item_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
    max(upload_id) AS last_upload_id
FROM (SELECT * FROM uploaded UNION ALL BY NAME SELECT * FROM usable) GROUP BY ALL"""
