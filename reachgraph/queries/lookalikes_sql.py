"""DuckDB reference SQL for the exact look-alike queries."""

from reachgraph.queries.inputs import CAMPAIGN_HOST, PARTNER_HOST
from reachgraph.queries.inputs_sql import (
    INTERACTIONS,
    INTERACTIONS_FROM_LINES,
    PAGEVIEWS,
    PAGEVIEWS_FROM_LINES,
    REQUEST_MEMBERS,
    SEGMENTS,
    STORED_EDGES,
    USER_PAIRS,
)

_SCORE_COLUMNS = "neighbor_id AS user_id, avg(similarity) AS score, count(*) AS n_seeds"
_ORDER_BY_SCORE = "ORDER BY round(score, 6) DESC, user_id"
_CAMPAIGN_VISITORS = f"SELECT visitor_id FROM visits WHERE host = '{CAMPAIGN_HOST}'"

SEED_NEIGHBORS = f"""
WITH {SEGMENTS}, {STORED_EDGES}
SELECT request_id, user_id AS seed_id, position, neighbor_id, similarity
FROM lookalike_requests JOIN members USING (name) JOIN stored_edges ON member_id = user_id::VARCHAR
WHERE similarity > min_similarity"""

LOOKALIKE = f"""
SELECT *, (row_number() OVER (PARTITION BY request_id {_ORDER_BY_SCORE}))::INT AS rank
FROM (SELECT request_id, {_SCORE_COLUMNS} FROM ({SEED_NEIGHBORS}) GROUP BY ALL)"""

LOOKALIKE_SCORES = f"""
WITH {SEGMENTS}, {STORED_EDGES}
SELECT name, {_SCORE_COLUMNS} FROM members JOIN close_edges ON member_id = user_id::VARCHAR GROUP BY ALL"""

RANK_LOOKALIKES = f"""
WITH {PAGEVIEWS}, {STORED_EDGES}
SELECT *, (row_number() OVER ({_ORDER_BY_SCORE}))::INT AS rank
FROM (SELECT {_SCORE_COLUMNS} FROM close_edges e WHERE e.user_id::VARCHAR IN ({_CAMPAIGN_VISITORS}) GROUP BY ALL)
WHERE user_id::VARCHAR NOT IN ({_CAMPAIGN_VISITORS})"""

LOOKALIKE_FROM_LOGS = f"""
WITH {PAGEVIEWS}, {INTERACTIONS}, {USER_PAIRS}
SELECT *, (row_number() OVER ({_ORDER_BY_SCORE}))::INT AS rank
FROM (
    SELECT {_SCORE_COLUMNS} FROM fresh_edges e
    WHERE similarity > 0.7::DOUBLE
        AND e.user_id::VARCHAR IN ({_CAMPAIGN_VISITORS} OR host = '{PARTNER_HOST}')
    GROUP BY ALL
)"""

REFRESH_AUDIENCES = f"""
WITH {PAGEVIEWS_FROM_LINES}, {REQUEST_MEMBERS}, {INTERACTIONS_FROM_LINES}, {USER_PAIRS}
SELECT request_id, {_SCORE_COLUMNS}
FROM request_members JOIN fresh_edges ON visitor_id = user_id::VARCHAR GROUP BY ALL"""

LOOKALIKE_PROSPECTS = f"""
WITH {SEGMENTS}
SELECT name, (row_number() OVER (PARTITION BY name {_ORDER_BY_SCORE}))::INT AS rank,
    user_id, score, n_seeds
FROM ({LOOKALIKE_SCORES}) s
WHERE NOT EXISTS (SELECT * FROM members m WHERE m.name = s.name AND member_id = user_id::VARCHAR)
QUALIFY rank <= 100"""

LOOKALIKE_REACH_CURVE = f"""
WITH {SEGMENTS}, {STORED_EDGES},
levels AS (SELECT name, unnest([0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS min_similarity FROM entries),
reached AS (
    SELECT seeds.name, neighbor_id, similarity, others.member_id IS NULL AS is_new
    FROM members seeds JOIN stored_edges ON seeds.member_id = user_id::VARCHAR
    LEFT JOIN members others ON others.name = seeds.name AND others.member_id = neighbor_id::VARCHAR
)
SELECT name, min_similarity,
    count(DISTINCT neighbor_id) FILTER (similarity > min_similarity) AS reach,
    count(DISTINCT neighbor_id) FILTER (similarity > min_similarity AND is_new) AS new_reach
FROM levels LEFT JOIN reached USING (name) GROUP BY ALL"""

LOOKALIKE_BACKTEST = f"""
WITH {SEGMENTS}, {STORED_EDGES},
known AS (SELECT name, user_id FROM members JOIN neighbor_store ON member_id = user_id::VARCHAR),
seed_users AS (SELECT * FROM known WHERE user_id % 5 != 0),
hidden_users AS (SELECT * FROM known WHERE user_id % 5 = 0),
reached AS (
    SELECT name, neighbor_id FROM seed_users JOIN close_edges USING (user_id)
    EXCEPT SELECT * FROM seed_users
),
found_users AS (SELECT * FROM reached INTERSECT SELECT * FROM hidden_users)
SELECT *, found / hidden AS recall
FROM (
    SELECT name, (SELECT count(*) FROM seed_users s WHERE s.name = h.name) AS seeds,
        count(*) AS hidden,
        (SELECT count(*) FROM reached r WHERE r.name = h.name) AS candidates,
        (SELECT count(*) FROM found_users f WHERE f.name = h.name) AS found
    FROM hidden_users h GROUP BY name
)"""

LOOKALIKE_CLICK_LIFT = f"""
WITH {SEGMENTS}, {INTERACTIONS},
seeds AS (
    SELECT request_id, TRY_CAST(member_id AS BIGINT) AS user_id
    FROM lookalike_requests JOIN members USING (name) WHERE user_id::VARCHAR = member_id
),
audiences AS (
    SELECT *, 'seeds' AS audience FROM seeds
    UNION ALL SELECT *, 'lookalikes'
    FROM (SELECT request_id, neighbor_id FROM ({SEED_NEIGHBORS}) EXCEPT SELECT * FROM seeds)
)
SELECT request_id, audience, count(DISTINCT a.user_id) AS users,
    count(DISTINCT i.user_id) AS shown_users, count(rating) AS n_interactions,
    coalesce(sum(rating), 0)::BIGINT AS n_clicks, avg(rating) AS click_rate,
    avg(rating) / nullif((SELECT avg(rating) FROM interactions), 0) AS lift
FROM (
    SELECT request_id, unnest(['seeds', 'lookalikes']) AS audience
    FROM lookalike_requests JOIN entries USING (name)
)
LEFT JOIN audiences a USING (request_id, audience) LEFT JOIN interactions i ON a.user_id = i.user_id
GROUP BY request_id, audience"""
