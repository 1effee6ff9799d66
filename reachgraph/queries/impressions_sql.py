"""DuckDB reference SQL for the impression queries."""

from reachgraph.queries.inputs_sql import INTERACTIONS, INTERACTIONS_FROM_LINES

READ_IMPRESSION_LOG = f"""
WITH {INTERACTIONS_FROM_LINES}
SELECT line_id, status, if(status = 'ok', user_id, NULL) AS user_id,
    if(status = 'ok', item_id, NULL) AS item_id, if(status = 'ok', rating, NULL) AS rating
FROM classified"""

TO_INTERACTIONS = (
    f"WITH {INTERACTIONS} SELECT user_id, item_id, rating FROM interactions"
)

USER_ACTIVITY = f"""
WITH {INTERACTIONS}
SELECT user_id, count(*) AS n_interactions, count(DISTINCT item_id) AS n_items,
    sum(rating)::BIGINT AS n_clicks, count(*) >= 3 AS active
FROM interactions GROUP BY user_id"""

ACTIVE_USERS = f"SELECT user_id, n_interactions FROM ({USER_ACTIVITY}) WHERE active"

ITEM_AUDIENCE = f"""
WITH {INTERACTIONS}
SELECT item_id, count(*) AS n_interactions, count(DISTINCT user_id) AS n_users,
    sum(rating)::BIGINT AS n_clicks, avg(rating) AS click_rate
FROM interactions GROUP BY item_id"""

WITH_USER_ACTIVITY = f"""
SELECT *, count(*) OVER (PARTITION BY user_id) AS n_interactions FROM ({TO_INTERACTIONS})
QUALIFY n_interactions >= 3"""

WITH_ITEM_AUDIENCE = f"""
SELECT *, count(*) OVER (PARTITION BY item_id) AS item_audience FROM ({TO_INTERACTIONS})"""

HEAD_ROWS = f"""
SELECT (row_number() OVER (ORDER BY user_id, item_id, rating))::INT AS position, *
FROM ({WITH_ITEM_AUDIENCE}) QUALIFY position <= 15"""
