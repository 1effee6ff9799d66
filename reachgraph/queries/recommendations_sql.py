"""DuckDB reference SQL for the exact results of the recommendation queries."""

from reachgraph.queries.inputs_sql import (
    INTERACTIONS,
    UPLOADED_RATINGS,
    USABLE_RATINGS,
    pair_stats_sql,
)

_ORDER_BY_PREDICTION = "ORDER BY round(prediction, 6) DESC, item_id"


def _predictions_sql(table: str) -> str:
    return f"""
    rated AS (SELECT user_id, item_id, avg(rating) AS rating FROM {table} GROUP BY ALL),
    positive AS (SELECT * FROM ({pair_stats_sql(table, "item_id", "user_id")}) WHERE cosine > 0),
    sims AS (
        SELECT id_a AS item_id, id_b AS other_id, cosine FROM positive
        UNION ALL SELECT id_b, id_a, cosine FROM positive
    ),
    predictions AS (
        SELECT user_id, sims.item_id, sum(cosine * rating) / sum(cosine) AS prediction,
            count(*) AS n_items
        FROM rated JOIN sims ON rated.item_id = other_id GROUP BY ALL
    ),
    unrated AS (SELECT * FROM predictions ANTI JOIN rated USING (user_id, item_id))"""


PREDICT_RATINGS = f"""
WITH {USABLE_RATINGS}, {_predictions_sql("usable")}
SELECT request_id, user_id, item_id, prediction, coalesce(n_items, 0) AS n_items
FROM rating_requests LEFT JOIN predictions USING (user_id, item_id) WHERE item_id IS NOT NULL"""

RECOMMEND_TOP_N = f"""
WITH {USABLE_RATINGS}, {_predictions_sql("usable")}
SELECT request_id, user_id,
    (row_number() OVER (PARTITION BY request_id {_ORDER_BY_PREDICTION}))::INT AS rank, item_id, prediction
FROM (SELECT * EXCLUDE (item_id) FROM rating_requests) JOIN unrated USING (user_id)
QUALIFY rank <= top_count"""

RECOMMEND_PUBLISHERS = f"""
WITH {INTERACTIONS}, {_predictions_sql("interactions")}
SELECT user_id, (row_number() OVER (PARTITION BY user_id {_ORDER_BY_PREDICTION}))::INT AS rank,
    item_id, prediction
FROM unrated
WHERE prediction > 0
    AND user_id IN (SELECT user_id FROM interactions GROUP BY user_id HAVING count(*) >= 3)
QUALIFY rank <= 10"""

RATING_HOLDOUT_ERROR = f"""
WITH {USABLE_RATINGS},
training AS (SELECT * FROM usable WHERE (user_id::HUGEINT + item_id) % 5 != 0),
held_out AS (
    SELECT user_id, item_id, avg(rating) AS actual FROM usable
    WHERE (user_id::HUGEINT + item_id) % 5 = 0 GROUP BY ALL
), {_predictions_sql("training")}
SELECT count(*) AS cases, count(prediction) AS predicted, avg(abs(prediction - actual)) AS mae,
    sqrt(avg((prediction - actual) ** 2)) AS rmse
FROM held_out LEFT JOIN predictions USING (user_id, item_id)"""

ADD_RATINGS = f"""
WITH {UPLOADED_RATINGS}
SELECT * FROM uploaded UNION ALL SELECT user_id, item_id, rating, NULL FROM ratings"""

REFRESH_ITEM_MODEL = f"""
WITH {USABLE_RATINGS}, {UPLOADED_RATINGS},
together AS (SELECT * FROM usable UNION ALL SELECT user_id, item_id, rating FROM uploaded)
SELECT id_a, id_b, later.n, later.cosine AS similarity, earlier.cosine AS old_similarity
FROM ({pair_stats_sql("together", "item_id", "user_id")}) later
LEFT JOIN ({pair_stats_sql("usable", "item_id", "user_id")}) earlier USING (id_a, id_b)"""

RATING_UPLOAD_RECEIPTS = rf"""
WITH {UPLOADED_RATINGS},
counts AS (
    SELECT upload_id, u.user_id, count(*) FILTER (good) AS accepted,
        count(*) FILTER (NOT good AND regexp_matches(line, '[^\s\v]')) AS rejected
    FROM rating_uploads u LEFT JOIN upload_lines USING (upload_id) GROUP BY ALL
)
SELECT upload_id, user_id, position, item_id, rating, accepted, rejected
FROM counts LEFT JOIN (
    SELECT upload_id, item_id, rating,
        (row_number() OVER (PARTITION BY upload_id ORDER BY line_no) - 1)::INT AS position
    FROM upload_lines WHERE good
) USING (upload_id)"""
