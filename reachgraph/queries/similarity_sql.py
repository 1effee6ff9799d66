"""DuckDB reference SQL for the exact results of the similarity queries."""

from reachgraph.queries.inputs import TARGET_ENTITY_ID
from reachgraph.queries.inputs_sql import (
    INTERACTIONS,
    INTERACTIONS_FROM_LINES,
    ITEM_PAIRS,
    USER_PAIRS,
)

_WITH_PAIRS = f"WITH {INTERACTIONS}, {USER_PAIRS}, {ITEM_PAIRS}"


def _copair_counts_sql(table: str, entity_col: str, join_key: str) -> str:
    return f"""{_WITH_PAIRS}
    SELECT a.{join_key}, count(DISTINCT a.{entity_col}) AS entities,
        count(DISTINCT (a.{entity_col}, b.{entity_col})) FILTER (a.{entity_col} < b.{entity_col}) AS pairs,
        count(*) FILTER (a.{entity_col} < b.{entity_col}) AS matches
    FROM {table} a JOIN {table} b ON a.{join_key} = b.{join_key} GROUP BY a.{join_key}"""


def _select_pair_stats_sql(pairs_table: str, entity_col: str) -> str:
    return f"""{_WITH_PAIRS}
    SELECT id_a, id_b, dot::BIGINT AS dot, sum_a::BIGINT AS sum_a, sum_b::BIGINT AS sum_b,
        sq_a::BIGINT AS sq_a, sq_b::BIGINT AS sq_b,
        n * (SELECT count(*) FROM interactions WHERE {entity_col} = id_a) AS activity_a,
        n * (SELECT count(*) FROM interactions WHERE {entity_col} = id_b) AS activity_b, n
    FROM {pairs_table}"""


USER_COPAIRS = _copair_counts_sql("active", "user_id", "item_id")

ITEM_COPAIRS = _copair_counts_sql("interactions", "item_id", "user_id")

USER_PAIR_STATS = _select_pair_stats_sql("user_pairs", "user_id")

ITEM_PAIR_STATS = _select_pair_stats_sql("item_pairs", "item_id")

USER_COSINE = (
    f"{_WITH_PAIRS} SELECT id_a, id_b, n, cosine AS similarity FROM user_pairs"
)

USER_PEARSON = (
    f"{_WITH_PAIRS} SELECT id_a, id_b, n, correlation AS similarity FROM user_pairs"
)

ITEM_COSINE = (
    f"{_WITH_PAIRS} SELECT id_a, id_b, n, cosine AS similarity FROM item_pairs"
)

ITEM_PEARSON = (
    f"{_WITH_PAIRS} SELECT id_a, id_b, n, correlation AS similarity FROM item_pairs"
)

SIMILAR_PAIRS = f"{_WITH_PAIRS} SELECT * FROM neighbor_pairs"

SIMILAR_PAIRS_MIN_OVERLAP = f"{SIMILAR_PAIRS} WHERE n >= 3"

PAIRS_FOR_ENTITY = f"""
SELECT 'user' AS kind, * FROM ({USER_COSINE}) WHERE {TARGET_ENTITY_ID} IN (id_a, id_b)
UNION ALL SELECT 'item', * FROM ({ITEM_PEARSON}) WHERE {TARGET_ENTITY_ID} IN (id_a, id_b)"""

SIMILAR_ITEMS = f"""{_WITH_PAIRS},
partners AS (
    SELECT id_a AS item_id, id_b AS other_id, n, correlation AS similarity FROM item_pairs
    UNION ALL SELECT id_b, id_a, n, correlation FROM item_pairs
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 6) DESC, n DESC, other_id))
        ::INT AS rank,
    other_id, n, similarity
FROM partners WHERE similarity > 0 QUALIFY rank <= 10"""

TOP_ITEM_PAIRS = f"""
WITH {INTERACTIONS_FROM_LINES}, {ITEM_PAIRS}
SELECT (row_number() OVER (ORDER BY round(correlation, 6) DESC, id_a, id_b))::INT AS rank,
    id_a, id_b, n, correlation AS similarity
FROM item_pairs QUALIFY rank <= 50"""

MODEL_COUNTS = f"""{_WITH_PAIRS}
SELECT (SELECT count(*) FROM interactions) AS interactions,
    (SELECT count(DISTINCT user_id) FROM interactions) AS users,
    (SELECT count(DISTINCT user_id) FROM active) AS active_users,
    coalesce(sum(n), 0)::BIGINT AS matches, count(*) AS scored_pairs,
    matches - scored_pairs AS merged_rows,
    (SELECT count(*) FROM neighbor_pairs) AS kept_pairs,
    (SELECT count(DISTINCT user_id) FROM fresh_edges) AS model_users,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM item_pairs) AS item_matches,
    (SELECT count(*) FROM item_pairs) AS item_pairs
FROM user_pairs"""

ITEM_MODEL_COUNTS = f"""{_WITH_PAIRS}
SELECT coalesce(sum(n), 0)::BIGINT AS item_matches, count(*) AS item_pairs,
    coalesce(sum(n), 0)::BIGINT - count(*) AS merged_rows
FROM item_pairs"""
