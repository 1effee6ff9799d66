"""DuckDB reference SQL for the neighbor graph queries."""

from reachgraph.queries.inputs_sql import (
    INTERACTIONS,
    INTERACTIONS_FROM_LINES,
    STORED_EDGES,
    USER_PAIRS,
)

_WITH_GRAPH = f"WITH {INTERACTIONS}, {USER_PAIRS}"

SYMMETRIZE_PAIRS = f"{_WITH_GRAPH} SELECT * FROM fresh_edges"

WRITE_NEIGHBORS = SYMMETRIZE_PAIRS

NEIGHBOR_LISTS = f"""{_WITH_GRAPH}
SELECT user_id, count(*) AS len, string_agg(neighbor_id, ',' ORDER BY neighbor_id) AS neighbor_ids,
    avg(similarity) AS mean_similarity
FROM fresh_edges GROUP BY user_id"""

BUILD_SIMILARITY_MODEL = f"""
WITH {INTERACTIONS_FROM_LINES}, {USER_PAIRS}
SELECT *, (SELECT count(DISTINCT user_id) FROM fresh_edges) AS model_users FROM fresh_edges"""

MERGE_SIMILARITY_MODEL = f"{_WITH_GRAPH} SELECT * FROM neighbor_pairs"

APPROX_SIMILARITY_MODEL = f"""{_WITH_GRAPH}
SELECT user_id, n_interactions,
    coalesce(string_agg(neighbor_id, ',' ORDER BY neighbor_id), '') AS neighbor_ids
FROM (SELECT user_id, count(*) AS n_interactions FROM active GROUP BY user_id)
LEFT JOIN fresh_edges USING (user_id) GROUP BY ALL"""

TOP_NEIGHBORS = f"""{_WITH_GRAPH}
SELECT user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY round(similarity, 6) DESC, neighbor_id))::INT
        AS rank,
    neighbor_id, similarity
FROM fresh_edges QUALIFY rank <= 10"""

READ_NEIGHBORS = f"WITH {STORED_EDGES} SELECT * FROM stored_edges"

FILTER_NEIGHBORS = f"{READ_NEIGHBORS} WHERE similarity > 0.7::DOUBLE"

NEIGHBOR_STORE_AUDIT = f"""
WITH {STORED_EDGES},
checked AS (
    SELECT *, EXISTS (
        SELECT * FROM stored_edges back
        WHERE back.user_id = edge.neighbor_id AND back.neighbor_id = edge.user_id
    ) AS returned
    FROM stored_edges edge
)
SELECT user_id, listed, listed = stated_len AS len_ok, listed - count(neighbor_id) AS broken,
    count(*) FILTER (neighbor_id = user_id) AS self_links,
    count(*) FILTER (similarity <= 0.5::DOUBLE OR similarity > 1.000001::DOUBLE) AS out_of_range,
    count(*) FILTER (NOT returned) AS one_way
FROM (SELECT user_id, len(similars) AS listed, stated_len FROM neighbor_store)
LEFT JOIN checked USING (user_id) GROUP BY user_id, listed, stated_len"""

MODEL_CHANGES = f"""{_WITH_GRAPH}, {STORED_EDGES}
SELECT user_id, neighbor_id, old_similarity, similarity AS new_similarity,
    CASE WHEN old_similarity IS NULL THEN 'added'
         WHEN similarity IS NULL THEN 'removed'
         WHEN abs(similarity - old_similarity) > 1e-6 THEN 'changed'
         ELSE 'same' END AS change
FROM (SELECT user_id, neighbor_id, max(similarity) AS old_similarity FROM stored_edges GROUP BY ALL)
FULL JOIN fresh_edges USING (user_id, neighbor_id)"""
