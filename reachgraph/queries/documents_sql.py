"""DuckDB reference SQL for the search queries."""

from reachgraph.queries.documents import STANDING_QUERY

_ORDER_BY_SCORE = "ORDER BY round(score, 6) DESC, doc_id"

TERM_WEIGHTS = r"""
SELECT doc_id, term, tf,
    tf * ln(((SELECT count(*) FROM documents) + 1) / (count(*) OVER (PARTITION BY term) + 1))
        AS weight
FROM (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS term FROM documents)
    GROUP BY ALL
)"""

SCORE_DOCUMENTS = f"""
SELECT doc_id, sum(coalesce(weight, -1)) AS score, count(weight) AS matched
FROM (SELECT doc_id, unnest({list(STANDING_QUERY)}) AS term FROM documents)
LEFT JOIN ({TERM_WEIGHTS}) USING (doc_id, term) GROUP BY doc_id"""

TOP_DOCUMENTS = f"""
SELECT (row_number() OVER ({_ORDER_BY_SCORE}))::INT AS rank, doc_id, score
FROM ({SCORE_DOCUMENTS}) QUALIFY rank <= 10"""

FETCH_DOCUMENTS = f"""
SELECT rank, doc_id, score, text FROM ({TOP_DOCUMENTS}) JOIN documents USING (doc_id)"""

SEARCH_DOCUMENTS = f"""
WITH asked AS (
    SELECT DISTINCT request_id, lower(term) AS term
    FROM (SELECT request_id, unnest(terms) AS term FROM search_requests) WHERE term IS NOT NULL
),
contests AS (
    SELECT request_id, coalesce(top_count, 10) AS wanted, doc_id FROM search_requests, documents
),
scores AS (
    SELECT request_id, wanted, doc_id, sum(if(term IS NULL, 0, coalesce(weight, -1))) AS score
    FROM contests LEFT JOIN asked USING (request_id) LEFT JOIN ({TERM_WEIGHTS}) USING (doc_id, term)
    GROUP BY ALL
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY request_id {_ORDER_BY_SCORE}))::INT AS rank
    FROM scores QUALIFY rank <= wanted
)
SELECT request_id, rank, doc_id, score, text FROM ranked JOIN documents USING (doc_id)"""
