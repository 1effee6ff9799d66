"""DuckDB common table expressions (CTEs) shared by the ``*_sql`` modules.

The SQL implements the definitions as directly as possible to provide an independent cross-check.
It joins raw rows where the library aggregates cells, and compares all pairs where the library
prunes candidates.
"""


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses the leading date from a browser timestamp string."""
    pattern = r"(?s)^[\s\v]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?[\s\v]*$"
    year, month, day = (
        f"TRY_CAST(regexp_extract({expr}, '{pattern}', {group}) AS INT)"
        for group in (1, 2, 3)
    )
    return (
        f"TRY(make_date(nullif({year}, 0), coalesce({month}, 1), coalesce({day}, 1)))"
    )


def parse_number_sql(
    expr: str, number_pattern: str = r"\d+", data_type: str = "BIGINT"
) -> str:
    """Return SQL that parses a signed number, ignoring surrounding whitespace."""
    return rf"TRY_CAST(regexp_extract({expr}, '^[\s\v]*([+-]?{number_pattern})[\s\v]*$', 1) AS {data_type})"


def pair_stats_sql(table: str, entity_col: str, join_key: str) -> str:
    """Return SQL for the sums, cosine and correlation of entity pairs that share a ``join_key``."""
    return f"""
    SELECT *,
        coalesce(dot / nullif(sqrt(sq_a::DOUBLE * sq_b), 0), 0) AS cosine,
        coalesce((n * dot - sum_a * sum_b) / nullif(sqrt(
            greatest(n * sq_a - sum_a * sum_a, 0)::DOUBLE * greatest(n * sq_b - sum_b * sum_b, 0)
        ), 0), 0) AS correlation
    FROM (
        SELECT a.{entity_col} AS id_a, b.{entity_col} AS id_b, count(*) AS n,
            sum(a.rating * b.rating) AS dot, sum(a.rating) AS sum_a, sum(b.rating) AS sum_b,
            sum(a.rating * a.rating) AS sq_a, sum(b.rating * b.rating) AS sq_b
        FROM {table} a JOIN {table} b ON a.{join_key} = b.{join_key} AND a.{entity_col} < b.{entity_col}
        GROUP BY ALL
    )"""


_PAGEVIEWS_FROM_HITS = f"""
pageviews AS (
    SELECT *, {parse_date_sql("hit_time")} AS visit_date,
        coalesce(string_split(url, '//')[2], '0') AS url_clean,
        split_part(url_clean, '/', 1) AS host,
        coalesce(string_split(url_clean, '/')[2], '0') AS path1,
        coalesce(string_split(url_clean, '/')[3], '0') AS path2
    FROM hits
),
identified AS (SELECT * FROM pageviews WHERE visitor_id IS NOT NULL),
visits AS (SELECT DISTINCT host, visitor_id FROM identified)"""

PAGEVIEWS = f"hits AS (SELECT * FROM page_hits), {_PAGEVIEWS_FROM_HITS}"

PAGEVIEWS_FROM_LINES = f"""
hits AS (
    SELECT nullif(f[3], '') AS visitor_id, nullif(f[6], '') AS hit_time, nullif(f[10], '') AS url,
        nullif(f[11], '') AS action, nullif(f[12], '') AS country, nullif(f[13], '') AS province
    FROM (SELECT string_split(line, ',') AS f FROM nav_lines)
    WHERE len(f) >= 19
), {_PAGEVIEWS_FROM_HITS}"""

# Must follow PAGEVIEWS or PAGEVIEWS_FROM_LINES in the WITH clause.
REQUEST_MEMBERS = """
request_members AS (
    SELECT request_id, visitor_id
    FROM segment_requests JOIN visits ON list_contains(hosts, host)
    GROUP BY request_id, visitor_id, conj, hosts
    HAVING conj != 1 OR count(*) = list_unique(hosts)
)"""

SEGMENTS = """
entries AS (
    SELECT * FROM segment_store QUALIFY entry_no = min(entry_no) OVER (PARTITION BY name)
),
members AS (
    SELECT DISTINCT * FROM (SELECT name, unnest(member_ids) AS member_id FROM entries)
    WHERE member_id IS NOT NULL
)"""

STORED_EDGES = """
stored_edges AS (
    SELECT user_id, position::INT AS position, entry.neighbor_id, entry.similarity
    FROM (
        SELECT user_id, unnest(range(len(similars))) AS position, unnest(similars) AS entry
        FROM neighbor_store
    )
    WHERE entry.neighbor_id IS NOT NULL AND isfinite(entry.similarity)
),
close_edges AS (SELECT * FROM stored_edges WHERE similarity > 0.5::DOUBLE)"""

INTERACTIONS = """
interactions AS (
    SELECT user_id, item_id, (clicked IS NOT DISTINCT FROM 'True')::INT AS rating, log_date
    FROM impressions WHERE user_id IS NOT NULL AND item_id IS NOT NULL
)"""

INTERACTIONS_FROM_LINES = f"""
classified AS (
    SELECT line_id, {parse_number_sql("f[3]")} AS user_id, {parse_number_sql("f[2]")} AS item_id,
        (f[6] = 'True')::INT AS rating,
        CASE WHEN line = header THEN 'header'
             WHEN len(f) < 6 THEN 'short'
             WHEN user_id IS NULL OR item_id IS NULL THEN 'bad_id'
             ELSE 'ok' END AS status
    FROM (
        SELECT *, string_split(line, ',') AS f, arg_min(line, line_id) OVER () AS header
        FROM impression_lines
    )
),
interactions AS (SELECT user_id, item_id, rating FROM classified WHERE status = 'ok')"""

# USER_PAIRS and ITEM_PAIRS must follow INTERACTIONS or INTERACTIONS_FROM_LINES in the WITH clause.
USER_PAIRS = f"""
active AS (SELECT * FROM interactions QUALIFY count(*) OVER (PARTITION BY user_id) >= 3),
user_pairs AS ({pair_stats_sql("active", "user_id", "item_id")}),
neighbor_pairs AS (
    SELECT id_a, id_b, n, cosine AS similarity FROM user_pairs WHERE 4 * dot * dot > sq_a * sq_b
),
fresh_edges AS (
    SELECT id_a AS user_id, id_b AS neighbor_id, similarity FROM neighbor_pairs
    UNION ALL SELECT id_b, id_a, similarity FROM neighbor_pairs
)"""

ITEM_PAIRS = f"item_pairs AS ({pair_stats_sql('interactions', 'item_id', 'user_id')})"

USABLE_RATINGS = """
usable AS (
    SELECT user_id, item_id, rating FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
)"""

_DECIMAL_PATTERN = r"(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"

UPLOADED_RATINGS = f"""
upload_lines AS (
    SELECT *, {parse_number_sql("string_split(line, ',')[1]")} AS item_id,
        {parse_number_sql("string_split(line, ',')[2]", _DECIMAL_PATTERN, "DOUBLE")} AS rating,
        (item_id IS NOT NULL AND isfinite(rating)) IS TRUE AS good
    FROM (
        SELECT upload_id, user_id, unnest(lines) AS line, unnest(range(len(lines))) AS line_no
        FROM (SELECT *, string_split(payload, chr(10)) AS lines FROM rating_uploads)
    )
),
uploaded AS (SELECT user_id, item_id, rating, upload_id FROM upload_lines WHERE good)"""
