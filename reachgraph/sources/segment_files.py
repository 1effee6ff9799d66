"""Read and write segment files of ``{name, IDs, size}`` records (JSON array or JSON Lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, lit, regexp_replace, substring_index

from reachgraph.operators.ranking import with_rank
from reachgraph.operators.segments import Segments
from reachgraph.operators.skew import lookup_join
from reachgraph.sources.files import AtomicFolder
from reachgraph.workspace import ScratchScope, materialize

SEGMENT_RECORD_SCHEMA = "name string, IDs array<string>, size bigint"

_FILE_ORDER = ["file", "block", "place"]


class SegmentFileError(ValueError):
    """Raised when a file is neither a single JSON array of records nor JSON Lines."""

    def __str__(self) -> str:
        return f"{self.args[0]} is cut off, or holds something besides its segments."


def read_segment_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read ``entry_no, name, member_ids, stated_size`` rows, numbered from 1 by file and position.

    Records contain no nested objects, so files are split on closing braces. This lets tasks read
    a large file in parallel, with at most one record per row. Raises ``SegmentFileError`` on
    missing or unexpected content before, between or after the records.
    """
    fragments = materialize(
        spark.read.schema("text string")
        .text(list(paths), lineSep="}")
        .selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_size",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS place",
            "text",
            r"""regexp_count(regexp_replace(text, r'\\.', ''), '"') % 2 = 1 AS in_quotes""",
        )
    )
    ranks = materialize(
        with_rank(fragments.select(*_FILE_ORDER, "in_quotes"), [], _FILE_ORDER)
    )
    fragments = fragments.drop("in_quotes").join(ranks, _FILE_ORDER)
    if not ranks.filter("in_quotes").isEmpty():
        fragments = _merge_split_records(
            fragments, ranks.filter("in_quotes").select("rank")
        )
    record = expr("if(text = lead, NULL, substring(text, length(lead) + 1) || '}')")
    parsed = materialize(
        fragments.withColumn("lead", substring_index("text", "{", 1)).select(
            "file",
            "file_size",
            "rank",
            expr("octet_length(text) + 1L AS bytes"),
            regexp_replace("lead", r"\s+", "").alias("lead"),
            from_json(record, SEGMENT_RECORD_SCHEMA, {"mode": "FAILFAST"}).alias(
                "entry"
            ),
        )
    )
    _validate_json_layout(parsed)
    entries = parsed.filter("entry IS NOT NULL")
    ranks = with_rank(entries.select("rank"), [], ["rank"], "entry_no")
    return entries.join(materialize(ranks), "rank").selectExpr(
        "entry_no", "entry.name", "entry.IDs AS member_ids", "entry.size AS stated_size"
    )


def _merge_split_records(fragments: DataFrame, boundary_ranks: DataFrame) -> DataFrame:
    """Reassemble records that were split on a brace inside a string. ``boundary_ranks`` identifies
    the fragments with unbalanced quotes; each successive pair starts and ends one record.
    """
    spans = (
        with_rank(boundary_ranks, [], ["rank"], "nth")
        .groupBy(expr("(nth + 1) div 2"))
        .agg(expr("min(rank) AS first"), expr("max(rank) AS last"))
        .selectExpr("first", "explode(sequence(first, last)) AS rank")
    )
    return (
        fragments.join(spans, "rank", "left")
        .groupBy("file", "file_size", expr("nvl(first, rank) AS first"))
        .agg(
            expr("array_join(sort_array(collect_list((rank, text))).text, '}') AS text")
        )
        .withColumnRenamed("first", "rank")
    )


def _validate_json_layout(parsed: DataFrame) -> None:
    """Check that each file's records are delimited by ``[``, commas and ``]``, or not at all."""
    file_stats = parsed.groupBy("file", "file_size").agg(
        expr("count(*) AS pieces"),
        expr("count(entry) AS records"),
        expr("count_if(lead = ',') AS commas"),
        expr("bool_and(lead = '') AS is_lines"),
        expr("min_by(lead, rank) AS opening"),
        expr("max_by(if(entry IS NULL, lead, NULL), rank) AS ending"),
        expr("sum(bytes) AS bytes"),
    )
    # Byte counts include a brace per fragment, but the last fragment only has one if it is a record.
    is_closed = "if(ending IS NULL, bytes != file_size + 1, bytes != file_size)"
    is_array = "if(records = 0, ending = '[]', opening || ending = '[]' AND commas = records - 1)"
    is_valid = f"pieces = records + nvl2(ending, 1, 0) AND {is_closed} AND (is_lines OR {is_array})"
    if invalid_file := file_stats.filter(f"({is_valid}) IS NOT TRUE").first():
        raise SegmentFileError(invalid_file["file"])


def write_segment_file(
    segments: Segments, order_by: list[str], folder: AtomicFolder, file_name: str
) -> None:
    """Write segments to a new file as a JSON array, sorted by the catalog columns ``order_by``.

    Each member gets its own line, so even a very large segment is sorted and formatted in
    parallel. The part files are then streamed into the single output file.
    """
    catalog, members = segments
    spark = catalog.sparkSession

    def json_encode(column: str) -> str:
        return f"regexp_extract(to_json(array({column})), '(?s)^.(.*).$')"

    with ScratchScope(spark) as scope:
        last_members = members.groupBy("name").agg(F.max("member_id").alias("last"))
        ranked = with_rank(catalog, [], order_by, "position").select(
            "name", "size", "position"
        )
        ranked = materialize(ranked.join(last_members, "name", "left"))
        header = f"""if(position = 1, '', ',') || '{{"name": ' || {json_encode("name")}
            || ', "size": ' || size || ', "IDs": ['"""
        wrapper_lines = ranked.selectExpr(
            "position", f"stack(2, 0, {header}, 2, ']}}') AS (part, line)"
        )
        member_lines = lookup_join(members, ranked, ["name"], sizes="size").selectExpr(
            "position",
            "1",
            f"{json_encode('member_id')} || if(member_id = last, '', ',')",
            "member_id",
        )
        lines = wrapper_lines.withColumn("member_id", lit("")).union(member_lines)
        parts_path = scope.new_path("lines")
        lines.orderBy("position", "part", "member_id").select("line").write.text(
            parts_path
        )
        folder.create(file_name, "[\n", AtomicFolder(spark, parts_path), "]\n")
