"""Detect each file's license from its own notices or the nearest license file up the tree.

Uses only native DataFrame operations; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    get,
    length,
    lit,
    ln,
    lower,
    max_by,
    md5,
    regexp_extract,
    regexp_extract_all,
    sha2,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from reachgraph.llm.documents import let, pack_rows, text_or_empty, unpack_rows
from reachgraph.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from reachgraph.llm.tasks import job_step
from reachgraph.operators.skew import lookup_join
from reachgraph.workspace import materialize

# Reported for a license file that matches no template.
UNKNOWN = "NOASSERTION"
# Keywords that identify a line or comment as a candidate license notice.
LICENSE_KEYWORDS = (
    "license",
    "licence",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "public domain",
    "released under",
    "creative commons",
    "cc by",
    "cc0",
)

_LICENSE_FILE = r"(?i)(?:^|/)(?:(?:un)?licen[sc]e|copying)(?:[-_][\w-]*(?:\.\d+)*)?(?:\.(?:txt|md|rst))?\z"
_COMMENT_OR_LINE = r"(?m)(?:^[ \t]*+(?:#|//|/\*|\*|--|;|%).*+\R?)++|^.++"
# Start and end delimiters of block comments, whose inner lines need no comment prefix.
_COMMENT_DELIMITERS = {
    "/*": "*/",
    "<!--": "-->",
    "(*": "*)",
    "{-": "-}",
    "=begin": "=end",
    '"""': '"""',
    "'''": "'''",
}
# An unterminated comment matches to the end of the input, so the text is scanned only once.
_DELIMITED_COMMENT = r"(?ms)^[ \t]*+(?:{})".format(
    "|".join(
        rf"\Q{start}\E.*?(?:\Q{end}\E|\z)" for start, end in _COMMENT_DELIMITERS.items()
    )
)
_EMPTY_LINE = r"\n[ \t\r]*\n"
_TOKEN = r"[\p{L}\p{N}]+"


def _extract_notices(text: Column, is_license_file: Column) -> Column:
    """Extract the comment blocks and lines that contain a license keyword.

    For license files, also include the full text and any paragraphs that contain a keyword.
    """
    headers = concat(
        regexp_extract_all(text, lit(_COMMENT_OR_LINE), 0),
        regexp_extract_all(text, lit(_DELIMITED_COMMENT), 0),
    )
    paragraphs = when(is_license_file, split(text, _EMPTY_LINE)).otherwise(array())
    full_text = when(is_license_file, array(text)).otherwise(array())
    pattern = "(?i)" + "|".join(LICENSE_KEYWORDS)
    return array_union(
        full_text, F.filter(concat(paragraphs, headers), lambda x: x.rlike(pattern))
    )


def _extract_terms(text: Column) -> Column:
    """Tokenize the text into lowercase word unigrams and bigrams."""

    def append_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, array_compact(bigrams))

    return let(regexp_extract_all(lower(text), lit(_TOKEN), 0), append_bigrams)


def template_cosines(notices: DataFrame, templates: DataFrame) -> DataFrame:
    """Return ``notice, license, score, weight`` for each notice-template pair that shares a term.

    ``notices`` must hold distinct ``notice, text`` rows. The score is the cosine similarity of
    sparse TF-IDF vectors, with log-scaled term frequencies and document frequencies computed over
    all notices and templates. The weight is the dot product, which grows with the match length.
    """
    templates = (
        templates.select(col("license").cast("string"), col("text").cast("string"))
        .dropna()
        .distinct()
        .withColumn("notice", unhex(md5(concat_ws("\n", "license", "text"))))
    )
    texts = notices.unionByName(templates, allowMissingColumns=True)
    term_counts = materialize(
        texts.select(
            "notice", "license", explode(_extract_terms(col("text"))).alias("term")
        )
        .groupBy("notice", "license", "term")
        .count()
    )
    doc_frequencies = term_counts.groupBy("term").agg(count("*").alias("n_texts"))
    idf = 1 + ln((1 + texts.count()) / (1 + col("n_texts")))
    vectors = materialize(
        lookup_join(term_counts, doc_frequencies, ["term"], sizes="n_texts").select(
            "notice", "license", "term", ((1 + ln("count")) * idf).alias("value")
        )
    )
    norms = vectors.groupBy("notice", "license").agg(
        expr("sqrt(sum(value * value)) AS norm")
    )
    postings = materialize(
        vectors.join(norms, ["notice", "license"])
        .groupBy("term")
        .agg(expr("collect_list((notice, license, norm, value)) AS templates"))
    )
    dot_products = (
        lookup_join(vectors.filter("license IS NULL"), postings, ["term"])
        .selectExpr("notice", "value", "explode(templates) AS other")
        .groupBy(
            "notice", expr("(other.notice, other.license, other.norm) AS template")
        )
        .agg(expr("sum(value * other.value) AS dot"))
    )
    return dot_products.join(norms.filter("license IS NULL"), "notice").selectExpr(
        "notice",
        "template.license",
        "round(dot / norm / template.norm, 6) AS score",
        "round(dot, 6) AS weight",
    )


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_score: float = 0.6
) -> DataFrame:
    """Detect the license of each file (``path, text``) using ``templates`` (``license, text``).

    A notice matches the template with the highest cosine similarity, if it is at least
    ``min_score``. The full text is scanned, since prose often ends with a notice. If several
    notices match, the one with the most matched text wins, and ties go to the last license
    alphabetically. An unmatched file inherits from the nearest directory (its own or an ancestor)
    that contains a license file such as ``LICENSE`` or ``COPYING.md``. Adds these columns:

    ``license``        the matched license, ``NOASSERTION`` for an unmatched license file, or null;
    ``license_score``  the cosine similarity;
    ``license_basis``  ``header``, ``license_file`` or ``inherited``;
    ``license_path``   the file in which the license was found.

    Prefix each path with its repository so that directories do not collide across repositories.
    Null texts have no notices, null paths inherit nothing, and duplicate rows get the same result.
    Other columns are preserved unless a result column has the same name. Empty input returns no
    rows.
    """
    spark = files.sparkSession
    templates = standard_templates(spark) if templates is None else templates
    path = col("row.path").cast("string")
    rows = pack_rows(files).withColumns(
        {
            "file": struct(
                path.alias("path"), xxhash64(text_or_empty()).alias("text_hash")
            ),
            "directory": regexp_extract(path, r"(?s)^.*/", 0),
            "is_license_file": text_or_empty("row.path").rlike(_LICENSE_FILE),
        }
    )
    with job_step(spark) as step:
        notice_text = explode(
            _extract_notices(text_or_empty(), col("is_license_file"))
        ).alias("text")
        notices = materialize(
            rows.select("file", "directory", "is_license_file", notice_text).withColumn(
                "notice", unhex(sha2("text", 256))
            )
        )
        similarities = template_cosines(
            notices.select("notice", "text").distinct(), templates
        )
        best_matches = (
            similarities.filter(col("score") >= min_score)
            .groupBy("notice")
            .agg(expr("max((score, weight, license)) AS match"))
        )
        # Structs compare field by field, so field order determines which candidate max() selects.
        candidate = struct(
            (col("match.license") != ALL_RIGHTS_RESERVED).alias("grants"),
            "match.weight",
            coalesce("match.license", lit(UNKNOWN)).alias("license"),
            "match.score",
            "file.path",
        )
        declared = step.keep(
            lookup_join(
                notices.drop("text"), materialize(best_matches), ["notice"], "left"
            )
            .filter("is_license_file OR match IS NOT NULL")
            .groupBy("file", "directory", "is_license_file")
            .agg(F.max(candidate).alias("own"))
        )
        inherited = step.keep(
            _inherit_licenses(rows.groupBy("directory").count(), declared)
        )
    rows = lookup_join(rows, inherited, ["directory"], "left", sizes="count")
    rows = rows.join(declared.select("file", "own"), "file", "left")
    basis = (
        when(col("is_license_file"), "license_file")
        .when(col("own").isNotNull(), "header")
        .when(col("above").isNotNull(), "inherited")
    )
    effective_license = coalesce("own", "above")
    return unpack_rows(
        rows,
        license=effective_license["license"],
        license_score=effective_license["score"],
        license_basis=basis,
        license_path=effective_license["path"],
    )


def _inherit_licenses(directories: DataFrame, declared: DataFrame) -> DataFrame:
    """Add the nearest license file's match as ``above``, dropping directories that have none."""
    licensed_dirs = materialize(
        declared.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(F.max("own").alias("finding"))
    )
    ancestors = """transform(split(directory, '/'),
        (name, depth) -> if(depth = 0, '', substring_index(directory, '/', depth) || '/'))"""
    dir_ancestors = materialize(
        directories.withColumn("ancestor", explode(expr(ancestors)))
    )
    return (
        lookup_join(dir_ancestors, licensed_dirs, ["ancestor"])
        .groupBy(*directories.columns)
        .agg(max_by("finding", length("ancestor")).alias("above"))
    )
