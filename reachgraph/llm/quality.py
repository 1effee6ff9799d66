"""Quality filter that rejects documents that are statistical outliers for their language and source.

Uses only native DataFrame operations; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    min_by,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reachgraph.llm.documents import let, pack_rows, text_or_empty, unpack_rows
from reachgraph.llm.mcd import fit_mcd, with_distance
from reachgraph.llm.tasks import job_step
from reachgraph.operators.skew import lookup_join
from reachgraph.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 8
# Maps each character count column to the regex of the characters it counts.
CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]+",
    "n_capitals": r"\p{Lu}+",
    "n_non_letters": r"[^\p{L}\p{M}]+",
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    *CHARACTER_CLASSES,
)

# Maps each feature expression to its scale, the difference that is considered negligible.
# Square roots stabilize the variance of proportions. The smoothing constants keep a single address
# or repeated line from dominating a short text.
FEATURES = {
    "ln((word_chars + 100) / (n_words + 20))": 0.05,
    "sqrt(n_symbols / (word_chars + 100))": 0.025,
    "sqrt(n_capitals / (word_chars + 100))": 0.04,
    "sqrt(n_non_letters / (word_chars + 100))": 0.04,
    "sqrt(n_dup_lines / (n_lines + 4))": 0.08,
    "sqrt(n_repeat_words / (n_words + 20))": 0.12,
}


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by ``WINDOW_WORDS``-word windows that repeat within the text."""
    width = lit(WINDOW_WORDS)

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, width)
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    def find_repeated_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["text"].isin(
                get(ordered, i - 1)["text"], get(ordered, i + 1)["text"]
            )

        return sort_array(F.filter(ordered, is_duplicate)["at"])

    def count_from_windows(windows: Column) -> Column:
        entries = transform(
            windows, lambda text, i: struct(text.alias("text"), i.alias("at"))
        )
        has_repeats = size(array_distinct(windows)) < size(windows)
        starts = let(sort_array(entries), find_repeated_starts)
        return when(has_repeats, let(starts, count_covered_words)).otherwise(0)

    windows = transform(
        sequence(lit(0), size(words) - width),
        lambda start: concat_ws(" ", *(words[start + i] for i in range(WINDOW_WORDS))),
    )
    return when(size(words) > width, let(windows, count_from_windows)).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Return a struct of ``STATISTICS`` for a non-null text, counting characters as code points."""

    def build_stats_struct(words: Column, joined: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(joined),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
        } | {
            name: length(concat_ws("", regexp_extract_all(joined, lit(pattern), 0)))
            for name, pattern in CHARACTER_CLASSES.items()
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    def compute_stats(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
        parts = struct(concat_ws("", words).alias("joined"), lines.alias("lines"))
        return let(
            parts, lambda part: build_stats_struct(words, part["joined"], part["lines"])
        )

    return let(regexp_extract_all(text, lit(WORD), 0), compute_stats)


def _cohorts() -> Column:
    """Explode a document into its cohorts, most specific first. Struct join keys are null-safe."""
    null = lit(None).cast("string")
    lang = col("key.lang")
    source = col("key.source")
    cohorts = (
        struct(
            lit(level).alias("level"),
            lang_col.alias("lang"),
            source_col.alias("source"),
        )
        for level, (lang_col, source_col) in enumerate(
            [(lang, source), (lang, null), (null, null)]
        )
    )
    return explode(array(*cohorts)).alias("cohort")


def judge_quality(
    docs: DataFrame,
    max_distance: float = 9.0,
    support: float = 0.75,
    min_group: int = 50,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Score the quality of each ``doc_id, text, lang, source`` row. Adds the ``STATISTICS`` and:

    ``base_failed``  true if the text has too few words, or too many in repeated windows;
    ``distance``     the Mahalanobis distance of the document's ``FEATURES`` from the robust
                     center of its language and source;
    ``kept``         true unless ``base_failed`` is set or the distance exceeds ``max_distance``.

    Models are fitted on the distinct feature vectors that pass the base rules, so duplicate texts
    and rows count once and get the same result. Up to ``1 - support`` of a group may be outliers.
    A group with fewer than ``min_group`` vectors falls back to its language, then to the whole
    table; if that is also too small, the distance is null and only the base rules apply.

    A null text has no words. A null language or source is treated as a regular value, and the id
    does not affect the result. Texts are never truncated. Other columns pass through unless an
    output column has the same name. Empty input produces empty output.
    """
    group_cols = (
        col("row")[name].cast("string").alias(name) for name in ("lang", "source")
    )
    key = struct(
        "row.doc_id", xxhash64(text_or_empty()).alias("text_hash"), *group_cols
    )
    rows = pack_rows(docs).withColumn("key", key)
    features = [f"x{i}" for i in range(len(FEATURES))]
    fail_expr = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    with job_step(docs.sparkSession) as step:
        stats = materialize(
            rows.select("key", inline(array(text_statistics(text_or_empty()))))
            .distinct()
            .selectExpr(
                "*",
                f"{fail_expr} AS base_failed",
                *(
                    f"{expr} / {scale} AS {x}"
                    for x, (expr, scale) in zip(features, FEATURES.items())
                ),
            )
        )
        points = stats.filter("NOT base_failed").select(_cohorts(), *features)
        models = fit_mcd(
            materialize(points.distinct()), len(features), support, min_group
        )
        with_models = lookup_join(
            stats.select("key", _cohorts(), *features), models, ["cohort"]
        )
        distances = (
            with_distance(with_models, len(features))
            .groupBy("key")
            .agg(F.round(min_by("distance", "cohort.level"), 6).alias("distance"))
        )
        scores = step.keep(stats.drop(*features).join(distances, "key", "left"))
    passed = ~col("base_failed") & (coalesce("distance", lit(0.0)) <= max_distance)
    return unpack_rows(
        rows.join(scores, "key"), *STATISTICS, "base_failed", "distance", kept=passed
    )
