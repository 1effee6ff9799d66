"""A small corpus of edge-case rows. All words and texts are synthetic test data."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import asc_nulls_last, create_map, lit, xxhash64

from reachgraph.llm.queries import SCHEMAS

SYLLABLES = {
    "aa": "ka lo mi tu ren sa vo pel di nor".split(),
    "bb": "schü zwe äch grö pfi ung tz ei ber ßa".split(),
    "cc": "да ко ми ру сто ве ны ля жи пе".split(),
}
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row doc variant data key count node first digest rest cut spans found file directory guess "
    "kept n_words n_removed component_id score matches token_ids decoded license host rule"
).split()


def generate_text(seed: object, n_words: int, lang: str = "aa") -> str:
    """Generate one line of pseudo-random words, distinct for each seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build unordered ``documents`` rows with every kind of duplicate and nulls in every column."""
    passage = generate_text("passage", 60, "bb")
    base_text = generate_text("family", 90)
    texts = [generate_text(seed, 30 + seed) for seed in range(12)]
    texts += [
        f"{generate_text((n, 1), 40)}\n{passage}\n\nBye.\n{generate_text((n, 2), 9)}"
        for n in range(9)
    ]
    texts += [
        f"{generate_text((seed, 3), 25)} {passage[seed * 7 :][:230]}é"
        for seed in range(9)
    ]
    texts += [replace_random_words(base_text, 1 + seed % 4, seed) for seed in range(40)]
    mutated_text = generate_text("drift", 70, "cc")
    for seed in range(8):
        texts.append(mutated_text := replace_random_words(mutated_text, 1, seed))
    texts += [
        texts[0],
        texts[0].upper(),
        texts[1].replace(" ", " \t\r\x0b\x0c"),
        "Bye.",
        "bye.",
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n\t",
        "12 34 !",
        "a" * 500,
        "ab" * 300,
        "ha " * 200,
    ]
    texts += ["one two three", "One  two three", "É é", "é é", "😀 😀 \x00 " * 40]
    texts += [
        "\n".join([generate_text("line", 25)] * 3),
        generate_text("long", 40_000) + " " + passage,
    ]
    rows = [(i - 3, text, "aa", "web") for i, text in enumerate(texts)]
    rows += [rows[5], rows[5], rows[14], (2, generate_text("same id", 50), "aa", "web")]
    rows += [
        (None, texts[2], None, None),
        (None, generate_text("no id", 50), None, "web"),
    ]
    random.Random(0).shuffle(rows)
    return [(*row, None if row[2] is None else len(row[1] or "")) for row in rows]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit("extra") for name in [*CONFLICTING_COLUMNS, "dotted.name"]
    }
    return df.withColumns(extra_columns | {"tags": create_map(lit("a"), lit(1))})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["documents"]).coalesce(3)
    )


def documents_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(
        spark, [(doc_id, text, "aa", "web", 0) for doc_id, text in enumerate(texts)]
    )


def collect_in_corpus_order(docs_df: DataFrame) -> list[tuple[int | None, str]]:
    """Collect the distinct ``(doc_id, text)`` pairs in the order the operators guarantee."""
    distinct_df = docs_df.selectExpr("doc_id", "nvl(text, '') AS text").distinct()
    ordered_df = distinct_df.orderBy(
        asc_nulls_last("doc_id"), xxhash64("text", "doc_id")
    )
    return [tuple(row) for row in ordered_df.collect()]


def collect_and_validate_rows(
    result_df: DataFrame, docs_df: DataFrame, *added_columns: str
) -> list[Row]:
    """Collect the result, asserting that it consists of the input rows plus ``added_columns``."""
    passthrough_columns = [
        name for name in docs_df.columns if name not in added_columns
    ]
    assert sorted(result_df.columns) == sorted([*passthrough_columns, *added_columns])

    def to_multiset(rows: list[Row]) -> Counter:
        return Counter(
            repr([row[name] for name in passthrough_columns]) for row in rows
        )

    rows = result_df.collect()
    assert to_multiset(rows) == to_multiset(docs_df.collect())
    return rows


def shuffles_texts(result_df: DataFrame, column: str) -> bool:
    """Return whether selecting one result column would shuffle full rows or document text."""
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    conf = result_df.sparkSession.conf
    original_threshold = conf.get(conf_key)
    conf.set(conf_key, "-1")
    try:
        plan = (
            result_df.select(result_df[0], column)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    finally:
        conf.set(conf_key, original_threshold)
    shuffled_projections = re.findall(
        r"Exchange hashpartitioning.*\n.*?Project (.*)", plan
    )
    assert shuffled_projections
    outputs = (
        re.sub(r"\(.*?\) AS", " AS", projection) for projection in shuffled_projections
    )
    return any(re.search(r"\b(row|text|html)#\d+[,\]]", columns) for columns in outputs)
