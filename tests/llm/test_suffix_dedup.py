import random
from collections import Counter

import pytest

from reachgraph.llm import prefix_doubling
from reachgraph.llm.suffix_dedup import remove_repeated_substrings
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_and_validate_rows,
    documents_from_texts,
    collect_in_corpus_order,
)

ADDED_COLUMNS = "n_bytes", "n_removed", "removed_spans", "kept_bytes", "kept_text"


def assert_equals_brute_force(docs_df, min_length):
    ordered_docs = collect_in_corpus_order(docs_df)
    expected = dict(
        zip(
            ordered_docs,
            brute_force.remove_duplicate_spans(
                [text for _, text in ordered_docs], min_length
            ),
        )
    )
    rows = collect_and_validate_rows(
        remove_repeated_substrings(docs_df, min_length), docs_df, *ADDED_COLUMNS
    )
    for row in rows:
        spans, kept_bytes = expected[row.doc_id, row.text or ""]
        assert (row.removed_spans, row.kept_bytes) == (spans, kept_bytes)
        assert (
            row.n_bytes
            == len((row.text or "").encode())
            == row.n_removed + len(kept_bytes)
        )
        assert (row.kept_text is None) == (row.text is None)
        assert set(row.kept_text or "") <= set(row.text or "")
        assert spans or row.kept_text == row.text
    return rows


def test_edge_cases_match_brute_force(odd_docs, tiny_batches):
    rows = assert_equals_brute_force(odd_docs, 100)
    assert sum(0 < row.n_removed < row.n_bytes for row in rows) > 50


def test_random_overlaps_of_varying_length_match_brute_force(spark):
    rng = random.Random(1)
    source = "".join(rng.choices("abé", k=1500))
    spans = ((rng.randrange(1500), rng.randint(20, 90)) for _ in range(600))
    substrings = [source[start : start + size] for start, size in spans]
    texts = ["".join(substrings[i : i + 6]) for i in range(0, 600, 6)]
    assert_equals_brute_force(documents_from_texts(spark, texts), 67)


def test_prefix_doubling_ranks_suffixes_in_byte_order(spark, monkeypatch):
    monkeypatch.setattr(prefix_doubling, "HEAD_BYTES", 1)
    texts = list(
        enumerate([b"mississippi" * 2, b"\xff\x00" * 6, b"ssissippim", b"short"])
    )
    prefixes = {
        (n, i): data[i : i + 7] for n, data in texts for i in range(len(data) - 6)
    }
    counts = Counter(prefixes.values())
    texts_df = spark.createDataFrame(texts, "n int, data binary")
    suffixes_df = prefix_doubling.find_repeated_suffixes(texts_df, ["n"], 7)
    rows = suffixes_df.orderBy("rank", "n", "offset").collect()
    expected = sorted(
        (prefix, position)
        for position, prefix in prefixes.items()
        if counts[prefix] > 1
    )
    assert [(row.n, row.offset) for row in rows] == [
        position for _, position in expected
    ]
    first_occurrences = [prefixes[row.n, row.offset] for row in rows if row.leads]
    assert first_occurrences == sorted({prefix for prefix, _ in expected})
    assert len({row.rank for row in rows}) == len(first_occurrences)


def test_empty_input_returns_no_rows(no_docs):
    assert (
        collect_and_validate_rows(
            remove_repeated_substrings(no_docs), no_docs, *ADDED_COLUMNS
        )
        == []
    )


def test_rejects_length_below_minimum(no_docs):
    with pytest.raises(ValueError, match="at least"):
        remove_repeated_substrings(no_docs, 5)
