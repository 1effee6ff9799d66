import random

import numpy as np
import pytest

from reachgraph.llm import decontamination, qgram_search
from reachgraph.llm.decontamination import find_contamination
from reachgraph.llm.queries import SCHEMAS
from tests.llm.brute_force import min_substring_edit_distance
from tests.llm.corpus import collect_and_validate_rows, documents, generate_text

ADDED_COLUMNS = "matches", "item_ids", "contaminated"


def add_typos(text, n_edits, rng):
    """Deliberately corrupt test text with random character insertions, deletions and substitutions."""
    for _ in range(n_edits):
        i = rng.randrange(len(text))
        text = text[:i] + rng.choice(["", "q", "q" + text[i]]) + text[i + 1 :]
    return text


@pytest.mark.parametrize("max_hits", [10, 2_000_000])
def test_qgram_filter_finds_all_matches_within_max_edit_distance(monkeypatch, max_hits):
    monkeypatch.setattr(qgram_search, "MAX_HITS", max_hits)
    rng = random.Random(5)
    passages = [generate_text(n, 40)[: rng.choice([40, 57, 80])] for n in range(5)] + [
        "ab" * 30
    ]
    texts = ["", "ab" * 900, passages[0][:25], passages[0][25:]] + [
        generate_text((n, 0), rng.choice([0, 60]))
        + add_typos(rng.choice(passages), rng.randrange(12), rng)
        + generate_text((n, 1), rng.choice([0, 60]))
        for n in range(150)
    ]
    max_edits = [len(passage) // 10 for passage in passages]
    encoded_passages, encoded_texts = (
        [np.array([*map(ord, s)], np.uint32) for s in x] for x in (passages, texts)
    )
    actual = {}
    index = qgram_search.build_index(encoded_passages, max_edits, 8)
    for text_id, passage_id, distance, start, end in qgram_search.search(
        encoded_texts, index
    ):
        assert (
            min_substring_edit_distance(passages[passage_id], texts[text_id][start:end])
            <= distance
        )
        actual[text_id, passage_id] = min(
            distance, actual.get((text_id, passage_id), distance)
        )
    expected = {
        (text_id, passage_id): distance
        for text_id, text in enumerate(texts)
        for passage_id, passage in enumerate(passages)
        if (distance := min_substring_edit_distance(passage, text))
        <= max_edits[passage_id]
    }
    assert actual == expected and 50 < len(actual) < 140


@pytest.mark.parametrize("block", [8, 80_000])
def test_detects_contamination_among_edge_case_rows(
    spark, odd_docs, monkeypatch, block
):
    monkeypatch.setattr(decontamination, "BLOCK_PASSAGES", block)
    first = generate_text("q1", 40)
    second = generate_text("q2", 30, "bb")
    third = generate_text("q3", 9, "cc")
    items = [
        (1, first),
        (1, first),
        (2, second),
        (None, third),
        (4, None),
        (5, "one two three"),
    ]
    expected_item_ids = {
        f"{generate_text(7, 30_000)}\n{first}": [1],
        second.title().replace(" ", ",\n "): [2],
        f"{generate_text(8, 9)} {first[60:190]} {generate_text(9, 9)}": [1],
        f"{add_typos(first, 12, random.Random(0))} {second}": [1, 2],
        f"-- {third} --": [None],
        first[:50]: [],
    }
    docs_df = odd_docs.union(
        documents(spark, [(900, text, "aa", "web", 0) for text in expected_item_ids])
    )
    benchmark_df = spark.createDataFrame(items, SCHEMAS["benchmark"]).coalesce(1)
    for row in collect_and_validate_rows(
        find_contamination(docs_df, benchmark_df), docs_df, *ADDED_COLUMNS
    ):
        assert row.item_ids == expected_item_ids.get(row.text, [])
        assert row.contaminated == bool(row.matches) == bool(row.item_ids)
        if row.item_ids == [None]:
            assert [row.text[match.start : match.end] for match in row.matches] == [
                third
            ]


def test_empty_tables(spark, odd_docs, no_docs):
    benchmark_df = spark.createDataFrame(
        [(1, generate_text(1, 30))], SCHEMAS["benchmark"]
    ).coalesce(1)
    assert (
        collect_and_validate_rows(
            find_contamination(no_docs, benchmark_df), no_docs, *ADDED_COLUMNS
        )
        == []
    )
    rows = collect_and_validate_rows(
        find_contamination(odd_docs, benchmark_df.limit(0)), odd_docs, *ADDED_COLUMNS
    )
    assert not any(row.contaminated for row in rows)


def test_rejects_error_rate_too_high_for_qgram_filter(no_docs):
    with pytest.raises(ValueError, match="lower q"):
        find_contamination(no_docs, no_docs, error_rate=0.2)
