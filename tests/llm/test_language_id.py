import math
from collections import Counter

import numpy as np
import pytest

from reachgraph.llm import language_id
from reachgraph.llm.language_id import identify_language, train_language_model
from tests.llm.corpus import (
    SYLLABLES,
    collect_and_validate_rows,
    documents,
    documents_from_texts,
    generate_text,
)

ADDED_COLUMNS = "lang_pred", "score"


def make_labelled_documents(spark, seeds, n_words):
    rows = [
        (seed, generate_text(seed, n_words, lang), lang, "web", 0)
        for seed in seeds
        for lang in SYLLABLES
    ]
    return documents(spark, rows)


def test_classifies_held_out_and_edge_case_rows(spark, odd_docs):
    invalid_rows = [
        (1, None, "dd", "", 0),
        (2, "123", "ee", "", 0),
        (3, "word", None, "", 0),
    ]
    model = train_language_model(
        make_labelled_documents(spark, range(20), 50).union(
            documents(spark, invalid_rows)
        )
    )
    assert model.languages == ["aa", "bb", "cc"]
    held_out_df = identify_language(
        make_labelled_documents(spark, range(100, 140), 4), model
    )
    assert held_out_df.filter("lang_pred != lang OR score < 0.9").isEmpty()

    language_switch_rows = [
        (
            7,
            f"{generate_text(1, 12_000)} {generate_text(2, 30_000, 'cc')}",
            "aa",
            "turn",
            0,
        )
    ]
    docs_df = odd_docs.union(documents(spark, language_switch_rows))
    for row in collect_and_validate_rows(
        identify_language(docs_df, model), docs_df, *ADDED_COLUMNS
    ):
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter == (0 < row.score <= 1)
        assert row.source != "turn" or row.lang_pred == "cc"


def test_scores_match_naive_bayes_without_hashing(spark, monkeypatch):
    def count_ngrams(text):
        text = f" {text} "
        return Counter(
            text[i : i + n] for n in (1, 2) for i in range(len(text) - n + 1)
        )

    monkeypatch.setattr(language_id, "BLOCK_CHARS", 3)
    examples = [("ab ba abb", "x"), ("ab", "x"), ("ac ca b", "y")]
    docs_df = spark.createDataFrame(examples, ["text", "lang"])
    model = train_language_model(docs_df, longest=2, bits=16, smoothing=0.5)
    log_probs = []
    for lang, prior in (("x", 2 / 3), ("y", 1 / 3)):
        counts = sum(
            (count_ngrams(text) for text, label in examples if label == lang), Counter()
        )
        total = counts.total() + 0.5 * 2**16
        log_likelihoods = (
            math.log((counts[ngram] + 0.5) / total)
            for ngram in count_ngrams("cab").elements()
        )
        log_probs.append(math.log(prior) + sum(log_likelihoods))
    (row,) = identify_language(documents_from_texts(spark, ["Cab!"]), model).collect()
    assert row.lang_pred == "xy"[np.argmax(log_probs)]
    assert row.score == pytest.approx(
        1 / np.exp(np.array(log_probs) - max(log_probs)).sum(), 1e-4
    )


def test_breaks_ties_alphabetically(spark):
    docs_df = spark.createDataFrame([("same", "y"), ("same", "x")], ["text", "lang"])
    result_df = identify_language(docs_df, train_language_model(docs_df)).select(
        *ADDED_COLUMNS
    )
    assert result_df.collect() == [("x", 0.5)] * 2


def test_empty_tables(odd_docs, no_docs):
    empty_model = train_language_model(no_docs)
    rows = collect_and_validate_rows(
        identify_language(odd_docs, empty_model), odd_docs, *ADDED_COLUMNS
    )
    assert {row[-2:] for row in rows} == {("und", 0.0)}
    assert identify_language(no_docs, train_language_model(odd_docs)).isEmpty()


def test_rejects_model_exceeding_size_limit(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MODEL_CELLS", 2 << 17)
    with pytest.raises(ValueError, match="2 languages at most"):
        train_language_model(make_labelled_documents(spark, [0], 5))
