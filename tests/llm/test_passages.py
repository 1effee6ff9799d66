from random import Random

import pytest

from reachgraph.llm import passages


def make_texts_df(spark, texts):
    rows = [(doc_id, 0, text.encode()) for doc_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc bigint, variant bigint, data binary")


def collect_starts_by_doc(spans_df):
    return {
        row.doc: sorted(start + n for start, count in row.spans for n in range(count))
        for row in spans_df.collect()
    }


def brute_force_starts(texts, window_size):
    seen, starts = set(), {}
    for doc_id, text in enumerate(texts):
        words = text.lower().split()
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen:
                starts.setdefault(doc_id, []).append(start)
            seen.add(window)
    return starts


@pytest.mark.parametrize("size", [1, 2, 7, 50])
def test_repeated_windows_match_brute_force(spark, tiny_batches, size):
    # Synthetic data: overlapping excerpts of one source, plus texts with internal repetition.
    rng = Random(size)
    source = rng.choices("abcAB", k=300)
    bounds = [sorted(rng.sample(range(300), 2)) for _ in range(80)]
    texts = [
        " ".join([f"own{start}", *source[start:end], f"own{end}"])
        for start, end in bounds
    ]
    texts += ["", "x " * 200, "x y\nz " * 70, *texts[:10]]
    spans_df = passages.find_repeated_windows(make_texts_df(spark, texts), size)
    assert collect_starts_by_doc(spans_df) == brute_force_starts(texts, size)


def test_exact_duplicates_are_not_materialized_or_joined_per_window(spark, monkeypatch):
    # Synthetic data: 300 identical texts with 151 windows each.
    texts = [" ".join(f"w{i}" for i in range(200))] * 300
    texts_df = make_texts_df(spark, texts)
    materialized_counts = []
    join_counts = []

    def record_row_counts(func, counts):
        def wrapper(*args):
            counts.append((result_df := func(*args)).count())
            return result_df

        return wrapper

    monkeypatch.setattr(
        passages,
        "materialize",
        record_row_counts(passages.materialize, materialized_counts),
    )
    monkeypatch.setattr(
        type(texts_df), "join", record_row_counts(type(texts_df).join, join_counts)
    )
    spans_df = passages.find_repeated_windows(texts_df, 50)
    assert max(join_counts) <= 300 and max(materialized_counts) < 300 * 151 / 5, (
        join_counts,
        materialized_counts,
    )
    assert collect_starts_by_doc(spans_df) == brute_force_starts(texts, 50)
