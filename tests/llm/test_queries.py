"""Check the built-in corpus queries against brute-force results on the supplied test data."""

from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from reachgraph.llm import queries
from tests.llm import brute_force
from tests.support import get_data_folder

QUERIES = [
    queries.quality_verdicts,
    queries.paragraph_repeats,
    queries.substring_repeats,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
    queries.predicted_languages,
    queries.token_round_trip,
    queries.archive_round_trip,
]


def table(name):
    arrow_table = pq.read_table(f"{get_data_folder('sf0.01')}/{name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def digest(data):
    return sha256(data).hexdigest()


@pytest.fixture(scope="module")
def answers(spark):
    """Run all queries and return a function that pairs a query's output and input rows."""
    with ThreadPoolExecutor(len(QUERIES)) as pool:
        futures = {
            query: pool.submit(
                lambda q: q(spark, get_data_folder("sf0.01")).collect(), query
            )
            for query in QUERIES
        }

    def pair_with_inputs(query, table_name="documents"):
        rows = sorted(futures[query].result())
        input_rows = table(table_name)
        assert [row[0] for row in rows] == [
            next(iter(row.values())) for row in input_rows
        ]
        return list(zip(rows, input_rows))

    return pair_with_inputs


def test_quality_verdicts(answers):
    pairs = answers(queries.quality_verdicts)
    for row, doc in pairs:
        assert (
            brute_force.compute_text_statistics(doc["text"]).items()
            <= row.asDict().items()
        )
        assert not (row.base_failed and row.kept)
    # The base rules apply regardless of labels, so evaluate the model only on rows that pass them.
    labels = {label["doc_id"]: label["quality"] for label in table("labels")}
    scored_rows = [row for row, _ in pairs if not row.base_failed]
    for quality, min_recall in ((1, 0.99), (0, 0.95)):
        correct = [
            row.kept == quality
            for row in scored_rows
            if labels.get(row.doc_id) == quality
        ]
        assert sum(correct) >= min_recall * len(correct)


def test_paragraph_repeats(answers):
    seen = set()
    for row, doc in answers(queries.paragraph_repeats):
        for line in row.kept_text.split("\n"):
            assert len(line.split()) < 20 or line not in seen
            seen.add(line)
        assert (row.kept_text == doc["text"]) == (row.n_removed == 0)


def test_paragraph_repeats_finds_all_duplicate_passages(answers):
    seen = set()
    for row, doc in answers(queries.paragraph_repeats):
        words = doc["text"].encode().lower().split()
        duplicate_positions = set()
        for start in range(len(words) - 49):
            if (window := b" ".join(words[start : start + 50])) in seen:
                duplicate_positions.update(range(start, start + 50))
            seen.add(window)
        assert {
            offset + n for offset, size in row.passages for n in range(size)
        } == duplicate_positions
        assert len(row.kept_text.encode().split()) <= len(words) - len(
            duplicate_positions
        )


def test_substring_repeats(answers):
    pairs = answers(queries.substring_repeats)
    expected = brute_force.remove_duplicate_spans([doc["text"] for _, doc in pairs])
    for (row, doc), (spans, kept_bytes) in zip(pairs, expected):
        size = len(doc["text"].encode())
        assert row[1:] == (size, size - len(kept_bytes), len(spans), digest(kept_bytes))


def test_near_duplicate_groups(answers):
    pairs = answers(queries.near_duplicate_groups)
    shingle_sets = [brute_force.get_shingles(doc["text"]) for _, doc in pairs]
    for i, component_id in enumerate(brute_force.assign_component_ids(shingle_sets)):
        assert pairs[i][0][1:] == (
            len(shingle_sets[i]),
            pairs[component_id][0].doc_id,
            i == component_id,
        )


def test_benchmark_leaks(answers):
    item_texts = {item["item_id"]: item["text"] for item in table("benchmark")}
    for row, doc in answers(queries.benchmark_leaks):
        assert {
            item_id for item_id, text in item_texts.items() if text in doc["text"]
        } <= set(row.item_ids)
        for item_id in row.item_ids:
            assert brute_force.get_shingles(
                item_texts[item_id]
            ) & brute_force.get_shingles(doc["text"])


def test_predicted_languages(answers):
    pairs = answers(queries.predicted_languages)
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row, _ in pairs)
    correct = [row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out]
    assert sum(correct) >= 0.97 * len(correct)


def test_token_round_trip(answers):
    encoder = brute_force.build_encoder(queries.VOCABULARY_FILE)
    for row, doc in answers(queries.token_round_trip):
        token_ids = encoder.encode_ordinary(doc["text"])
        serialized_ids = " ".join(map(str, token_ids)).encode()
        assert row[1:] == (
            len(token_ids),
            digest(serialized_ids),
            digest(doc["text"].encode()),
        )


def test_archive_round_trip(answers):
    first_id_by_payload = {}
    for row, page in answers(queries.archive_round_trip, "pages"):
        payload = page["html"].encode()
        original_id = (
            first_id_by_payload.setdefault(payload, row.page_id)
            if len(payload) >= 100
            else row.page_id
        )
        type_and_ref = (
            ("response", None)
            if original_id == row.page_id
            else ("revisit", original_id)
        )
        assert row[1:] == (len(payload), digest(payload), *type_and_ref)
