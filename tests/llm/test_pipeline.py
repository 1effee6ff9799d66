import threading
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import pytest

import corpus_pipeline
from reachgraph.llm.queries import SCHEMAS, VOCABULARY_FILE
from reachgraph.workspace import materialize
from tests.llm import brute_force
from tests.llm.corpus import replace_random_words, generate_text

QUESTION = generate_text("question", 30)
PASSAGE = generate_text("passage", 60)
CLEAN_TEXTS = [generate_text(seed, 80 + seed) for seed in range(100, 160)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        *CLEAN_TEXTS,
        f"{generate_text('a', 90)}.{PASSAGE}",
        f"{generate_text('b', 90)}!{PASSAGE}",
    ]
    texts += [
        None,
        "too short",
        generate_text("c", 90).upper(),
        CLEAN_TEXTS[0],
        replace_random_words(CLEAN_TEXTS[1], 1, 0),
    ]
    texts += [f"{generate_text('d', 90)} {QUESTION}"]
    doc_rows = [(i, text, "aa", "web", len(text or "")) for i, text in enumerate(texts)]
    for name, rows in {"documents": doc_rows, "benchmark": [(0, QUESTION)]}.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages_despite_lost_shuffle_outputs(spark, tables):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        while not stop_event.wait(3):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    try:
        rows = sorted(corpus_pipeline.run(spark, tables).collect())
    finally:
        stop_event.set()
        fault_injector.join()
    expected_texts = [
        *CLEAN_TEXTS,
        f"{generate_text('a', 90)}.{PASSAGE}",
        f"{generate_text('b', 90)}!",
    ]
    encoder = brute_force.build_encoder(VOCABULARY_FILE)
    assert [(row.doc_id, row.token_ids, row.decoded_sha256) for row in rows] == [
        (i, encoder.encode_ordinary(text), sha256(text.encode()).hexdigest())
        for i, text in enumerate(expected_texts)
    ]


@pytest.fixture(scope="module")
def staged(spark, tables, odd_docs):
    """Run all stages concurrently on edge-case and empty inputs; return futures by stage name."""

    def run_stage(stage, docs_df):
        return materialize(stage(spark, docs_df, tables))

    with ThreadPoolExecutor(6) as pool:
        return {
            name: [
                pool.submit(run_stage, stage, docs_df)
                for docs_df in (odd_docs, odd_docs.limit(0))
            ]
            for name, stage in corpus_pipeline.STAGES
        }


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_and_empty_input(staged, odd_docs, name):
    (result_df, empty_result_df), input_rows = (
        future.result() for future in staged[name]
    ), odd_docs.collect()
    rows = result_df.collect()
    if name == "byte_level_bpe":
        assert sum(not row.n_tokens for row in rows) == sum(
            not row.text for row in input_rows
        )
    else:
        assert result_df.dtypes == odd_docs.dtypes
        assert {(row.kept, row.rest, row["dotted.name"]) for row in rows} == {
            ("extra",) * 3
        }
    if name == "quality_rules":
        assert not any(
            brute_force.compute_text_statistics(row.text)["base_failed"] for row in rows
        )
    elif name == "minhash_near_dedup":
        distinct_docs = {(row.doc_id, row.text or "") for row in input_rows}
        shingle_sets = [brute_force.get_shingles(text) for _, text in distinct_docs]
        assert len(rows) == len(set(brute_force.assign_component_ids(shingle_sets)))
    else:
        assert len(rows) == len(input_rows)
    if name == "suffix_array_dedup":
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )
    assert empty_result_df.isEmpty() and empty_result_df.dtypes == result_df.dtypes
