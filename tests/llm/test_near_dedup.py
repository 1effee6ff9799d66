import numpy as np
import pytest

from reachgraph.llm import linking, minhash
from reachgraph.llm.near_dedup import (
    build_bayesian_filter,
    near_duplicates,
    posterior_above,
)
from reachgraph.llm.paragraph_dedup import remove_repeated_paragraphs
from tests.llm.brute_force import WORD_PATTERN, assign_component_ids, get_shingles
from tests.llm.corpus import (
    collect_and_validate_rows,
    documents,
    collect_in_corpus_order,
)

DOCUMENT_RESULT_COLUMNS = "n_shingles", "component_id", "kept"
PARAGRAPH_RESULT_COLUMNS = "n_paragraphs", "n_removed", "removed", "kept_text"


def make_numbered_words(label, count):
    return " ".join(f"w{label}-{i}" for i in range(count))


def test_document_dedup_matches_brute_force(spark, odd_docs, tiny_batches):
    # Pairs sharing 75 of 100 shingles meet the similarity threshold; pairs sharing 74 do not.
    sizes = [(pair, size) for pair in range(20) for size in (104, 79 - pair % 2)]
    boundary_rows = [
        (1000 + n, make_numbered_words(*size), "aa", "web", 0)
        for n, size in enumerate(sizes)
    ]
    docs_df = odd_docs.union(documents(spark, boundary_rows))
    ordered_docs = collect_in_corpus_order(docs_df)
    shingle_sets = [get_shingles(text) for _, text in ordered_docs]
    component_ids = assign_component_ids(shingle_sets)
    rows = collect_and_validate_rows(
        near_duplicates(docs_df), docs_df, *DOCUMENT_RESULT_COLUMNS
    )
    for row in rows:
        i = ordered_docs.index((row.doc_id, row.text or ""))
        assert row[-3:] == (
            len(shingle_sets[i]),
            ordered_docs[component_ids[i]][0],
            component_ids[i] == i,
        )
    assert sum(not row.kept for row in rows if (row.doc_id or 0) >= 1000) == 10


def test_paragraph_dedup_matches_brute_force(odd_docs, tiny_batches):
    paragraphs = [
        (document, line_no, paragraph)
        for document in collect_in_corpus_order(odd_docs)
        for line_no, paragraph in enumerate(document[1].split("\n"))
        if WORD_PATTERN.search(paragraph)
    ]
    component_ids = assign_component_ids(
        [get_shingles(paragraph) for *_, paragraph in paragraphs]
    )
    result_df = remove_repeated_paragraphs(odd_docs, min_words=1)
    for row in collect_and_validate_rows(
        result_df, odd_docs, *PARAGRAPH_RESULT_COLUMNS
    ):
        indices = [
            i
            for i, entry in enumerate(paragraphs)
            if entry[0] == (row.doc_id, row.text)
        ]
        sources = {
            paragraphs[i][1]: paragraphs[component_ids[i]]
            for i in indices
            if component_ids[i] != i
        }
        assert row.removed == [
            (line_no, source[0][0], source[1]) for line_no, source in sources.items()
        ]
        assert (row.n_paragraphs, row.n_removed) == (len(indices), len(sources))
        kept_lines = (
            text
            for i, text in enumerate((row.text or "").split("\n"))
            if i not in sources
        )
        assert row.kept_text == (row.text and "\n".join(kept_lines))


def test_links_bucket_members_that_do_not_match_the_representative(spark, tiny_batches):
    texts = [make_numbered_words(node // 2, 60 + node).encode() for node in range(13)]
    rows = [(node, b"\0\0", data) for node, data in enumerate(texts)]
    nodes_df = spark.createDataFrame(rows, "node bigint, signature binary, data binary")
    members_df = nodes_df.selectExpr("0 AS bucket", "node", "node AS reach")
    components_df = linking.link_components(
        members_df, nodes_df, lambda a, _: np.ones(len(a), bool), 5, 0.75
    )
    assert sorted(components_df.collect()) == [
        (node, node // 2 * 2) for node in range(12)
    ]


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    # Every pair of pages has a similarity of 0.62, except one pair that differs by a single word.
    body_expr = (
        "concat_ws(' ', transform(sequence(1, 17), n -> least(id, 4998) || '-' || n))"
    )
    docs_df = spark.range(5000).selectExpr(
        "id AS doc_id",
        f"concat_ws(' ', '{make_numbered_words(0, 64)}', {body_expr}, id) AS text",
    )
    original_tiles, node_counts = linking._tiles, []

    def tiles_spy(df, *args):
        node_counts.append(
            original_tiles(df, *args).selectExpr("nvl(sum(size(tile)), 0)").first()[0]
        )
        return original_tiles(df, *args)

    monkeypatch.setattr(linking, "_tiles", tiles_spy)
    monkeypatch.setattr(linking, "CROWD_BLOCKS", 1)
    duplicates_df = (
        near_duplicates(docs_df).filter("NOT kept").select("doc_id", "component_id")
    )
    assert duplicates_df.collect() == [(4999, 4998)]
    assert node_counts[0] < 5000


def test_removes_short_duplicate_only_when_adjacent_to_long_duplicate(spark):
    duplicate = make_numbered_words("a", 30)
    unique = make_numbered_words("b", 30)
    texts = [f"Hello\n{duplicate}\nBye", f"Hello\n{unique}\n{duplicate} more\n\nBye"]
    docs_df = spark.createDataFrame(enumerate(texts), "doc_id int, text string")
    rows = remove_repeated_paragraphs(docs_df).orderBy("doc_id").collect()
    assert [row.kept_text for row in rows] == [texts[0], f"Hello\n{unique}\n"]


def test_empty_input_returns_no_rows(no_docs):
    assert (
        collect_and_validate_rows(
            near_duplicates(no_docs), no_docs, *DOCUMENT_RESULT_COLUMNS
        )
        == []
    )
    assert (
        collect_and_validate_rows(
            remove_repeated_paragraphs(no_docs), no_docs, *PARAGRAPH_RESULT_COLUMNS
        )
        == []
    )


def compute_signatures(num_words):
    texts = [make_numbered_words(pair, num_words).encode() for pair in range(3000)]
    return minhash.signature_matrix(minhash.sketch(texts, 5, 256)["signature"])


def test_minhash_matches_are_independent_and_estimate_jaccard_similarity():
    matches = compute_signatures(104) == compute_signatures(79)
    assert matches.mean() == pytest.approx(0.75, abs=0.005)
    assert matches.sum(axis=1).var() == pytest.approx(256 * 0.75 * 0.25, rel=0.15)
    banding = minhash.tune_banding(0.75, 1e-6, 256, spare=3)
    collisions = (
        matches.reshape(-1, banding.bands, banding.rows).all(axis=2).sum(axis=1)
    )
    assert collisions.min() > banding.spare >= 3


def test_bayesian_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    bayesian_filter = build_bayesian_filter(0.75, 1e-6, 256)
    assert bayesian_filter(compute_signatures(104), compute_signatures(79)).all()
    assert not bayesian_filter(compute_signatures(104), compute_signatures(44)).any()


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    density = grid**20 * (1 - grid) ** 12
    expected = density[grid >= 0.75].sum() / density.sum()
    assert posterior_above(0.75, 20, 32) == pytest.approx(expected, rel=1e-3)


def test_tune_banding_rejects_too_few_hashes():
    with pytest.raises(ValueError, match="too few"):
        minhash.tune_banding(0.75, 1e-9, 8)


def test_removes_duplicate_passages_from_otherwise_unique_paragraphs(
    spark, tiny_batches
):
    # Synthetic data: the passage has 50 words, so the third text is one word short of a match.
    passage = make_numbered_words("p", 50)
    unique = [make_numbered_words(n, 40) for n in range(5)]
    multiline_passage = passage.replace(" ", "\n", 2)
    texts = [
        f"{unique[0]} {passage} {unique[1]}",
        f"{unique[2]} {multiline_passage} {unique[3]}\n\nend",
        f"{unique[4]} {make_numbered_words('p', 49)}",
        "",
        None,
    ]
    docs_df = documents(
        spark, [(n, text, "aa", "web", 0) for n, text in enumerate(texts)]
    )
    rows = sorted(remove_repeated_paragraphs(docs_df, passage_words=50).collect())
    assert [row.kept_text for row in rows] == [
        texts[0],
        f"{unique[2]}\n{unique[3]}\n\nend",
        *texts[2:],
    ]
    assert [row.passages for row in rows] == [[], [(40, 50)], [], [], []]
    assert [row.n_removed for row in rows] == [0, 3, 0, 0, 0]
