import numpy as np
import pytest

from reachgraph.llm.mcd import fit_mcd, with_distance
from reachgraph.llm.quality import STATISTICS, judge_quality
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_and_validate_rows,
    documents,
    documents_from_texts,
    generate_text,
    shuffles_texts,
)

ADDED_COLUMNS = *STATISTICS, "base_failed", "distance", "kept"


def test_statistics_match_brute_force_and_outliers_are_detected_per_cohort(
    spark, odd_docs
):
    def make_tabular_text(seed):
        return generate_text(seed, 120).replace(" ", " | ")

    cases = [(generate_text(seed, 40 + seed), "web", True) for seed in range(100, 200)]
    cases += [(make_tabular_text(seed), "tables", True) for seed in range(60)]
    cases += [(make_tabular_text(seed), "web", False) for seed in range(60, 80)]
    cases += [
        (generate_text(1, 120), "tables", False),
        (generate_text(2, 120).upper(), "web", False),
    ]
    # These sources have too few documents, so they fall back to the language-level model.
    cases += [
        (generate_text(3, 120), None, True),
        (generate_text(4, 120).upper(), "rare", False),
    ]
    rows = [
        (1000 + i, text, "aa", source, 0) for i, (text, source, _) in enumerate(cases)
    ]
    docs_df = odd_docs.union(documents(spark, rows))
    for row in collect_and_validate_rows(
        judge_quality(docs_df), docs_df, *ADDED_COLUMNS
    ):
        expected = brute_force.compute_text_statistics(row.text)
        assert {name: row[name] for name in expected} == expected
        assert row.kept == (not row.base_failed and row.distance <= 9)
        if (row.doc_id or 0) >= 1000:
            assert row.kept == cases[row.doc_id - 1000][2]


def test_mcd_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    center = [50, -20, 0]
    covariance = np.array([[400, 240, 0], [240, 225, 0], [0, 0, 0]])
    points = rng.multivariate_normal(center, covariance, 5000)
    points[:1000] = rng.normal([80, -60, 0], 2, (1000, 3))
    rows = [(0, *point) for point in points.tolist()] + [(1, 0.0, 0.0, 0.0)]
    points_df = spark.createDataFrame(rows, ["cohort", "x0", "x1", "x2"])
    models_df = fit_mcd(points_df, 3, support=0.75, min_points=50)
    (model,) = (row.asDict() for row in models_df.collect())
    fitted_center = np.array([model[f"m{i}"] for i in range(3)])
    cholesky = np.array(
        [[model.get(f"l{i}_{j}", 0) for j in range(3)] for i in range(3)]
    )
    scatter = cholesky @ cholesky.T
    assert fitted_center == pytest.approx(center, abs=1.5)
    assert scatter[0, 1] / np.sqrt(scatter[0, 0] * scatter[1, 1]) == pytest.approx(
        0.8, abs=0.03
    )

    scored_pdf = with_distance(points_df.join(models_df, "cohort"), 3).toPandas()
    whitened = np.linalg.solve(
        cholesky, (scored_pdf[["x0", "x1", "x2"]].to_numpy() - fitted_center).T
    )
    assert scored_pdf["distance"].to_numpy() == pytest.approx(
        np.linalg.norm(whitened, axis=0)
    )


def test_small_input_uses_only_base_rules(spark):
    result_df = judge_quality(
        documents_from_texts(
            spark, [generate_text(0, 20).upper(), generate_text(0, 19)]
        )
    )
    assert not shuffles_texts(result_df, "kept")
    assert sorted(result_df.select("doc_id", "distance", "kept").collect()) == [
        (0, None, True),
        (1, None, False),
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert (
        collect_and_validate_rows(judge_quality(no_docs), no_docs, *ADDED_COLUMNS) == []
    )
