from datetime import date

import pytest
from pyspark.sql.functions import col

from reachgraph.functions import measures, parsing
from reachgraph.operators.pageviews import with_url_parts
from tests.support import assert_rows_equal

# The malformed strings below are synthetic test data.
PARSING_CASES = {
    parsing.visit_date: {
        "2017-03-02 10:00:00": date(2017, 3, 2),
        "2017-03-02T23:30:00-05:00": date(2017, 3, 2),
        "\t2017-3-2 \n": date(2017, 3, 2),
        "2017-03": date(2017, 3, 1),
        "2017": date(2017, 1, 1),
        **dict.fromkeys(
            ["2017-02-30", "2017-03 x", "+2017-03-02", "02/03/2017", "0000", "", None]
        ),
    },
    parsing.parse_integer: {
        " +007\r": 7,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            ["9223372036854775808", "7.0", "1e3", "7L", "\x007", "٣", "", None]
        ),
    },
    parsing.parse_decimal: {
        " 4 ": 4.0,
        ".5": 0.5,
        "5.": 5.0,
        "-25E-1\r": -2.5,
        **dict.fromkeys(["nan", "Infinity", "1e999", "4d", "0x1p2", ".", "", None]),
    },
    parsing.visitor_as_user: {
        "7": 7,
        "0": 0,
        "-7": -7,
        **dict.fromkeys(
            ["007", " 7", "7\n", "+7", "-0", "9223372036854775808", "v7", None]
        ),
    },
    parsing.terms: {
        "Für x1y, DON'T": ["für", "x", "y", "don", "t"],
        "12": [],
        None: None,
    },
}


@pytest.mark.parametrize("parse", PARSING_CASES)
def test_parsing(spark, parse):
    input_df = spark.createDataFrame(
        [(text,) for text in PARSING_CASES[parse]], "text string"
    )
    assert (
        dict(input_df.select("text", parse(col("text"))).collect())
        == PARSING_CASES[parse]
    )


def test_urls_are_split_without_normalization(spark):
    cases = [
        (
            "http://a.example/news/es/1",
            "a.example/news/es/1",
            "a.example",
            "news",
            "es",
        ),
        ("http://a.example/", "a.example/", "a.example", "", "0"),
        (
            "https://b.example/shop?q=1",
            "b.example/shop?q=1",
            "b.example",
            "shop?q=1",
            "0",
        ),
        (
            "http://b.example/?u=http://c/p",
            "b.example/?u=http:",
            "b.example",
            "?u=http:",
            "0",
        ),
        ("http://A.example:80?x=1", "A.example:80?x=1", "A.example:80?x=1", "0", "0"),
        ("file:///tmp", "/tmp", "", "tmp", "0"),
        ("a.example/no-scheme", "0", "0", "0", "0"),
        (None, "0", "0", "0", "0"),
    ]
    urls = spark.createDataFrame([case[:1] for case in cases], "url string")
    assert_rows_equal(with_url_parts(urls), cases)


def test_missing_url_part_placeholder_is_configurable(spark):
    urls = spark.createDataFrame([("none",)], "url string")
    assert_rows_equal(
        with_url_parts(urls, depth=1, missing="?"), [("none", "?", "?", "?")]
    )


def test_cosine_similarity_of_one_half_has_no_rounding_error(spark):
    sums = spark.range(1, 2000).selectExpr(
        "id AS dot", "2 * id AS sq_a", "2 * id AS sq_b"
    )
    assert sums.filter(measures.cosine() != 0.5).isEmpty()


def test_measures_do_not_overflow_on_large_sums(spark):
    n, half = 2**62, 2**61
    sums = spark.createDataFrame(
        [(n, half, half, half, half, half)],
        ["n", "dot", "sum_a", "sum_b", "sq_a", "sq_b"],
    )
    assert_rows_equal(
        sums.select(measures.cosine().alias("c"), measures.pearson().alias("p")),
        [(1.0, 1.0)],
    )


def test_scores_are_quantized_to_six_decimals_at_any_magnitude(spark):
    tiers = [
        [-0.5],
        [-1e-9, 0.0, 4e-7],
        [6e-7],
        [1 - 2e-16, 1.0, 1 + 2e-16],
        [1e20],
        [1e300],
    ]
    rows = [(tier, score) for tier, scores in enumerate(tiers) for score in scores]
    quantized = spark.createDataFrame(rows, ["tier", "score"]).select(
        measures.quantize_score("score"), "tier"
    )
    assert [row.tier for row in sorted(quantized.distinct().collect())] == list(
        range(len(tiers))
    )
