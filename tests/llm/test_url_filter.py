"""Tests for URL filtering. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest

from reachgraph.llm.queries import SCHEMAS
from reachgraph.llm.url_filter import (
    RULE_SCHEMA,
    filter_urls,
    extract_host_links,
    propagate_trust,
)
from tests.llm.corpus import (
    collect_and_validate_rows,
    shuffles_texts,
    with_conflicting_columns,
)

ADDED_COLUMNS = "host", "path", "trust", "distrust", "rule", "verdict"
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "WWW.example.com", "/en/"),
    ("block", "spam.test", None),
    ("allow", "tie.test", "/"),
    ("block", "tie.test", "/"),
    ("block", "tie.test", "/"),
    ("block", None, "/"),
    (None, "test", "/"),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["pages"]).coalesce(2)
    )


def test_rules_take_precedence_over_link_scores(spark):
    expected = {
        "http://A.Example.com/en/x?q=/": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/en/#a": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://É.test?u=http://x.com/": ("É.test", "", None, "allow"),
        "http://spam.test": ("spam.test", "", "spam.test", "block"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "block"),
        "http://farm.test/": ("farm.test", "/", None, "block"),
        "http://feeder.test/": ("feeder.test", "/", None, "block"),
        "http://forum.test/": ("forum.test", "/", None, "allow"),
        "http://victim.test/": ("victim.test", "/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    html_by_url = {
        "http://farm.test/": "<p>" * 100_000 + '<a href="https://SPAM.test/x">',
        "http://feeder.test/": "<A class=x HREF='//farm.test'>",
        "http://myexample.com/en/": "<a href=http://forum.test/>",
        "http://forum.test/": '<a href="http://spam.test">',
        "http://spam.test": '<a href="http://victim.test">',
        None: '<a href="http://spam.test">',
    }
    pages_df = make_pages_df(
        spark, [(None, url, html_by_url.get(url)) for url in expected] * 2
    )
    result_df = filter_urls(pages_df, spark.createDataFrame(RULES, RULE_SCHEMA))
    assert not shuffles_texts(result_df, "verdict")
    for row in collect_and_validate_rows(result_df, pages_df, *ADDED_COLUMNS):
        assert (row.host, row.path, row.rule, row.verdict) == expected[row.url]


def test_seeds_include_hosts_found_only_in_links(spark):
    expected = {"farm.test": "block", "forum.test": "allow", "reader.test": "allow"}
    links = [
        ("farm.test", "cdn.spam.test"),
        ("forum.test", "cdn.spam.test"),
        ("library.com", "forum.test"),
        ("reader.test", "example.com"),
        (None, None),
        *(("reader.test", f"shop{n}.com") for n in range(30)),
    ]
    result_df = filter_urls(
        make_pages_df(spark, [(1, f"http://{host}/", None) for host in expected]),
        spark.createDataFrame(RULES, RULE_SCHEMA),
        spark.createDataFrame(links, "source string, target string"),
    )
    assert dict(result_df.select("host", "verdict").collect()) == expected


def test_extracts_only_cross_host_anchor_links(spark):
    html = (
        '<a href="/x"><a href="//a.test"><img src="//c.test"><a data-href="//d.test">'
    )
    pages_df = make_pages_df(
        spark, [(1, "http://a.test/", html + '<a href="//b.test/1">' * 2)]
    )
    assert extract_host_links(pages_df).collect() == [("a.test", "b.test")]


def test_scores_match_exact_pagerank_solution(spark, large_plans):
    rng, num_hosts = random.Random(2), 25
    edges = {
        (rng.randrange(num_hosts - 3), rng.choice([0, *range(num_hosts)]))
        for _ in range(120)
    }
    links_df = spark.createDataFrame(
        [(str(a), str(b)) for a, b in edges], ["source", "target"]
    )
    seeds = [("1", 3.0, None), ("2", 1.0, 0.0), ("24", 0.0, 1.0)]
    scores_df = propagate_trust(
        links_df, spark.createDataFrame(seeds, ["host", "trust", "distrust"])
    )
    actual_scores = np.zeros((2, num_hosts))
    for host, *values in scores_df.collect():
        actual_scores[:, int(host)] = values

    adjacency = np.zeros((num_hosts, num_hosts))
    seed_vectors = np.zeros((2, num_hosts))
    adjacency[tuple(zip(*edges))] = 1
    seed_vectors[0, 1], seed_vectors[0, 2], seed_vectors[1, 24] = 3, 1, 1
    for weights, seed_vector, actual in zip(
        (adjacency, adjacency.T), seed_vectors, actual_scores
    ):
        transition_matrix = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - 0.85 * transition_matrix.T, seed_vector
        )
        assert actual == pytest.approx(expected / expected.sum(), abs=2e-4)


def test_empty_input_returns_no_rows(spark):
    pages_df = make_pages_df(spark, []).limit(0)
    rules_df = spark.createDataFrame([], RULE_SCHEMA).limit(0)
    assert (
        collect_and_validate_rows(
            filter_urls(pages_df, rules_df), pages_df, *ADDED_COLUMNS
        )
        == []
    )
