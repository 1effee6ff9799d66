from datetime import date

import pytest

from reachgraph.operators import audiences, rules
from reachgraph.operators.pageviews import enrich_pageviews
from reachgraph.operators.rules import Visited
from tests.support import assert_rows_equal

# Synthetic test data, including the host that resembles a SQL injection attempt.
HITS = [
    ("v1", "2017-03-02 10:00:00", "http://a.example/news/es/1/x"),
    ("v1", "2017-03-01 09:00:00", "http://a.example/"),
    ("v1", "2017-03-02 11:00:00", "https://b.example/shop?q=1"),
    ("v2", "2017-03-02 12:00:00", "http://a.example"),
    ("v3", "2017-03-03 08:00:00", "http://b.example/go?u=http://c.example/p"),
    ("v4", "not-a-date", "http://a.example/news"),
    ("v5", "2017-03-03 09:00:00", "a.example/no-scheme"),
    ("v6", "2017-03-03 10:00:00", "http://A.example:8080?x=1"),
    ("v7", "2017-03-03 10:00:00", "http://x' OR '1'='1/"),
    (None, "2017-03-03 10:00:00", "http://a.example"),
]


@pytest.fixture(scope="module")
def pageviews(spark):
    return enrich_pageviews(
        spark.createDataFrame(HITS, ["visitor_id", "hit_time", "url"])
    )


def visitors(df):
    return sorted(row.visitor_id for row in df.collect())


def test_host_audience_matches_host_exactly(pageviews):
    assert visitors(audiences.host_audience(pageviews, "a.example")) == [
        "v1",
        "v2",
        "v4",
    ]


def test_host_audience_is_safe_from_sql_injection(pageviews):
    assert visitors(audiences.host_audience(pageviews, "x' OR '1'='1")) == ["v7"]


def test_new_visitors_are_counted_and_sorted_by_first_visit_date(pageviews):
    daily_counts = audiences.new_visitors_daily(pageviews, "a.example").collect()
    assert daily_counts == [(None, 1), (date(2017, 3, 1), 1), (date(2017, 3, 2), 1)]


def test_union_and_intersection_are_evaluated_per_visitor(pageviews):
    hosts = ["a.example", "b.example", "a.example"]
    assert visitors(rules.segment_union(pageviews, hosts)) == ["v1", "v2", "v3", "v4"]
    assert visitors(rules.segment_intersection(pageviews, hosts)) == ["v1"]


def test_empty_host_list_returns_empty_segment(pageviews):
    assert rules.segment_union(pageviews, []).isEmpty()
    assert rules.segment_intersection(pageviews, []).isEmpty()


def test_nested_rules(pageviews):
    rule = Visited("b.example", "go?u=http:") | Visited("a.example", "news") & Visited(
        "b.example"
    )
    assert_rows_equal(rules.rule_segment(pageviews, rule), [("v1", 2), ("v3", 1)])


def test_rule_from_dict_parses_nested_spec():
    spec = {
        "all": [{"host": "a"}, {"any": [{"host": "b"}, {"host": "c", "path1": "news"}]}]
    }
    assert rules.rule_from_dict(spec) == Visited("a") & (
        Visited("b") | Visited("c", "news")
    )
    assert Visited("a") & Visited("b") != Visited("a") | Visited("b")
