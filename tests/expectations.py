"""Brute-force reference implementations and quality thresholds for queries with no reference SQL.

Each function in ``RESULT_CHECKS`` takes a query's result and the directory of its input tables.
"""

from __future__ import annotations

import importlib
import json
import math
from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pytest import approx

from reachgraph.queries.catalog import QUERIES
from reachgraph.queries.inputs import CAMPAIGN_HOST
from reachgraph.queries.inputs_sql import (
    INTERACTIONS,
    PAGEVIEWS,
    REQUEST_MEMBERS,
    SEGMENTS,
    STORED_EDGES,
    UPLOADED_RATINGS,
    USABLE_RATINGS,
    USER_PAIRS,
)
from tests.support import assert_tables_equal, run_sql, fetch_sql_rows

RESULT_CHECKS: dict[str, Callable[[pa.Table, str], None]] = {}

_SHARED_CTES = (
    PAGEVIEWS,
    REQUEST_MEMBERS,
    SEGMENTS,
    STORED_EDGES,
    INTERACTIONS,
    USER_PAIRS,
    USABLE_RATINGS,
    UPLOADED_RATINGS,
)


def check(function):
    RESULT_CHECKS[function.__name__] = function
    return function


def assert_query_result(query_name: str, result: pa.Table, folder: str) -> None:
    """Validate a query's result with its registered check, falling back to its reference SQL."""
    if query_name in RESULT_CHECKS:
        RESULT_CHECKS[query_name](result, folder)
    else:
        sql_module = importlib.import_module(f"{QUERIES[query_name].__module__}_sql")
        assert_tables_equal(
            result, run_sql(folder, getattr(sql_module, query_name.upper()))
        )


def select(folder: str, sql: str) -> list[tuple]:
    return fetch_sql_rows(folder, f"WITH {', '.join(_SHARED_CTES)} {sql}")


def to_tuples(result: pa.Table) -> list[tuple]:
    return list(zip(*result.to_pydict().values()))


def index_by_key(rows: list[tuple], key_width: int = 1) -> dict:
    """Index rows by a unique key of the first ``key_width`` columns, unwrapping 1-tuples."""

    def unwrap(values: tuple):
        return values[0] if len(values) == 1 else values

    by_key = {unwrap(row[:key_width]): unwrap(row[key_width:]) for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def group_by_key(pairs: list[tuple]) -> dict:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return dict(groups)


def area_under_roc(labels: list, scores: list) -> float:
    is_positive = np.array(labels, dtype=bool)
    ranks = pd.Series(scores).rank().to_numpy()
    n_pos = is_positive.sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~is_positive).sum()
    )


def assert_estimates_within_tolerance(estimates: dict, exact_counts: dict) -> None:
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - count), count) for key, count in exact_counts.items()
    ]
    assert all(error <= max(0.15 * count, 10) for error, count in errors)
    assert sum(error > max(0.05 * count, 3) for error, count in errors) <= 0.01 * len(
        errors
    )


@check
def to_json_records(result, folder):
    columns = result.schema.names[1:]
    rows = to_tuples(result)
    assert all(json.loads(row[0]) == dict(zip(columns, row[1:])) for row in rows)
    source_rows = fetch_sql_rows(folder, f"SELECT {', '.join(columns)} FROM page_hits")
    assert Counter(row[1:] for row in rows) == Counter(source_rows)


@check
def approx_host_audience(result, folder):
    exact_rows = select(
        folder,
        "SELECT host, count(*), count(DISTINCT visitor_id) FROM identified GROUP BY 1",
    )
    assert_estimates_within_tolerance(
        index_by_key(to_tuples(result), 2), index_by_key(exact_rows, 2)
    )


@check
def approx_weekly_reach(result, folder):
    exact_sql = """
        SELECT d.host, d.visit_date, count(DISTINCT visitor_id)
        FROM (SELECT DISTINCT host, visit_date FROM identified) d JOIN identified v
            ON v.host = d.host AND v.visit_date BETWEEN d.visit_date - 6 AND d.visit_date
        GROUP BY 1, 2"""
    assert_estimates_within_tolerance(
        index_by_key(to_tuples(result), 2), index_by_key(select(folder, exact_sql), 2)
    )


@check
def approx_segment_size(result, folder):
    exact_sql = """
        SELECT request_id, name,
            (SELECT count(*) FROM request_members m WHERE m.request_id = r.request_id),
            (SELECT count(DISTINCT visitor_id) FROM visits WHERE list_contains(hosts, host))
        FROM segment_requests r"""
    expected = index_by_key(select(folder, exact_sql), 2)
    estimates = index_by_key(to_tuples(result), 2)
    assert estimates.keys() == expected.keys()
    for request, (size, union_size) in expected.items():
        assert abs(estimates[request] - size) <= (
            max(3, 0.05 * union_size) if union_size else 0
        )


@check
def approx_similarity_quantiles(result, folder):
    scores = np.array(select(folder, "SELECT cosine FROM user_pairs WHERE cosine > 0"))
    rows = sorted(to_tuples(result))
    assert [row[0] for row in rows] == (
        [1, 5, 10, 25, 50, 75, 90] if len(scores) else []
    )
    assert [row[2] for row in rows] == sorted(row[2] for row in rows)
    for percentile, n_pairs, estimate in rows:
        assert n_pairs == len(scores)
        assert 100 * np.mean(scores < estimate - 1e-9) <= percentile + 1
        assert 100 * np.mean(scores <= estimate + 1e-9) >= percentile - 1


def load_graph_edges(folder: str) -> tuple[list[tuple], set]:
    edges = select(folder, "SELECT user_id, neighbor_id, similarity FROM close_edges")
    return edges, {node for edge in edges for node in edge[:2]}


def load_adjacency_list(folder: str) -> dict:
    edges = [(src, dst) for src, dst, _ in load_graph_edges(folder)[0] if src != dst]
    return group_by_key(edges + [(dst, src) for src, dst in edges])


def load_campaign_seeds(folder: str, nodes: set) -> set:
    audience = group_by_key(select(folder, "SELECT * FROM visits")).get(
        CAMPAIGN_HOST, ()
    )
    return {node for node in nodes if str(node) in audience}


def breadth_first_search(
    edges: list[tuple], frontier: dict, propagate: Callable, aggregate: Callable
) -> dict:
    visited, hops = {}, 0
    while frontier:
        visited |= {node: (hops, value) for node, value in frontier.items()}
        messages = [
            (dst, propagate(frontier[src], weight))
            for src, dst, weight in edges
            if src in frontier
        ]
        frontier = {
            node: aggregate(values)
            for node, values in group_by_key(messages).items()
            if node not in visited
        }
        hops += 1
    return visited


def find_connected_components(adjacency: dict) -> dict:
    component_ids = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += adjacency[node]
    return component_ids


@check
def lookalike_hops(result, folder):
    edges, nodes = load_graph_edges(folder)
    seeds = dict.fromkeys(load_campaign_seeds(folder, nodes), 1.0)
    expected = breadth_first_search(
        edges, seeds, lambda strength, similarity: strength * similarity, max
    )
    assert index_by_key(to_tuples(result)) == expected


@check
def nearest_segment(result, folder):
    edges, nodes = load_graph_edges(folder)
    member_segments = group_by_key(
        select(folder, "SELECT member_id, name FROM members")
    )
    seeds = {
        node: min(member_segments[str(node)])
        for node in nodes
        if str(node) in member_segments
    }
    expected = breadth_first_search(edges, seeds, lambda segment, _: segment, min)
    assert (
        index_by_key(to_tuples(result.select(["user_id", "hops", "name"]))) == expected
    )


@check
def lookalike_random_walk(result, folder):
    edges, nodes = load_graph_edges(folder)
    seeds = load_campaign_seeds(folder, nodes)
    if not seeds:
        assert result.num_rows == 0
        return
    out_weights = Counter()
    for src, _, similarity in edges:
        out_weights[src] += similarity
    scores = {node: (node in seeds) / len(seeds) for node in nodes}
    for _ in range(10):
        restart_mass = sum(
            score * (0.15 if node in out_weights else 1)
            for node, score in scores.items()
        )
        next_scores = {
            node: (node in seeds) * restart_mass / len(seeds) for node in nodes
        }
        for src, dst, similarity in edges:
            next_scores[dst] += 0.85 * scores[src] * similarity / out_weights[src]
        scores = next_scores
    expected = {(node, node in seeds): score for node, score in scores.items()}
    assert index_by_key(to_tuples(result), 2) == approx(expected, rel=1e-9, abs=0)


@check
def audience_components(result, folder):
    component_ids = find_connected_components(load_adjacency_list(folder))
    sizes = Counter(component_ids.values())
    assert index_by_key(to_tuples(result)) == {
        node: (label, sizes[label]) for node, label in component_ids.items()
    }


@check
def audience_core(result, folder):
    adjacency = load_adjacency_list(folder)
    core = set(adjacency)
    while low_degree_nodes := {
        node for node in core if len(adjacency[node] & core) < 3
    }:
        core -= low_degree_nodes
    assert index_by_key(to_tuples(result)) == {
        n: (len(adjacency[n] & core), len(adjacency[n])) for n in core
    }


@check
def audience_communities(result, folder):
    adjacency = load_adjacency_list(folder)
    rows = to_tuples(result)
    assert index_by_key([row[:2] for row in rows]) == {
        node: len(neighbors) for node, neighbors in adjacency.items()
    }
    component_ids = find_connected_components(adjacency)
    total_degree = sum(map(len, adjacency.values()))
    modularity = 0.0
    for community_id, users in group_by_key([(row[2], row[0]) for row in rows]).items():
        assert (
            community_id == min(users)
            and len({component_ids[user] for user in users}) == 1
        )
        modularity += sum(len(adjacency[user] & users) for user in users) / total_degree
        modularity -= (sum(len(adjacency[user]) for user in users) / total_degree) ** 2
    assert len(adjacency) < 500 or modularity >= 0.7


def load_hosts_by_visitor(folder: str) -> dict:
    return group_by_key(select(folder, "SELECT visitor_id, host FROM visits"))


def build_unit_vectors(host_sets: list[set]) -> np.ndarray:
    host_index = {host: i for i, host in enumerate(set().union(*host_sets))}
    vectors = np.zeros((len(host_sets), len(host_index)))
    for row, hosts in zip(vectors, host_sets):
        row[[host_index[host] for host in hosts]] = len(hosts) ** -0.5
    return vectors


@check
def approx_browsing_neighbors(result, folder):
    host_sets = {
        visitor: hosts
        for visitor, hosts in load_hosts_by_visitor(folder).items()
        if len(hosts) >= 3
    }
    rows = index_by_key(to_tuples(result), 2)
    vectors = build_unit_vectors(list(host_sets.values()))
    assert len(rows) == 5 * len(host_sets)
    actual_total = 0.0
    for visitor, hosts in host_sets.items():
        host_counts, neighbors, scores = zip(
            *(rows[visitor, rank] for rank in range(1, 6))
        )
        neighbor_ids = [neighbor for neighbor in neighbors if neighbor is not None]
        cosines = [
            len(hosts & host_sets[n]) / math.sqrt(len(hosts) * len(host_sets[n]))
            for n in neighbor_ids
        ]
        assert (
            set(host_counts) == {len(hosts)}
            and len({visitor, *neighbor_ids}) == len(neighbor_ids) + 1
        )
        assert list(scores) == cosines + [None] * (5 - len(neighbor_ids))
        assert cosines == sorted(cosines, reverse=True) and all(
            score > 0.5 for score in cosines
        )
        actual_total += sum(cosines)
    optimal_total = 0.0
    for start in range(0, len(host_sets), 1000):
        top_scores = np.sort(vectors[start : start + 1000] @ vectors.T)[:, -6:-1]
        optimal_total += top_scores[top_scores > 0.5 + 1e-9].sum()
    assert actual_total >= 0.9 * optimal_total


@check
def visitor_clusters(result, folder):
    host_sets = load_hosts_by_visitor(folder)
    rows = to_tuples(result)
    assert index_by_key([row[:2] for row in rows]) == {
        visitor: len(hosts) for visitor, hosts in host_sets.items()
    }
    clusters = np.array([row[2] for row in rows])
    assert set(clusters) <= set(range(8))
    clusters_by_hosts = group_by_key(
        [(frozenset(host_sets[visitor]), cluster) for visitor, _, cluster in rows]
    )
    assert all(len(cluster_ids) == 1 for cluster_ids in clusters_by_hosts.values())
    if rows:
        vectors = build_unit_vectors([host_sets[row[0]] for row in rows])
        cluster_vectors = [vectors[clusters == cluster] for cluster in set(clusters)]
        inertia = sum(
            points.var(axis=0).sum() * len(points) for points in cluster_vectors
        )
        assert inertia <= 0.92 * vectors.var(axis=0).sum() * len(vectors)


@check
def learned_lookalike(result, folder):
    rows = to_tuples(result)
    assert index_by_key([row[:3] for row in rows]) == {
        visitor: (CAMPAIGN_HOST in hosts, visitor.endswith(("0", "1")))
        for visitor, hosts in load_hosts_by_visitor(folder).items()
        if hosts != {CAMPAIGN_HOST}
    }
    assert all(0 <= row[3] <= 1 for row in rows)
    held_out = [
        (is_member, score) for _, is_member, is_held_out, score in rows if is_held_out
    ]
    n_members = sum(is_member for is_member, _ in held_out)
    assert n_members < 40 or area_under_roc(*zip(*held_out)) >= (
        0.7 if n_members >= 400 else 0.6
    )


@check
def click_propensity(result, folder):
    recent_rows = select(
        folder,
        "SELECT user_id, item_id, rating FROM interactions "
        "QUALIFY log_date > max(log_date) OVER () - 7",
    )
    rows = index_by_key(to_tuples(result), 2)
    impressions = Counter(r[:2] for r in recent_rows)
    clicks = Counter(r[:2] for r in recent_rows if r[2])
    expected_counts = {pair: (impressions[pair], clicks[pair]) for pair in impressions}
    assert {pair: row[:2] for pair, row in rows.items()} == expected_counts
    labels = [row[2] for row in recent_rows]
    scores = [rows[row[:2]][2] for row in recent_rows]
    assert all(0 <= score <= 1 for score in scores)
    if len(recent_rows) >= 1000:
        assert area_under_roc(labels, scores) >= 0.64
        assert abs(np.mean(scores) - np.mean(labels)) <= 0.05


def load_mean_ratings(folder: str) -> dict:
    return index_by_key(
        select(
            folder, "SELECT user_id, item_id, avg(rating) FROM usable GROUP BY 1, 2"
        ),
        2,
    )


def assert_ranked_lists(
    rows: list[dict],
    key_column: str,
    requests: dict,
    seen_pairs: list[tuple],
    catalog: set | None = None,
) -> None:
    """Assert that each top-N list has the expected length and ranks distinct, unseen items.

    ``requests`` maps each list's key to its user and requested length. ``seen_pairs`` holds the
    observed (user, item) pairs.
    """
    seen_by_user = group_by_key(seen_pairs)
    catalog = {item for _, item in seen_pairs} if catalog is None else catalog
    ranked_lists = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["rank"]):
        ranked_lists[row[key_column]].append(row)
    assert ranked_lists.keys() <= requests.keys()
    for key, (user, top_n) in requests.items():
        candidates = catalog - seen_by_user[user] if user in seen_by_user else set()
        ranks, items, scores = (
            [row[c] for row in ranked_lists[key]] for c in ("rank", "item_id", "score")
        )
        assert ranks == list(range(1, min(top_n, len(candidates)) + 1))
        assert len(set(items)) == len(items) and set(items) <= candidates
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()


def load_recommendation_requests(folder: str) -> dict:
    sql = (
        "SELECT request_id, user_id, top_count FROM rating_requests WHERE top_count > 0"
    )
    return index_by_key(fetch_sql_rows(folder, sql))


@check
def factor_predict_ratings(result, folder):
    mean_ratings = load_mean_ratings(folder)
    rows = to_tuples(result)
    training = {pair: rating for pair, rating in mean_ratings.items() if sum(pair) % 5}
    held_out = {
        pair: rating for pair, rating in mean_ratings.items() if pair not in training
    }
    assert index_by_key([row[:3] for row in rows], 2) == approx(held_out)
    if not training:
        assert all(row[3] is None for row in rows)
        return
    users, items = map(set, zip(*training))
    global_mean, min_rating, max_rating = (
        agg(list(training.values())) for agg in (np.mean, min, max)
    )
    for user, item, _, prediction in rows:
        assert min_rating <= prediction <= max_rating
        assert (user in users and item in items) or prediction == approx(global_mean)
    actual, predicted = (np.array([row[i] for row in rows]) for i in (2, 3))
    if len(rows) >= 500:
        assert np.linalg.norm(predicted - actual) <= 0.85 * np.linalg.norm(
            global_mean - actual
        )


@check
def factor_recommend_top_n(result, folder):
    mean_ratings = load_mean_ratings(folder)
    assert_ranked_lists(
        result.to_pylist(),
        "request_id",
        load_recommendation_requests(folder),
        list(mean_ratings),
    )
    if len(mean_ratings) >= 2000:
        ratings = pd.Series(mean_ratings)
        item_means = ratings.groupby(level=1).mean()
        assert item_means[result["item_id"].to_pylist()].mean() >= ratings.mean() + 0.2


@check
def factor_publisher_ranking(result, folder):
    clicked_pairs = set(
        select(folder, "SELECT user_id, item_id FROM interactions WHERE rating = 1")
    )
    training = [pair for pair in clicked_pairs if sum(pair) % 5]
    seen_by_user = group_by_key(training)
    held_out = clicked_pairs - set(training)
    assert_ranked_lists(
        result.to_pylist(),
        "user_id",
        {user: (user, 10) for user in seen_by_user},
        training,
    )
    if len(held_out) >= 200:
        user_counts = Counter(item for _, item in training)
        popular_items = sorted(user_counts, key=lambda item: (-user_counts[item], item))
        popularity_baseline = {
            (user, item)
            for user, items in seen_by_user.items()
            for item in [
                item for item in popular_items[: 10 + len(items)] if item not in items
            ][:10]
        }
        recommended_pairs = set(to_tuples(result.select(["user_id", "item_id"])))
        assert len(recommended_pairs & held_out) >= len(popularity_baseline & held_out)


@check
def stream_factor_updates(result, folder):
    training = list(load_mean_ratings(folder))
    users = {user for user, _ in training}
    items = {item for _, item in training}
    uploaded = select(folder, "SELECT user_id, item_id FROM uploaded")
    items |= {item for user, item in uploaded if user in users}
    rows = result.to_pylist()
    assert_ranked_lists(
        rows,
        "request_id",
        load_recommendation_requests(folder),
        training + uploaded,
        items,
    )
    latest_upload_ids = index_by_key(
        select(folder, "SELECT user_id, max(upload_id) FROM uploaded GROUP BY 1")
    )
    assert all(
        row["last_upload_id"] == latest_upload_ids.get(row["user_id"]) for row in rows
    )
