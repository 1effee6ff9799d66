"""Models based only on browsing behavior, so they also cover cookie-only visitors.

All functions take ``visits``: distinct ``host, visitor_id`` rows. No hosts are filtered out.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import count

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    first,
    from_json,
    lead,
    lit,
    posexplode,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from reachgraph.functions.kernels import nearby_visitors
from reachgraph.operators.lists import with_group_size
from reachgraph.operators.pairs import symmetrize_pairs
from reachgraph.operators.ranking import with_rank
from reachgraph.operators.skew import CachedLookupJoin, lookup_join, task_count
from reachgraph.workspace import ScratchScope, materialize

# Batch boundary rows are partitioned into runs of this length. Runs overlap so no pair is missed.
RUN_LENGTH = 4_096
# Target number of rows per sort task, with one row per visitor and ordering.
TASK_VISITORS = 500_000

_ORDER = ("hosts", "shuffled", "visitor_id")


def learned_lookalike(
    visits: DataFrame, host: str, held_out: Column, penalty: float = 20.0
) -> DataFrame:
    """Score every visitor of other hosts by similarity to the audience of ``host``.

    Fits a logistic regression that predicts ``is_member``, using one feature per other host and
    the L2 ``penalty``. It is trained on the visitors for whom ``held_out`` is false.
    """
    visits = materialize(visits)
    is_target_host = col("host") == host
    other_hosts = visits.filter(~is_target_host).groupBy("host").count()
    feature_index = materialize(with_rank(other_hosts, [], ["host"]))
    visitors = materialize(
        lookup_join(visits, feature_index, ["host"], "left")
        .groupBy("visitor_id")
        .agg(
            bool_or(is_target_host).alias("is_member"),
            expr("sort_array(collect_list(rank - 1)) AS hosts"),
        )
        .filter("size(hosts) > 0")
        .withColumn("held_out", held_out)
    )
    training = visitors.filter("NOT held_out")
    n_examples, n_members = training.selectExpr(
        "count(*)", "count_if(is_member)"
    ).first()
    columns = ["visitor_id", "is_member", "held_out"]
    if n_members in (0, n_examples):
        smoothed_prior = (n_members + 1) / (n_examples + 2)
        return visitors.select(*columns, lit(smoothed_prior).alias("score"))

    examples = visitors.withColumns(
        {
            "features": _to_indicator_vector("hosts", feature_index.count()),
            "label": expr("double(is_member)"),
        }
    )
    regression = LogisticRegression(
        regParam=penalty / n_examples, standardization=False, maxIter=30, tol=1e-4
    )
    scored = regression.fit(examples.filter("NOT held_out")).transform(examples)
    return scored.select(*columns, vector_to_array("probability")[1].alias("score"))


def _to_indicator_vector(indices_col: str, size: int) -> Column:
    """Build a sparse binary vector via JSON, as only Spark's readers can without a Python UDF."""
    fields = f"0 AS type, {size} AS size, {indices_col} AS indices"
    vector = expr(
        f"struct({fields}, array_repeat(1D, size({indices_col})) AS values) AS vector"
    )
    return from_json(
        to_json(struct(vector)), StructType().add("vector", VectorUDT())
    ).vector


def visitor_clusters(
    visits: DataFrame, n_clusters: int = 8, tolerance: float = 1e-3
) -> DataFrame:
    """Run k-means on L2-normalized host vectors and return ``visitor_id, n_hosts, cluster``.

    Centroids are stored as a table with one row per host. Clusters are seeded with the audiences
    of the most visited hosts, with one reserved for all other visitors. An empty cluster is
    reseeded with the audience of the host with the largest squared error. Iteration stops when
    the relative decrease in the sum of squared distances is within ``tolerance``.
    """
    cluster_ids = range(n_clusters)
    sums = (expr(f"sum(if(cluster = {k}, value, 0)) AS sum{k}") for k in cluster_ids)
    sums_of_squares = (
        expr(f"sum(if(cluster = {k}, value * value, 0)) AS share{k}")
        for k in cluster_ids
    )
    host_aggs = [*sums, *sums_of_squares]
    with ScratchScope(visits.sparkSession) as scope:
        visits_with_counts = with_group_size(
            materialize(visits), ["visitor_id"], "n_hosts"
        )
        entries = materialize(
            visits_with_counts.withColumn("value", 1 / sqrt("n_hosts"))
        )
        hosts = materialize(entries.groupBy("host").agg(F.count("*").alias("error")))
        # Maps each cluster id to its centroid's per-host weight and squared norm.
        centroids = {0: (lit(0.0), 0.0)}
        best_assignments, best_cost = None, math.inf
        with (
            CachedLookupJoin(entries, ["host"]) as by_host,
            CachedLookupJoin(entries, ["visitor_id"]) as by_visitor,
        ):
            while True:
                empty_clusters = [k for k in cluster_ids if k not in centroids]
                seed_candidates = hosts.withColumn("error", F.round("error", 6)).filter(
                    "error > 0"
                )
                seed_rows = seed_candidates.orderBy(desc("error"), "host").take(
                    len(empty_clusters)
                )
                seed_hosts = {k: row.host for k, row in zip(empty_clusters, seed_rows)}
                assignments = materialize(
                    _assign_clusters(by_host, hosts, centroids, seed_hosts)
                )
                members = by_visitor.join(assignments.select("visitor_id", "cluster"))
                hosts = materialize(members.groupBy("host").agg(*host_aggs))
                hosts, centroids, cost = _update_centroids(hosts, cluster_ids)
                if not centroids or best_cost - cost <= tolerance * max(cost, 1):
                    return scope.keep(
                        assignments if cost < best_cost else best_assignments
                    )
                best_assignments, best_cost = assignments, cost


def _assign_clusters(
    by_host: CachedLookupJoin,
    hosts: DataFrame,
    centroids: dict[int, tuple[Column, float]],
    seed_hosts: dict[int, str],
) -> DataFrame:
    """Assign visitors of a seed host to its cluster, and all others to the nearest centroid."""
    # Fixed-point sums are order-independent, so visitors with the same hosts get the same cluster.
    scale = 2.0**40
    weights = (
        (weight * scale).cast("bigint").alias(f"w{k}")
        for k, (weight, _) in centroids.items()
    )
    # Every visitor vector has unit norm, so that constant term is omitted.
    distances = (
        struct(
            squared_norm - 2 * F.sum(f"w{k}") / scale / sqrt("n_hosts"),
            lit(k).alias("cluster"),
        )
        for k, (_, squared_norm) in centroids.items()
    )
    seeded_clusters = (
        F.max(when(col("host") == host, k)) for k, host in seed_hosts.items()
    )
    return (
        by_host.join(hosts.select("host", *weights))
        .groupBy("visitor_id", "n_hosts")
        .agg(
            coalesce(*seeded_clusters, array_min(array(*distances))["cluster"]).alias(
                "cluster"
            )
        )
    )


def _update_centroids(
    hosts: DataFrame, cluster_ids: range
) -> tuple[DataFrame, dict, float]:
    """Return hosts with their squared ``error``, centroids of non-empty clusters, and the cost."""
    totals = hosts.agg(
        *(expr(f"(rint(sum(share{k})), sum(sum{k} * sum{k}))") for k in cluster_ids)
    )
    centroids, error, cost = {}, lit(0.0), 0.0
    for k, (size, squared_norm) in enumerate(totals.first()):
        if size:
            centroids[k] = col(f"sum{k}") / size, squared_norm / size**2
            error += col(f"share{k}") - col(f"sum{k}") ** 2 / size
            cost += size - squared_norm / size
    return hosts.withColumn("error", error), centroids, cost


def browsing_neighbors(
    visits: DataFrame,
    limit: int = 5,
    min_hosts: int = 3,
    threshold: float = 0.5,
    orderings: int = 10,
    reach: int = 4,
    tolerance: float = 0.05,
) -> DataFrame:
    """Find ``limit`` approximate nearest neighbors per visitor with at least ``min_hosts`` hosts.

    Scores are the exact cosine similarity of the two host sets and exceed ``threshold``, but
    neighbors may be missed; unfilled ranks are null. Visitors are ordered by their sorted host
    hashes, which places similar visitors close together, and each is compared with the next
    ``reach`` visitors. Each iteration uses ``orderings`` new hash functions, and the search stops
    when the relative gain in total similarity is within ``tolerance``. An iteration has linear
    cost regardless of host skew, and its result does not depend on the partitioning.
    """
    with ScratchScope(visits.sparkSession) as scope:
        host_hashes = collect_list(xxhash64("host")).alias("hosts")
        visitor_hosts = visits.groupBy("visitor_id").agg(host_hashes)
        # Similarities are negated so that neighbors sort by descending similarity, then by id.
        empty_neighbors = expr(
            "slice(array((0D AS negated, visitor_id AS neighbor_id)), 1, 0)"
        )
        eligible_visitors = visitor_hosts.filter(F.size("hosts") >= min_hosts)
        visitors, total = (
            materialize(eligible_visitors.withColumn("near", empty_neighbors)),
            0.0,
        )
        top_n_sql = f"slice(sort_array(array_distinct(flatten(collect_list(near)))), 1, {limit}) AS near"
        for first_seed in count(0, orderings):
            seeds = range(first_seed, first_seed + orderings)
            candidates = _sorted_neighborhood_candidates(
                visitors, seeds, reach, threshold, limit
            )
            visitors = materialize(
                visitors.unionByName(candidates, allowMissingColumns=True)
                .repartition(_tasks(visitors, orderings), "visitor_id")
                .groupBy("visitor_id")
                .agg(first("hosts", ignorenulls=True).alias("hosts"), expr(top_n_sql))
            )
            negated_total = (
                visitors.selectExpr("inline(near)").agg(F.sum("negated")).first()[0]
            )
            previous_total, total = total, -(negated_total or 0.0)
            if total - previous_total <= tolerance * total:
                break
        visitors = scope.keep(
            visitors.selectExpr("visitor_id", "size(hosts) AS n_hosts", "near")
        )
    return visitors.selectExpr(
        "*", f"explode(sequence(1, {limit})) AS rank"
    ).selectExpr(
        "visitor_id",
        "rank",
        "bigint(n_hosts) AS n_hosts",
        "get(near, rank - 1).neighbor_id AS neighbor_id",
        "-get(near, rank - 1).negated AS similarity",
    )


def _tasks(visitors: DataFrame, orderings: int) -> int:
    return max(visitors.count() * orderings // TASK_VISITORS + 1, task_count(visitors))


def _sorted_neighborhood_candidates(
    visitors: DataFrame, orderings: range, reach: int, threshold: float, limit: int
) -> DataFrame:
    """Return candidate neighbors from every ordering as ``visitor_id, near`` rows.

    Visitors are compared within each batch right after the sort, to avoid reshuffling their host
    arrays. Host arrays are retained only for boundary rows, for comparison with adjacent batches.
    """
    n_partitions = _tasks(visitors, len(orderings))
    cutoff_sql = f"nvl(-get(near.negated, {limit - 1}), 0D) AS to_beat"
    keyed = (
        visitors.selectExpr("visitor_id", "hosts", cutoff_sql)
        .repartition(n_partitions, "visitor_id")
        .withColumn("ordering", explode(lit(list(orderings))))
        .withColumn(
            "hosts", expr("sort_array(transform(hosts, x -> xxhash64(ordering, x)))")
        )
        .withColumn("shuffled", F.hash("ordering", "visitor_id"))
    )
    # Unlike hash bucketing, range partitioning also splits large groups of identical visitors.
    sort_keys = "ordering", *_ORDER
    sorted_visitors = keyed.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    added_fields = (
        *StructType.fromDDL("before bigint, after bigint"),
        visitors.schema["near"],
    )
    compare_batches = partial(nearby_visitors, reach=reach, threshold=threshold)
    boundary_sql = f"if(least(before, after) < {reach}, (ordering, hosts, shuffled, after), NULL) AS seam"
    batch_results = materialize(
        sorted_visitors.mapInArrow(
            compare_batches, StructType([*keyed.schema, *added_fields])
        )
        .selectExpr("visitor_id", "near", boundary_sql)
        .filter("size(near) > 0 OR seam IS NOT NULL")
    )
    boundary_rows = materialize(
        batch_results.filter("seam IS NOT NULL").select("visitor_id", "seam.*")
    )
    similar_pairs = _score_cross_batch_pairs(boundary_rows, reach).filter(
        col("similarity") > threshold
    )
    cross_batch_results = symmetrize_pairs(
        similar_pairs, "visitor_id", "neighbor_id"
    ).selectExpr("visitor_id", "array((-similarity AS negated, neighbor_id)) AS near")
    return batch_results.drop("seam").unionByName(cross_batch_results)


def _score_cross_batch_pairs(boundary_rows: DataFrame, reach: int) -> DataFrame:
    """Score visitor pairs that are at most ``reach`` positions apart but in different batches."""
    ranked = with_rank(boundary_rows, ["ordering"], _ORDER, "place")
    run_ids_sql = f"sequence(greatest(place - {reach}, 0) div {RUN_LENGTH}, place div {RUN_LENGTH})"
    window = Window.partitionBy("ordering", "run").orderBy("place")
    lead_cols = (
        lead(struct("visitor_id", "hosts"), n + 1).over(window) for n in range(reach)
    )
    return (
        ranked.withColumn("run", explode(expr(run_ids_sql)))
        .repartition(task_count(boundary_rows), "ordering", "run")
        .withColumn("following", array(*lead_cols))
        .select(
            "visitor_id",
            "hosts",
            "after",
            posexplode("following").alias("gap", "other"),
        )
        .filter("other IS NOT NULL AND gap >= after")
        .selectExpr(
            "visitor_id AS id_a",
            "other.visitor_id AS id_b",
            "size(array_intersect(hosts, other.hosts))"
            " / sqrt(double(size(hosts)) * size(other.hosts)) AS similarity",
        )
    )
