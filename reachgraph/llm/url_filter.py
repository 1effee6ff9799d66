"""URL filtering by allow/block rules, falling back to host reputation in the link graph.

Reputable hosts rarely link to spam hosts, so trust propagates forward along links from trusted
hosts (TrustRank; Gyöngyi et al., 2004), and distrust propagates backward from blocked hosts
(Anti-TrustRank; Krishnan and Raj, 2006).
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from reachgraph.llm.documents import pack_rows, text_or_empty, unpack_rows
from reachgraph.llm.tasks import job_step
from reachgraph.operators.skew import CachedLookupJoin, lookup_join
from reachgraph.workspace import checkpoint, materialize

RULE_SCHEMA = "action string, host string, path string"

_URL = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``.

    Returns an empty string if the URL has no ``://``.
    """
    return _ascii_lower(regexp_extract(url, _URL, 1))


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if the URL has no ``://``."""
    return regexp_extract(url, _URL, 2)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct ``source, target`` edges between different hosts from HTML anchors."""
    targets = array_distinct(
        regexp_extract_all(text_or_empty("html"), lit(_LINKED_HOST), 1)
    )
    return (
        pages.select(
            extract_host(text_or_empty("url")).alias("source"),
            explode(targets).alias("target"),
        )
        .withColumn("target", _ascii_lower(col("target")))
        .filter("source != '' AND source != target")
        .distinct()
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute ``host, trust, distrust`` by personalized PageRank from seeds with the same columns.

    The random walk follows a link with probability ``damping``. Otherwise, or at a dangling node,
    it teleports to a seed. Trust propagates forward along ``links`` and distrust backward, and each
    sums to 1 if it has a seed. Iteration stops when the total absolute change falls below
    ``tolerance``. Hosts reached by neither walk are omitted.
    """
    node_key = ["walk", "host"]
    edges_df = materialize(
        links.selectExpr(
            "stack(2, 'trust', source, target, 'distrust', target, source) AS (walk, host, next)"
        )
    )
    seed_weights_df = seeds.selectExpr(
        "stack(2, 'trust', host, double(trust), 'distrust', host, double(distrust))"
    )
    nodes_df = checkpoint(
        edges_df.selectExpr(*node_key, "0D AS seed", "1L AS degree")
        .union(seed_weights_df.withColumn("degree", lit(0)))
        .groupBy(*node_key)
        .agg(expr("nvl(sum(seed), 0) AS seed"), expr("sum(degree) AS degree"))
        .withColumn("inflow", lit(0.0))
    )
    seed_totals = dict(nodes_df.groupBy("walk").agg(F.sum("seed")).collect())

    def compute_score(link_mass: dict[str, float]) -> Column:
        """Return the inflow, with any mass not propagated along links redistributed to seeds."""
        score = col("inflow")
        for walk, seed_total in seed_totals.items():
            teleport_scale = (
                (1 - link_mass.get(walk, 0)) / seed_total if seed_total else 0.0
            )
            score += when(col("walk") == walk, col("seed") * teleport_scale).otherwise(
                0
            )
        return score

    link_mass, delta = {}, 1.0
    with CachedLookupJoin(edges_df, node_key) as out_edges:
        while delta >= tolerance:
            contribution = try_divide(damping * compute_score(link_mass), "degree")
            contribs_df = nodes_df.select(*node_key, contribution.alias("rate")).filter(
                "rate > 0"
            )
            nodes_df = checkpoint(
                nodes_df.selectExpr(
                    *node_key, "seed", "degree", "inflow AS before", "0D AS inflow"
                )
                .union(
                    out_edges.join(contribs_df).selectExpr(
                        "walk", "next", "0D", "0L", "0D", "rate"
                    )
                )
                .groupBy(*node_key)
                .agg(
                    *(
                        F.sum(name).alias(name)
                        for name in ("seed", "degree", "before", "inflow")
                    )
                )
            )
            totals = nodes_df.groupBy("walk").agg(
                F.sum("inflow"), expr("sum(abs(inflow - before))")
            )
            totals = totals.collect()
            link_mass, delta = {row[0]: row[1] for row in totals}, sum(
                row[2] for row in totals
            )
    scores_df = nodes_df.withColumn("score", compute_score(link_mass)).filter(
        "score > 0"
    )
    return scores_df.groupBy("host").agg(
        *(
            expr(f"sum(if(walk = '{walk}', score, 0)) AS {walk}")
            for walk in ("trust", "distrust")
        )
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame | None = None,
    distrust_ratio: float = 2.0,
) -> DataFrame:
    """Classify each page's ``url`` using ``rules`` (``RULE_SCHEMA``) and the host link graph.

    ``links`` holds distinct ``source, target`` rows and defaults to the links in the pages'
    ``html``. A rule's action is ``allow`` or ``block``. A rule matches its host and all subdomains
    when its path is a prefix of the URL path. The longest match takes precedence, with ties
    resolved in favor of ``block``. A host's trust and distrust seed weights are the fractions of
    its pages that rules allow and block. Uncrawled hosts, which include most blocked hosts, are
    seeded from the rule matching their root path. Adds these columns:

    ``host``, ``path``       the parsed URL components;
    ``rule``                 the host and path of the best matching rule, or null;
    ``trust``, ``distrust``  the host's scores from ``propagate_trust``;
    ``verdict``              the rule's action; if no rule matches, ``block`` when distrust exceeds
                             ``distrust_ratio`` times trust, otherwise ``allow``.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Null HTML has no
    links, and HTML is never truncated. A rule with a null path matches every path; rules with a
    null host or an unknown action are ignored. Duplicate rows get the same verdict. Other columns
    pass through unless an output column has the same name. Empty input yields empty output.
    """
    url = text_or_empty("row.url")
    parsed_df = pack_rows(pages).withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    )
    best_rule = _best_matching_rule()
    with job_step(pages.sparkSession) as step:
        links = materialize(
            extract_host_links(pages)
            if links is None
            else links.select("source", "target")
        )
        hosts_df = materialize(_with_rules(parsed_df.groupBy("host").count(), rules))
        page_rules_df = lookup_join(
            parsed_df.select("host", "path"), hosts_df, ["host"], sizes="count"
        )
        seeds_df = (
            page_rules_df.select("host", best_rule["action"].alias("action"))
            .union(_uncrawled_seeds(links, hosts_df, rules))
            .groupBy("host")
            .agg(
                expr("count_if(action = 'allow') / count(*) AS trust"),
                expr("count_if(action = 'block') / count(*) AS distrust"),
            )
        )
        scores_df = propagate_trust(links, seeds_df)
        hosts_df = step.keep(
            hosts_df.join(scores_df, "host", "left").fillna(0.0, ["trust", "distrust"])
        )
    is_distrusted = col("distrust") > distrust_ratio * col("trust")
    return unpack_rows(
        lookup_join(parsed_df, hosts_df, ["host"], sizes="count"),
        "host",
        "path",
        "trust",
        "distrust",
        rule=best_rule["name"],
        verdict=coalesce(
            best_rule["action"], when(is_distrusted, "block").otherwise("allow")
        ),
    )


def _best_matching_rule() -> Column:
    return array_max(
        F.filter("rules", lambda rule: col("path").startswith(rule["path"]))
    )


def _uncrawled_seeds(
    links: DataFrame, crawled_hosts: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return ``host, action`` for uncrawled hosts that are allowed link sources or blocked targets.

    Allowed targets and blocked sources cannot propagate a score and would only dilute the seeds.
    """
    endpoints_df = links.selectExpr(
        "stack(2, source, 'allow', target, 'block') AS (host, action)"
    )
    root_pages_df = (
        endpoints_df.distinct()
        .join(crawled_hosts, "host", "left_anti")
        .withColumn("path", lit("/"))
    )
    page_rules_df = _with_rules(root_pages_df, rules)
    return page_rules_df.filter(
        _best_matching_rule()["action"] == col("action")
    ).select("host", "action")


def _with_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Join on domain to add a ``rules`` array covering each host and its parent domains."""
    rule_name = concat(_ascii_lower(col("host")), text_or_empty("path"))
    domain_rules_df = materialize(
        rules.filter("action IN ('allow', 'block') AND host != ''").select(
            _ascii_lower(col("host")).alias("domain"),
            struct(
                length(rule_name).alias("length"),
                "action",
                rule_name.alias("name"),
                text_or_empty("path").alias("path"),
            ).alias("rule"),
        )
    )
    max_depth = domain_rules_df.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = expr(
        f"transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n))"
    )
    return (
        hosts.withColumn("domain", explode(array_distinct(domains)))
        .join(domain_rules_df, "domain", "left")
        .groupBy(*hosts.columns)
        .agg(collect_set("rule").alias("rules"))
    )
