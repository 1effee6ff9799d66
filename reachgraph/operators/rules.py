"""Segments from nested and/or rules, such as ``Visited(a) & (Visited(b) | Visited(c, "news"))``."""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, lit

from reachgraph.operators.pageviews import filter_identified_pageviews


class Rule(ABC):
    """A condition evaluated over all of a visitor's page views."""

    @abstractmethod
    def concerns(self) -> Column:
        """Return a row-level predicate that selects the page views relevant to the rule."""

    @abstractmethod
    def is_met(self) -> Column:
        """Return an aggregate expression for whether a visitor's page views match the rule."""

    def __and__(self, other: Rule) -> Rule:
        return AllOf((self, other))

    def __or__(self, other: Rule) -> Rule:
        return AnyOf((self, other))


@dataclass(frozen=True)
class Visited(Rule):
    """Matches visitors with a page view of a host, optionally within a section and subsection."""

    host: str
    path1: str | None = None
    path2: str | None = None

    def concerns(self) -> Column:
        filters = (
            col(name) == value
            for name, value in vars(self).items()
            if value is not None
        )
        return reduce(operator.and_, filters)

    def is_met(self) -> Column:
        return bool_or(self.concerns())


@dataclass(frozen=True)
class _CompositeRule(Rule, ABC):
    rules: tuple[Rule, ...]

    def concerns(self) -> Column:
        return reduce(
            operator.or_, (rule.concerns() for rule in self.rules), lit(False)
        )


class AllOf(_CompositeRule):
    """Matches when all child rules do, possibly on different page views. Never matches if empty."""

    def is_met(self) -> Column:
        return reduce(
            operator.and_, (rule.is_met() for rule in self.rules), lit(bool(self.rules))
        )


class AnyOf(_CompositeRule):
    """Matches when at least one child rule does."""

    def is_met(self) -> Column:
        return reduce(operator.or_, (rule.is_met() for rule in self.rules), lit(False))


def rule_from_dict(spec: Mapping[str, Any]) -> Rule:
    """Parse a rule: ``{"all": [...]}``, ``{"any": [...]}`` or ``{"host": ..., "path1": ...}``."""
    for key, rule_cls in (("all", AllOf), ("any", AnyOf)):
        if spec.keys() == {key}:
            return rule_cls(tuple(map(rule_from_dict, spec[key])))
    return Visited(**spec)


def rule_segment(pageviews: DataFrame, rule: Rule) -> DataFrame:
    """Return visitors matching ``rule`` and their relevant page view counts, in one shuffle."""
    return (
        filter_identified_pageviews(pageviews)
        .filter(rule.concerns())
        .groupBy("visitor_id")
        .agg(count("*").alias("page_views"), rule.is_met().alias("is_met"))
        .filter("is_met")
        .drop("is_met")
    )


def segment_union(pageviews: DataFrame, hosts: Iterable[str]) -> DataFrame:
    """Return the visitors who viewed any of the hosts."""
    return rule_segment(pageviews, AnyOf(tuple(map(Visited, hosts)))).select(
        "visitor_id"
    )


def segment_intersection(pageviews: DataFrame, hosts: Iterable[str]) -> DataFrame:
    """Return the visitors who viewed all of the hosts."""
    return rule_segment(pageviews, AllOf(tuple(map(Visited, hosts)))).select(
        "visitor_id"
    )
