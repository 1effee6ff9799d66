"""NumPy kernels that run in Python workers, each on one bounded batch or tile.

Spark partitions the work and combines the results. The two scoring functions select each user's
top-k items locally, whereas Spark's operators would first need a row per user and candidate.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A tile's users are scored in batches, which keeps the working arrays small.
_BATCH_USERS = 128
_BATCH_EDGES = 100_000
_BATCH_SLOTS = 8_000_000

# Three parallel arrays: user row indices, item ids and scores.
Scored = tuple[np.ndarray, np.ndarray, np.ndarray]


def iter_tile_parts(
    batches: Iterable[pa.RecordBatch], held: list[str], streamed_columns: list[str]
) -> Iterator[tuple[pd.DataFrame, Iterator[pd.DataFrame]]]:
    """Yield each tile's buffered rows and a lazy iterator over its remaining parts.

    Rows must be sorted by ``_place``, which has the tile in its high bits and the part in its low
    32 bits. Part 0 is buffered with the ``held`` columns; other parts use ``streamed_columns``.
    """

    def iter_slices() -> Iterator[tuple[int, int, pa.RecordBatch]]:
        for batch in batches:
            keys, starts = np.unique(batch["_place"].to_numpy(), return_index=True)
            for key, (start, end) in zip(keys, pairwise([*starts, len(batch)])):
                yield *divmod(key, 2**32), batch.slice(start, end - start)

    def to_frame(part: Iterable[tuple], columns: list[str]) -> pd.DataFrame:
        return pa.Table.from_batches(
            rows.select(columns) for *_, rows in part
        ).to_pandas()

    for _, tile in groupby(iter_slices(), lambda entry: entry[0]):
        parts = groupby(tile, lambda entry: entry[1])
        part_id, first_part = next(parts)
        if part_id == 0:
            yield to_frame(first_part, held), (
                to_frame(part, streamed_columns) for _, part in parts
            )


def running_best(
    held: pd.DataFrame,
    parts: Iterable[pd.DataFrame],
    search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    rounded: bool = False,
) -> pd.DataFrame | None:
    """Run ``search`` on each part, keeping each user's ``top_count`` highest-scoring items.

    Once a user has that many, the lowest score becomes the ``to_beat`` threshold for later parts.
    """
    top_k = None
    for part in parts:
        if (candidates := search(held, part)).empty:
            continue
        candidates = pd.concat([top_k, candidates], ignore_index=True)
        scores = (
            _quantize_scores(candidates["score"]) if rounded else candidates["score"]
        )
        candidates = candidates.iloc[
            np.lexsort((candidates["item_id"], -scores, candidates["user_id"]))
        ]
        remaining = (
            candidates["top_count"] - candidates.groupby("user_id").cumcount() - 1
        )
        top_k = candidates[remaining >= 0]
        thresholds = candidates[remaining == 0].set_index("user_id")["score"]
        held = held.assign(
            to_beat=held["user_id"].map(thresholds).fillna(held.get("to_beat", -np.inf))
        )
    return top_k


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    return np.floor(scores * 1e6 + 0.5)


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the top ``count`` scores in linear time, breaking ties by lowest id."""
    if len(scores) <= count:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -count)[-count]
    higher = np.flatnonzero(scores > kth_score)
    tied = np.flatnonzero(scores == kth_score)
    remaining = count - len(higher)
    return np.concatenate(
        [higher, tied[np.argpartition(ids[tied], remaining - 1)[:remaining]]]
    )


def _to_scored_items_frame(users: pd.DataFrame, results: list[Scored]) -> pd.DataFrame:
    """Return one row per scored item, with the ``users`` columns, ``item_id`` and ``score``."""
    rows, items, scores = map(np.concatenate, zip(*results))
    return users.iloc[rows].assign(item_id=items, score=scores)


def _weighted_means(rated: pd.DataFrame, edges: pd.DataFrame) -> Iterator[Scored]:
    """Yield weighted mean ratings for unrated items, using a sparse product of ratings and edges.

    ``rated`` must be sorted by user.
    """
    edges = edges.sort_values("item_id")
    source_ids = edges["item_id"].to_numpy()
    similarities = edges["similarity"].to_numpy()
    target_indices, item_ids = pd.factorize(edges["other_id"])
    rated_ids = rated["item_id"].to_numpy()
    ratings = rated["rating"].to_numpy()
    rated_indices = item_ids.get_indexer(rated_ids)
    starts = source_ids.searchsorted(rated_ids)
    degrees = source_ids.searchsorted(rated_ids, "right") - starts

    _, first_rows, users = np.unique(
        rated["user_id"], return_index=True, return_inverse=True
    )
    n_items = len(item_ids)
    batch_size = min(_BATCH_SLOTS // n_items + 1, _BATCH_USERS)
    batch_ids = (
        users // batch_size + degrees.cumsum()[first_rows][users] // _BATCH_EDGES
    )
    slots = np.empty(batch_size * n_items, np.int64)
    for rows in np.split(np.arange(len(rated)), np.flatnonzero(np.diff(batch_ids)) + 1):
        edge_counts = degrees[rows]
        offsets = users[rows] % batch_size * n_items
        positions = np.arange(edge_counts.sum())
        edge_indices = positions + np.repeat(
            starts[rows] - edge_counts.cumsum() + edge_counts, edge_counts
        )
        cells = np.repeat(offsets, edge_counts) + target_indices[edge_indices]
        weights = similarities[edge_indices]
        # Use one position per (user, item) pair as its group id, to aggregate without sorting.
        slots[cells] = positions
        group_ids = slots[cells]
        slots[(offsets + rated_indices[rows])[rated_indices[rows] >= 0]] = -1
        unrated = np.flatnonzero(slots[cells] == positions)
        weighted_sums = np.bincount(
            group_ids, weights * np.repeat(ratings[rows], edge_counts)
        )
        yield (
            np.repeat(first_rows[users[rows]], edge_counts)[unrated],
            item_ids.to_numpy()[target_indices[edge_indices[unrated]]],
            weighted_sums[unrated] / np.bincount(group_ids, weights)[unrated],
        )


def best_by_similarity(
    rated: pd.DataFrame, edges: pd.DataFrame, above: float
) -> pd.DataFrame:
    """Return each user's top-k unrated ``other_id`` items by similarity-weighted mean rating.

    Scores are ranked at six decimal places.
    """
    rated = rated.sort_values("user_id")
    top_counts = rated["top_count"].to_numpy()
    thresholds = _quantize_scores(
        np.broadcast_to(rated.get("to_beat", -np.inf), len(rated))
    )
    results = []
    for batch in _weighted_means(rated, edges):
        eligible = (batch[2] > above) & (
            _quantize_scores(batch[2]) >= thresholds[batch[0]]
        )
        rows, items, means = (values[eligible] for values in batch)
        quantized = _quantize_scores(means)
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        lengths = np.diff(starts, append=len(rows))
        exceeds_limit = lengths > top_counts[rows[starts]]
        keep_mask = np.repeat(~exceeds_limit, lengths)
        for start, length in zip(starts[exceeds_limit], lengths[exceeds_limit]):
            user_slice = slice(start, start + length)
            keep_mask[
                start
                + _top_k_indices(
                    quantized[user_slice], items[user_slice], top_counts[rows[start]]
                )
            ] = True
        results.append((rows[keep_mask], items[keep_mask], means[keep_mask]))
    return _to_scored_items_frame(rated[["user_id", "top_count"]], results)


def _norm_upper_bounds(vectors: np.ndarray) -> np.ndarray:
    """Return each row's L2 norm, padded so that floating-point error cannot hide a tie."""
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors) + 1e-300) * (1 + 1e-9)


def best_by_factors(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
    """Return each user's top-k items that score at least ``to_beat``, skipping ``excluded`` slots.

    ``slot`` values must be consecutive. Users whose norm-based upper bound on the score is below
    ``to_beat`` are pruned without being scored.
    """
    items = items.sort_values("slot")
    item_ids, biases, slots = (items[n].to_numpy() for n in ("item_id", "bias", "slot"))
    item_features = np.stack(items["features"])
    user_features = np.stack(users["features"])
    top_counts, thresholds, excluded = (
        users[n].to_numpy() for n in ("top_count", "to_beat", "excluded")
    )
    upper_bounds = (
        _norm_upper_bounds(user_features) * _norm_upper_bounds(item_features).max()
        + biases.max()
    )
    candidate_rows = np.flatnonzero(~(upper_bounds < thresholds))

    results = [(candidate_rows[:0], item_ids[:0], biases[:0])]
    for start in range(0, len(candidate_rows), _BATCH_USERS):
        rows = candidate_rows[start : start + _BATCH_USERS]
        batch_scores = user_features[rows] @ item_features.T
        batch_scores += biases
        for i in np.flatnonzero(~(batch_scores.max(axis=1) < thresholds[rows])):
            row, scores = rows[i], batch_scores[i]
            if (seen := excluded[row]) is not None:
                scores[seen[(seen >= slots[0]) & (seen <= slots[-1])] - slots[0]] = (
                    np.nan
                )
            eligible = np.flatnonzero(scores >= thresholds[row])
            top_k = eligible[
                _top_k_indices(scores[eligible], item_ids[eligible], top_counts[row])
            ]
            results.append((np.full(len(top_k), row), item_ids[top_k], scores[top_k]))
    return _to_scored_items_frame(users[["user_id", "bias", "top_count"]], results)


def _sliding_window_cosines(hosts: pa.ListArray, reach: int) -> np.ndarray:
    """Compute each host set's cosine similarity to the next ``reach`` rows; 0 past the last row."""
    sizes = hosts.value_lengths().to_numpy()
    values = hosts.flatten().to_numpy()
    order = values.argsort(kind="stable")
    values = values[order]
    rows = np.repeat(np.arange(len(hosts)), sizes)[order]
    overlap_counts = np.zeros((len(hosts), reach))
    for lag in range(1, reach + 1):
        gaps = rows[lag:] - rows[:-lag]
        is_match = (values[lag:] == values[:-lag]) & (gaps > 0) & (gaps <= reach)
        np.add.at(overlap_counts, (rows[:-lag][is_match], gaps[is_match] - 1), 1)
    next_rows = np.arange(len(hosts))[:, None] + np.arange(1, reach + 1)
    return overlap_counts / np.sqrt(
        sizes[:, None].astype(float) * sizes.take(next_rows, mode="clip")
    )


def nearby_visitors(
    batches: Iterator[pa.RecordBatch], reach: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Compare sorted visitors up to ``reach`` rows apart within the same batch and ordering.

    Adds ``before`` and ``after``, the number of preceding and following rows in the batch, and
    ``near``, the negated similarity and id of each neighbor whose similarity is above
    ``threshold`` and at least the row's ``to_beat``.
    """
    offsets = np.arange(1, reach + 1)
    for batch in batches:
        rows = np.arange(len(batch))
        orderings = batch["ordering"].to_numpy()
        window_rows = rows[:, None] + np.concatenate([offsets, -offsets])
        clipped_rows = window_rows.clip(0, len(batch) - 1)
        forward_cosines = _sliding_window_cosines(batch["hosts"], reach)
        cosines = np.hstack(
            [forward_cosines, forward_cosines[clipped_rows[:, reach:], offsets - 1]]
        )
        is_neighbor = (clipped_rows == window_rows) & (
            orderings[clipped_rows] == orderings[:, None]
        )
        is_neighbor &= (cosines > threshold) & (
            cosines >= batch["to_beat"].to_numpy()[:, None]
        )
        entries = pa.StructArray.from_arrays(
            [
                -cosines[is_neighbor],
                batch["visitor_id"].take(clipped_rows[is_neighbor]),
            ],
            ["negated", "neighbor_id"],
        )
        neighbors = pa.ListArray.from_arrays(
            np.append(0, is_neighbor.sum(axis=1).cumsum()), entries
        )
        names = [*batch.schema.names, "before", "after", "near"]
        yield pa.record_batch([*batch.columns, rows, rows[::-1], neighbors], names)


def outer_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the Gram matrix of each batch's ``features``, flattened into ``term, value`` rows."""
    for batch in batches:
        features = np.stack(batch["features"])
        values = (features.T @ features).ravel()
        yield pd.DataFrame({"term": np.arange(len(values)), "value": values})


class Ridge(NamedTuple):
    """Ridge regression ``(weight X^T X + fixed + n per_row) b = weight X^T y`` over n rows."""

    fixed: np.ndarray
    per_row: np.ndarray
    weight: float = 1.0

    def functions(self) -> tuple[Callable[[pd.Series], pd.Series], ...]:
        """Return the functions ``(fit, build_normal_equations, solve)``.

        ``fit`` computes b directly from flattened rows. ``build_normal_equations`` converts those
        rows to additive terms, and ``solve`` computes b from the summed terms.
        """
        n_features = len(self.fixed)

        def build_normal_equations(groups: pd.Series) -> pd.Series:
            matrices = (rows.reshape(-1, n_features + 1) for rows in groups)
            with np.errstate(over="ignore", invalid="ignore"):
                return pd.Series(
                    [np.append(xy[:, :n_features].T @ xy, len(xy)) for xy in matrices]
                )

        def solve(equations: pd.Series) -> pd.Series:
            terms = np.stack(equations)
            products = self.weight * terms[:, :-1].reshape(
                -1, n_features, n_features + 1
            )
            systems = (
                products[..., :n_features]
                + self.fixed
                + terms[:, -1, None, None] * self.per_row
            )
            return pd.Series(
                list(np.linalg.solve(systems, products[..., n_features:])[..., 0])
            )

        def fit(groups: pd.Series) -> pd.Series:
            return solve(build_normal_equations(groups))

        return fit, build_normal_equations, solve
