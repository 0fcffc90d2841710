"""Exact Hamming-distance search over 64-bit fingerprints using a pivot table.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower
bound on the distance between them. A candidate pair is pruned if the largest such difference exceeds
the threshold, and the exact Hamming distance is computed only for the remaining pairs.

The pivot table also provides the blocking keys. The first pivots form a path in which each flips two new
bits, so each *step* (the difference between consecutive pivot distances) depends only on those two bits.
If the path is split into segments, ``d`` differing bits affect at most ``d`` of them. A *cell* is a block of
fingerprints whose steps match on one combination of all but ``d`` segments, so every matching pair shares a cell.
"""

from collections.abc import Iterator
from itertools import combinations, count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil

from fluebook.llm.batches import map_batches
from fluebook.llm.words import splitmix64_mix, hash_tuples
from fluebook.operators.joins import lookup_join
from fluebook.operators.lineage import MaterializedTable

TILE_ROWS = 1024

_N_STEPS = 32
_PATH_PIVOTS = np.array(
    [(1 << 2 * step) - 1 for step in range(_N_STEPS + 1)], np.uint64
)
PIVOTS = np.concatenate(
    [_PATH_PIVOTS, splitmix64_mix(np.arange(1, 32, dtype=np.uint64))]
)

# Probability that two random fingerprints have the same value for a given step.
_SAME_STEP_PROBABILITY = 3 / 8
# Approximate cost of shuffling one row, measured in pairwise comparisons.
_ROW_COST = 60


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return the matrix of Hamming distances, with one row per fingerprint and one column per pivot."""
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ PIVOTS).view(
        np.int8
    )


def find_spanning_edges(
    distinct_fingerprints: MaterializedTable,
    max_distance: int,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``fingerprint`` edges ``(a, b)`` with the same connected components as all pairs within ``max_distance``.

    Each task emits fewer edges than it reads rows. To handle skew, a cell with more than ``tile_rows`` fingerprints
    is hashed into sub-buckets (lanes), and each pair of lanes forms its own tile, spreading the cell across tasks.
    """
    if not 0 <= max_distance <= _N_STEPS - 2:
        raise ValueError(f"The distance must be from 0 to {_N_STEPS - 2} bits.")
    blocking_steps = _choose_blocking_steps(distinct_fingerprints.n_rows, max_distance)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            steps = np.diff(
                compute_pivot_distances(batch[0].to_numpy())[:, : len(_PATH_PIVOTS)]
            ).T.copy()
            for i, step_indices in enumerate(blocking_steps):
                yield [
                    (hash_tuples(steps[step_indices]) + np.uint64(i)).view(np.int64),
                    batch[0],
                ]

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for tiles, fingerprints in _align_batches_to_tiles(batches):
            yield _build_spanning_forest(tiles, fingerprints, max_distance)

    cells = map_batches(
        distinct_fingerprints.frame.select("fingerprint"),
        assign_cells,
        "cell long, fingerprint long",
    )
    tiled_df = (
        _assign_tiles(cells, tile_rows).repartition("tile").sortWithinPartitions("tile")
    )
    return map_batches(tiled_df, build_edges, "a long, b long")


def _choose_blocking_steps(n_fingerprints: int, max_distance: int) -> list[np.ndarray]:
    """Return the step indices for each blocking key. More segments give more cells, each with fewer rows.

    Each key spans at least two segments, because a single segment has only a few hundred distinct values.
    """

    def estimate_cost(n_segments: int) -> float:
        expected_collisions = n_fingerprints * _SAME_STEP_PROBABILITY ** (
            _N_STEPS * (1 - max_distance / n_segments)
        )
        return comb(n_segments, max_distance) * (_ROW_COST + expected_collisions)

    segments = np.array_split(
        np.arange(_N_STEPS),
        min(range(max_distance + 2, _N_STEPS + 1), key=estimate_cost),
    )
    return [
        np.concatenate(subset)
        for subset in combinations(segments, len(segments) - max_distance)
    ]


def _assign_tiles(cells: DataFrame, tile_rows: int) -> DataFrame:
    skewed_cells = (
        cells.groupBy("cell")
        .agg(ceil(F.count("*") / tile_rows).alias("n_lanes"))
        .filter("n_lanes > 1")
    )
    salted_df = lookup_join(cells, skewed_cells, ["cell"], "left").selectExpr(
        "cell",
        "fingerprint",
        "pmod(xxhash64(fingerprint), nvl(n_lanes, 1)) AS lane",
        "explode(sequence(0L, nvl(n_lanes, 1) - 1)) AS other",
    )
    return salted_df.selectExpr(
        "xxhash64(cell, least(lane, other), greatest(lane, other)) AS tile",
        "fingerprint",
    )


def _align_batches_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by tile so that no tile spans two batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(rows, np.searchsorted(rows[0], rows[0, -1:]))
        yield complete
    yield pending


def _build_spanning_forest(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link each fingerprint to the smallest one in its connected component, using matching pairs within each tile."""
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    pivot_table = compute_pivot_distances(nodes)
    roots = np.arange(len(nodes))
    order = np.lexsort((pivot_table[node_ids, -1], tiles))
    tiles, node_ids = tiles[order], node_ids[order]
    sort_key = pivot_table[node_ids, -1]
    active = np.arange(len(node_ids))
    for offset in count(1):
        active = active[active + offset < len(node_ids)]
        active = active[
            (tiles[active + offset] == tiles[active])
            & (sort_key[active + offset] - sort_key[active] <= max_distance)
        ]
        if not len(active):
            break
        pairs = np.stack([node_ids[active], node_ids[active + offset]])
        pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
        pairs = pairs[
            :,
            np.abs(pivot_table[pairs[0]] - pivot_table[pairs[1]]).max(axis=1)
            <= max_distance,
        ]
        differing_bits = (nodes[pairs[0]] ^ nodes[pairs[1]]).view(np.uint64)
        _union_pairs(roots, pairs[:, np.bitwise_count(differing_bits) <= max_distance])
    has_parent = roots != np.arange(len(nodes))
    return nodes[roots[has_parent]], nodes[has_parent]


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so every node points to the smallest node in its set."""
    while pairs.size:
        pair_roots = roots[pairs]
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
        pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
