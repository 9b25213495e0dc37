"""Split a tile's query-record pairs into blocks, and group the blocks into batches.

A *batch* holds all the blocks for a subset of the queries, so their hits are final once it has been
processed. Blocks are generated lazily as the comparison consumes them.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearframe.functions.arrays import batch_by_cost, positions_within_runs, runs
from nearframe.functions.distances import Block, Mask

# A batch of blocks, with an optional mask of the pairs to exclude.
BlockBatch = tuple[Iterable[Block], Mask | None]

_PAIR_BATCH_SIZE = 1 << 21
_RECORD_BATCH_SIZE = 8192
# A compared pair takes 4 bytes, but a candidate pair takes about 100 bytes until it is ranked.
_CANDIDATE_BATCH_SIZE = 1 << 18
# The setup overhead of a block is roughly the cost of comparing this many pairs.
_MIN_PAIRS_PER_BLOCK = 1 << 14
# Maximum ratio of computed pairs to required pairs in a block that spans several cells.
_MAX_PADDING = 8


def iter_all_pair_batches(
    k: np.ndarray,
    num_records: int,
    rows: np.ndarray | None = None,
    at_once: int = _PAIR_BATCH_SIZE,
) -> Iterator[BlockBatch]:
    """Yield size-bounded batches that pair each query with every record.

    Queries with similar ``k`` are batched together. If given, ``rows`` selects a subset of queries.
    """
    record_chunks = np.array_split(
        np.arange(num_records), math.ceil(num_records / _RECORD_BATCH_SIZE)
    )
    rows = np.arange(len(k)) if rows is None else rows
    rows_by_k = rows[np.argsort(k[rows], kind="stable")]
    for batch in batch_by_cost(
        np.maximum(k[rows_by_k], len(record_chunks[0])), at_once
    ):
        yield [(rows_by_k[batch], columns) for columns in record_chunks], None


class RecordSets:
    """An inverted index from record sets to the records of a tile.

    A set is a filter, a cell, or a (filter, cell) pair, packed into a single integer key.

    Args:
        filters: The ids of the filters that each record matches, if the queries have filters.
        cells: The cell of each record, if the queries probe cells.
    """

    def __init__(self, filters: pa.ListArray | None, cells: np.ndarray | None):
        if filters is None:
            record_indices = np.arange(len(cells))
            set_keys = np.zeros(len(cells), np.int64)
        else:
            record_indices = np.asarray(pc.list_parent_indices(filters), np.int32)
            set_keys = np.asarray(pc.list_flatten(filters), np.int64) << 32
        if cells is not None:
            set_keys |= cells[record_indices]
        self._cells = cells
        self._members = record_indices[np.argsort(set_keys, kind="stable")]
        set_keys.sort()
        self._starts, self._sizes = runs(set_keys)
        self._sets = set_keys[self._starts]

    def portions(
        self,
        filters: np.ndarray,
        cells: pa.ListArray | None,
        k: np.ndarray,
        at_once: int = _CANDIDATE_BATCH_SIZE,
    ) -> Iterator[BlockBatch]:
        """Yield size-bounded batches that restrict each query to its filter and its ``cells``."""
        if not len(self._sets):
            return
        query_indices, set_indices = self._visits(filters, cells)
        is_pooled = self._is_pooled(filters, set_indices)
        # A batch holds the candidates of all its probes in memory, plus one block of pairs at a time.
        costs = np.bincount(
            query_indices,
            np.minimum(self._sizes[set_indices], k[query_indices]),
            len(k),
        )
        for rows in batch_by_cost(costs.astype(np.int64), at_once):
            probes = np.arange(*np.searchsorted(query_indices, [rows[0], rows[-1] + 1]))
            unpooled = probes[~is_pooled[probes]]
            pooled = probes[is_pooled[probes]]
            if len(unpooled):
                yield self._by_set(query_indices[unpooled], set_indices[unpooled]), None
            if len(pooled):
                blocks = self._by_filter(query_indices[pooled], set_indices[pooled])
                yield blocks, partial(self._unvisited, cells)

    def _visits(
        self, filters: np.ndarray, cells: pa.ListArray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and set indices of each probe that matches records, ordered by query."""
        query_indices = np.arange(len(filters))
        probe_keys = filters.astype(np.int64) << 32
        if cells is not None:
            query_indices = np.asarray(pc.list_parent_indices(cells))
            probe_keys = probe_keys[query_indices] | np.asarray(pc.list_flatten(cells))
        set_indices = np.minimum(
            np.searchsorted(self._sets, probe_keys), len(self._sets) - 1
        )
        is_match = self._sets[set_indices] == probe_keys
        return query_indices[is_match], set_indices[is_match]

    def _is_pooled(self, filters: np.ndarray, set_indices: np.ndarray) -> np.ndarray:
        """Flag the probes whose filter has too few pairs per cell to justify one block per cell."""
        query_counts = np.bincount(filters)
        probed_sets, probe_counts = np.unique(set_indices, return_counts=True)
        block_counts, record_counts, pair_counts = (
            np.bincount(self._sets[probed_sets] >> 32, weights, len(query_counts))
            for weights in (
                None,
                self._sizes[probed_sets],
                self._sizes[probed_sets] * probe_counts,
            )
        )
        pair_budget = np.minimum(
            (block_counts - 1) * _MIN_PAIRS_PER_BLOCK, _MAX_PADDING * pair_counts
        )
        return (query_counts * record_counts <= pair_budget)[
            self._sets[set_indices] >> 32
        ]

    def _by_set(
        self, query_indices: np.ndarray, set_indices: np.ndarray
    ) -> Iterator[Block]:
        for group in groups(set_indices):
            start = self._starts[set_indices[group[0]]]
            size = self._sizes[set_indices[group[0]]]
            yield from iter_pair_blocks(
                query_indices[group], self._members[start : start + size]
            )

    def _by_filter(
        self, query_indices: np.ndarray, set_indices: np.ndarray
    ) -> Iterator[Block]:
        for group in groups(self._sets[set_indices] >> 32):
            probed_sets = np.unique(set_indices[group])
            starts = np.repeat(self._starts[probed_sets], self._sizes[probed_sets])
            record_indices = self._members[starts + positions_within_runs(starts)]
            yield from iter_pair_blocks(
                np.unique(query_indices[group]), np.sort(record_indices)
            )

    def _unvisited(
        self, cells: pa.ListArray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        query_cells = cells.take(rows)
        record_cells = self._cells[columns]
        probed_cells = np.asarray(pc.list_flatten(query_cells))
        is_unprobed = np.ones(
            (len(rows), max(probed_cells.max(), record_cells.max()) + 1), dtype=bool
        )
        is_unprobed[np.asarray(pc.list_parent_indices(query_cells)), probed_cells] = (
            False
        )
        return is_unprobed.take(record_cells, axis=1)


def groups(labels: np.ndarray) -> Iterator[np.ndarray]:
    """Group by label and yield the indices of each group in ascending order."""
    order = np.argsort(labels, kind="stable")
    for start, length in zip(*runs(labels[order])):
        yield order[start : start + length]


def iter_pair_blocks(
    rows: np.ndarray, columns: np.ndarray, at_once: int = _PAIR_BATCH_SIZE
) -> Iterator[Block]:
    """Yield the Cartesian product of ``rows`` and ``columns`` in size-bounded blocks."""
    rows_per_block = at_once // min(len(columns), _RECORD_BATCH_SIZE)
    for row_start in range(0, len(rows), rows_per_block):
        for col_start in range(0, len(columns), _RECORD_BATCH_SIZE):
            yield rows[row_start : row_start + rows_per_block], columns[
                col_start : col_start + _RECORD_BATCH_SIZE
            ]
