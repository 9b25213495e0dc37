"""Approximate prefilter that rules out most infrequent items without counting them exactly.

Items are hashed into a distributed table of counter cells that scales with the input. A cell's
count is an upper bound for each of its items, so there are no false negatives. Cells that reach
the threshold are folded into a bitmap small enough to broadcast. As the bitmap saturates, more
rare items pass, which slows downstream steps but does not change their results.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearframe.functions.arrays import runs
from nearframe.session import get_size_setting

PARTIAL_COUNTS_SCHEMA = "block long, places binary, counts binary"

# A cell's offset within its block fits in two bytes.
_CELLS_PER_BLOCK = 1 << 16
_HASH_BATCH_SIZE = 1 << 21
# The average cell count stays below the threshold by this factor.
_HEADROOM = 8
_BYTES_PER_COLLECTED_WORD = 16


@dataclass(frozen=True)
class CountTable:
    """Counter table layout, sized for about ``items`` hashes and a count threshold of ``least``."""

    items: int
    least: int

    @property
    def cells(self) -> int:
        """The number of cells, rounded up to whole blocks."""
        return (
            _HEADROOM * self.items // (self.least * _CELLS_PER_BLOCK) + 1
        ) * _CELLS_PER_BLOCK

    def partial_counts(self, hashes: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate a task's hashes as ``PARTIAL_COUNTS_SCHEMA``, collapsing hot keys."""
        pending: list[np.ndarray] = []
        for chunk in filter(len, hashes):
            pending.append(chunk % np.uint64(self.cells))
            if sum(map(len, pending)) >= _HASH_BATCH_SIZE:
                yield self._packed(pending)
                pending = []
        if pending:
            yield self._packed(pending)

    def screen(self, partial_counts: DataFrame) -> "Screen":
        """Sum the partial counts by block and collect a bitmap of cells reaching the threshold."""
        broadcast_bytes = get_size_setting(
            partial_counts.sparkSession, "broadcastBytes"
        )
        num_words = min(
            self.cells // 64, max(broadcast_bytes // _BYTES_PER_COLLECTED_WORD, 1)
        )
        bitmap_words = (
            partial_counts.groupBy("block")
            .applyInArrow(lambda block: self._full_cells(block), "word long, bits long")
            .groupBy((F.col("word") % num_words).alias("word"))
            .agg(F.bit_or("bits").alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros(num_words, np.int64)
        bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
        return Screen(self.cells, bitmap.view(np.uint64))

    def _packed(self, pending: list[np.ndarray]) -> pa.RecordBatch:
        cells = np.concatenate(pending)
        cells.sort()
        run_starts, counts = runs(cells)
        cells = cells[run_starts].view(np.int64)
        block_starts, _ = runs(cells // _CELLS_PER_BLOCK)

        def pack_by_block(values: np.ndarray) -> pa.Array:
            byte_offsets = (
                np.append(block_starts, len(values)) * values.itemsize
            ).astype(np.int32)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
            return pa.Array.from_buffers(pa.binary(), len(block_starts), buffers)

        counts = np.minimum(counts, self.least).astype(np.min_scalar_type(self.least))
        packed = {
            "places": pack_by_block(cells.astype(np.uint16)),
            "counts": pack_by_block(counts),
        }
        return pa.record_batch(
            {"block": cells[block_starts] // _CELLS_PER_BLOCK, **packed}
        )

    def _full_cells(self, block: pa.Table) -> pa.Table:
        offsets, counts = (
            b"".join(block[name].to_pylist()) for name in ("places", "counts")
        )
        counts = np.frombuffer(counts, np.min_scalar_type(self.least))
        totals = np.bincount(
            np.frombuffer(offsets, np.uint16), counts, _CELLS_PER_BLOCK
        )
        bits = np.packbits(totals >= self.least, bitorder="little").view(np.int64)
        nonzero = np.flatnonzero(bits)
        return pa.table(
            {
                "word": block["block"][0].as_py() * len(bits) + nonzero,
                "bits": bits[nonzero],
            }
        )


@dataclass(frozen=True)
class Screen:
    """Bitmap of the ``CountTable`` cells that reached the count threshold."""

    cells: int
    bitmap: np.ndarray

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may belong to a frequent item."""
        cells = hashes % np.uint64(self.cells)
        words = self.bitmap[(cells >> 6) % np.uint64(len(self.bitmap))]
        return ((words >> (cells & 63)) & 1).astype(bool)
