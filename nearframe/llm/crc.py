"""Vectorized CRC-32 over many spans of one buffer, using a positional lookup table.

A CRC is linear: a byte's contribution depends only on its value and its distance from the end.
The checksum of a span is therefore the XOR of one table entry per byte and a constant for its
length. Spans longer than the table are split into blocks, which are combined by shifting each
block's partial checksum past the blocks that follow it, in power-of-two strides.
"""

import numpy as np

from nearframe.functions.arrays import batch_by_cost, positions_within_runs

BLOCK_BYTES = 128

# The CRC-32 generator polynomial (ISO 3309), in reflected bit order.
_POLYNOMIAL = np.uint32(0xEDB88320)
_ALL_BITS = np.uint32(0xFFFFFFFF)
# Small enough for the intermediate arrays to stay in the CPU cache.
_BATCH_BYTES = 1 << 16


def _build_zero_shift_table(registers: np.ndarray) -> np.ndarray:
    """Build a table whose row ``n`` holds the register values after ``n`` zero bytes."""
    rows = [registers]
    for _ in range(BLOCK_BYTES):
        for _ in range(8):
            registers = (registers >> 1) ^ ((registers & 1) * _POLYNOMIAL)
        rows.append(registers)
    return np.array(rows)


# Contribution of a byte by (distance from the end, value), and of the initial value by span length.
_POSITION_TABLE = _build_zero_shift_table(np.arange(256, dtype=np.uint32))[1:]
_LENGTH_TABLE = _build_zero_shift_table(np.array([_ALL_BITS]))[:, 0]


def crc32_of_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the unsigned CRC-32 of each span of ``data``. Spans may overlap but not be empty."""
    extra_blocks, head_lengths = np.divmod(lengths - 1, BLOCK_BYTES)
    head_lengths += 1
    registers = (
        _xor_table_entries(data, starts, head_lengths) ^ _LENGTH_TABLE[head_lengths]
    )

    long_spans = np.flatnonzero(extra_blocks)
    span_idx = np.repeat(long_spans, extra_blocks[long_spans])
    block_idx = positions_within_runs(span_idx)
    block_starts = starts[span_idx] + head_lengths[span_idx] + BLOCK_BYTES * block_idx
    block_crcs = _xor_table_entries(
        data, block_starts, np.full(len(span_idx), BLOCK_BYTES)
    )
    block_crcs = _shift_by_zero_blocks(
        block_crcs, extra_blocks[span_idx] - 1 - block_idx
    )
    registers[long_spans] = _shift_by_zero_blocks(
        registers[long_spans], extra_blocks[long_spans]
    )
    registers[long_spans] ^= np.bitwise_xor.reduceat(
        block_crcs, np.flatnonzero(block_idx == 0)
    )
    return registers ^ _ALL_BITS


def _xor_table_entries(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """XOR the table entries of each span's bytes. Spans must be at most one block long."""
    partial_crcs = np.empty(len(starts), np.uint32)
    for span_idx in batch_by_cost(lengths, _BATCH_BYTES):
        sizes = lengths[span_idx]
        ends = np.cumsum(sizes)
        distances = np.repeat(ends - 1, sizes) - np.arange(ends[-1])
        values = data.take(np.repeat(starts[span_idx] + sizes - 1, sizes) - distances)
        entries = _POSITION_TABLE.take(distances << 8 | values)
        partial_crcs[span_idx] = np.bitwise_xor.reduceat(entries, ends - sizes)
    return partial_crcs


def _shift_by_zero_blocks(
    registers: np.ndarray, block_counts: np.ndarray
) -> np.ndarray:
    """Advance each register past its corresponding number of all-zero blocks.

    A register affects the next block as if it were that block's first four bytes. Applying a
    shift table to itself gives the table for twice the stride.
    """
    shift_table = _POSITION_TABLE[:-5:-1]
    for bit in range(int(block_counts.max(initial=0)).bit_length()):
        registers = np.where(
            block_counts >> bit & 1,
            _apply_shift_table(registers, shift_table),
            registers,
        )
        shift_table = _apply_shift_table(shift_table, shift_table)
    return registers


def _apply_shift_table(registers: np.ndarray, shift_table: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce(
        [shift_table[n, (registers >> 8 * n) & 0xFF] for n in range(4)]
    )
