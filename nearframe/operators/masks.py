"""Exclude large sets of rows from Parquet scans without shuffling the remaining rows.

An anti join against too many ids to broadcast would shuffle every text and vector. Instead, only
the ids are joined, which yields the file positions of the excluded rows. These are encoded as a
bitmask, like a deletion vector, that takes one bit per file row regardless of how many rows are
excluded. The mask is broadcast and applied during the scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearframe.operators.sizing import fits_broadcast

ROW_POSITION_COLUMNS = ("_file", "_row")

# Each mask row covers this many rows of one file, stored as 64-bit words.
_CHUNK_ROWS = 1 << 14
_CHUNK_OVERHEAD_BYTES = 128


def with_places(scan: DataFrame) -> DataFrame:
    """Add ``ROW_POSITION_COLUMNS`` to a single Parquet scan, which may be filtered or projected."""
    return scan.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )


def can_broadcast_mask(df: DataFrame, num_rows: int) -> bool:
    """Return whether a worst-case mask over the ``num_rows`` rows in ``df``'s files is broadcastable."""
    if not fits_broadcast(df.sparkSession, num_rows / 8):
        return False
    path_lengths = [len(path.encode()) for path in df.inputFiles()]
    chunk_bytes = (
        _CHUNK_ROWS // 8 + _CHUNK_OVERHEAD_BYTES + max(path_lengths, default=0)
    )
    return fits_broadcast(
        df.sparkSession, (num_rows // _CHUNK_ROWS + len(path_lengths)) * chunk_bytes
    )


def anti_join_with_mask(
    df: DataFrame, excluded_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``keys`` are not in ``excluded_keys``.

    ``df`` must have the ``ROW_POSITION_COLUMNS`` and satisfy ``can_broadcast_mask``.
    """
    chunk_expr = f"_row DIV {_CHUNK_ROWS}"
    word_expr = f"int(_row % {_CHUNK_ROWS} DIV 64)"
    bit_expr = "shiftleft(1L, int(_row % 64))"
    dense_words_expr = f"transform(sequence(0, {_CHUNK_ROWS // 64 - 1}), word -> zeroifnull(words[word]))"
    mask = (
        df.select(*keys, *ROW_POSITION_COLUMNS)
        .join(excluded_keys, list(keys), "left_semi")
        .selectExpr(
            "_file AS _masked",
            f"{chunk_expr} AS _chunk",
            f"{word_expr} AS word",
            f"{bit_expr} AS bit",
        )
        .groupBy("_masked", "_chunk", "word")
        .agg(F.expr("bit_or(bit) AS bits"))
        .groupBy("_masked", "_chunk")
        .agg(F.expr("map_from_entries(collect_list(struct(word, bits))) AS words"))
        .selectExpr("_masked", "_chunk", f"{dense_words_expr} AS _words")
    )
    is_masked = F.expr(
        f"_file = _masked AND {chunk_expr} = _chunk AND _words[{word_expr}] & {bit_expr} != 0"
    )
    return df.join(F.broadcast(mask), is_masked, "left_anti").drop(
        *ROW_POSITION_COLUMNS
    )
