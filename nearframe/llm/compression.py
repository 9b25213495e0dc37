"""Compare how well two Zstandard dictionaries compress each window of a text.

On raw text, random matches of a few letters outweigh the one or two words that distinguish a
window. Each word is therefore encoded as two 8-byte *terms*, a hash of the word and a hash of its
stem, so that a dictionary only saves bytes on whole-term matches.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from nearframe.llm.words import Words, hash_strings, splitmix64

TERM_BYTES = 8
TERMS_PER_WINDOW = 32

_STEM_BYTES = 6
_PUNCTUATION_CHARS = (
    "".join(c for c in map(chr, range(33, 127)) if not c.isalnum()) + "«»„“”‘’¿¡…"
)
# Zstandard stores a block raw unless it shrinks enough, and does not search for matches in a
# block's last bytes. Padding a window with these runs makes every match affect the compressed size.
_LEAD, _TRAIL = b"\x01" * 32, b"\x02" * 16
_DICTIONARY_PADDING = bytes(16)


def extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all terms and the term count per text, ignoring case and surrounding punctuation."""
    words = Words.of(texts)
    normalized = pc.utf8_lower(pc.utf8_trim(words.vocabulary, _PUNCTUATION_CHARS)).cast(
        pa.large_binary()
    )
    stems = pc.binary_slice(normalized, 0, _STEM_BYTES)
    terms = np.column_stack([hash_strings(normalized), splitmix64(hash_strings(stems))])
    return terms[words.codes].ravel(), 2 * words.counts


def window_compression_gains(
    texts: pa.Array, first: bytes, second: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's text index and the bytes ``first`` saves relative to ``second``."""
    terms, counts = extract_terms(texts)
    window_counts = -(-counts // TERMS_PER_WINDOW)
    text_idx = np.repeat(np.arange(len(texts)), window_counts)
    window_idx = (
        np.arange(len(text_idx)) - (np.cumsum(window_counts) - window_counts)[text_idx]
    )
    starts = (
        (np.cumsum(counts) - counts)[text_idx] + window_idx * TERMS_PER_WINDOW
    ) * TERM_BYTES
    data = terms.tobytes()
    windows = [
        _LEAD + data[a:b] + _TRAIL for a, b in pairwise([*starts.tolist(), len(data)])
    ]
    return text_idx, _compressed_lengths(windows, second) - _compressed_lengths(
        windows, first
    )


def _compressed_lengths(windows: list[bytes], dict_content: bytes) -> np.ndarray:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        min_match=7,
        target_length=1,
        hash_log=18,
        window_log=18,
    )
    dictionary = zstandard.ZstdCompressionDict(
        _DICTIONARY_PADDING + dict_content + _DICTIONARY_PADDING,
        zstandard.DICT_TYPE_RAWCONTENT,
    )
    dictionary.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    )
    return np.fromiter(
        map(len, map(compressor.compress, windows)), np.int64, len(windows)
    )
