"""Split batches of text on ASCII whitespace and store the words as flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, each with its ``vocabulary`` index and source text index."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "Words":
        """Split non-null texts into words."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).dictionary_encode()
        text_indices = token_lists.value_parent_indices().filter(is_word).to_numpy()
        counts = np.bincount(text_indices, minlength=len(texts))
        return Words(
            encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts
        )

    def total(self, vocabulary_values: pa.Array) -> np.ndarray:
        """Sum ``vocabulary_values`` (one per vocabulary entry) over the words of each text."""
        weights = vocabulary_values.to_numpy(zero_copy_only=False)[self.codes]
        return np.bincount(self.owners, weights, len(self.counts)).astype(np.int64)

    def count(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text."""
        return np.bincount(self.owners[selection], minlength=len(self.counts))


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode ``(left, right)`` pairs as zero-based integer codes, one per distinct pair."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def factorize_windows(codes: np.ndarray, width: int) -> np.ndarray:
    """Encode sliding windows of ``width`` codes as integer codes, one per distinct window.

    Two overlapping windows determine the window that spans both, so each step doubles the width.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        codes = factorize_pairs(codes[:-step], codes[step:])
        current_width += step
    return codes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across tasks."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
