"""Shingling, tensored MinHash sketches, and exact verification of candidate pairs.

Standard LSH banding needs independent minhashes for every hash table. Tensoring (Andoni and Indyk,
2006) computes m small collections of minhashes and uses each pair of collections as a table, giving
m(m - 1)/2 tables for the cost of m collections. Two documents are a candidate pair if they match on
at least two collections.
"""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearframe.functions.arrays import to_list_array
from nearframe.llm.words import Words, hash_strings, splitmix64, factorize_windows

SKETCH_SCHEMA = "n_shingles long, set_high long, set_low long, halves array<long>"
EDGE_SCHEMA = "doc_id long, linked_id long"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SMALL_CANDIDATE_COUNT = 256
_PARITY_BITS = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two texts are near duplicates if their sets of ``width``-word shingles have a Jaccard similarity
    of at least ``percent``. The false negative rate is at most ``max_miss`` for pairs exactly at
    the threshold, and much lower for more similar pairs.
    """

    percent: int = 80
    width: int = 5
    max_miss: float = 1e-5
    hashes_per_collection: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and self.width > 0 and 0 < self.max_miss < 1):
            raise ValueError("Need 0 < percent <= 100, width > 0 and 0 < max_miss < 1.")

    @property
    def collections(self) -> int:
        """The fewest collections that keep the false negative rate within ``max_miss``."""
        match_prob = (self.percent / 100) ** self.hashes_per_collection
        miss_probs = (
            (m, (1 - match_prob) ** (m - 1) * (1 + (m - 1) * match_prob))
            for m in count(2)
        )
        return next(m for m, miss_prob in miss_probs if miss_prob <= self.max_miss)

    def sketch(self, texts: pa.Array) -> dict:
        """Compute each text's shingle count, 128-bit set digest and half keys (``SKETCH_SCHEMA``).

        A half key is a hash of one collection's minhashes and that collection's index.
        """
        hashes, sizes = self._hashed_sets(texts)
        non_empty = sizes > 0
        starts = (np.cumsum(sizes) - sizes)[non_empty]
        digests = np.zeros((2, len(texts)), dtype=np.uint64)
        digests[:, non_empty] = np.add.reduceat(
            [hashes, splitmix64(hashes)], starts, axis=1
        )

        shape = self.collections, self.hashes_per_collection
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=shape, dtype=np.uint32
        )
        hashes32 = hashes.astype(np.uint32)
        half_keys = np.tile(
            splitmix64(np.arange(1, shape[0] + 1, dtype=np.uint64)), (len(starts), 1)
        )
        for (collection, _), multiplier in np.ndenumerate(multipliers | 1):
            minhashes = np.minimum.reduceat(hashes32 * multiplier, starts)
            half_keys[:, collection] = splitmix64(half_keys[:, collection] + minhashes)
        return {
            "n_shingles": sizes,
            "set_high": digests[0].view(np.int64),
            "set_low": digests[1].view(np.int64),
            "halves": to_list_array(
                half_keys.view(np.int64).ravel(), non_empty * shape[0]
            ),
        }

    def shingle_hashes(self, texts: pa.Array) -> dict:
        """Return a ``shingles`` column with each text's shingle set as a list of 64-bit hashes."""
        hashes, sizes = self._hashed_sets(texts)
        return {"shingles": to_list_array(hashes.view(np.int64), sizes)}

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Return ``EDGE_SCHEMA`` edges that span the near duplicates in a bounded document group.

        Candidates are verified on their full shingle sets, using exact IDs rather than hashes.
        Pairs already connected, within this tile or through ``component_id``, are skipped.
        """
        codes, _, starts, sizes = self._windows(tile["text"].combine_chunks())
        shingles, sizes = _deduplicate_per_text(
            factorize_windows(codes, self.width)[starts], sizes
        )
        shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
        initial_labels = tile["component_id"].to_numpy()
        labels = initial_labels.copy()
        is_candidate = np.triu(
            _count_shared_half_keys(tile["halves"].combine_chunks()) >= 2, 1
        )
        if np.count_nonzero(is_candidate) > _SMALL_CANDIDATE_COUNT:
            diff_limit = (100 - self.percent) * np.add.outer(sizes, sizes)
            is_candidate &= (100 + self.percent) * _symmetric_difference_bounds(
                shingles, sizes
            ) <= diff_limit
        last_seen_row = np.full(len(codes), -1, dtype=np.int32)
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            last_seen_row[shingle_sets[row]] = row
            for other in np.flatnonzero(is_candidate[row] & (labels != labels[row])):
                overlap = np.count_nonzero(last_seen_row[shingle_sets[other]] == row)
                if 100 * overlap >= self.percent * (
                    sizes[row] + sizes[other] - overlap
                ):
                    min_label, max_label = sorted((labels[row], labels[other]))
                    labels[labels == max_label] = min_label
        changed = labels != initial_labels
        return pa.table(
            {"doc_id": initial_labels[changed], "linked_id": labels[changed]}
        )

    def _hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        codes, vocabulary, starts, sizes = self._windows(texts)
        word_hashes = np.append(hash_strings(vocabulary), _ODD_MULTIPLIER)[codes]
        hashes = np.zeros(max(len(codes) - self.width + 1, 0), dtype=np.uint64)
        for offset in range(self.width):
            hashes = (
                hashes * _ODD_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
            )
        return _deduplicate_per_text(splitmix64(hashes[starts]), sizes)

    def _windows(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        """Return the word codes, vocabulary, shingle start offsets and shingle count per text.

        Non-empty texts shorter than one shingle are padded with an out-of-vocabulary code.
        """
        words = Words.of(pc.ascii_lower(texts))
        padding = np.where(
            words.counts > 0, np.maximum(self.width - words.counts, 0), 0
        )
        pad_positions = np.repeat(np.cumsum(words.counts), padding)
        codes = np.insert(words.codes, pad_positions, len(words.vocabulary))
        sizes = np.maximum(words.counts + padding - self.width + 1, 0)
        skipped = (np.cumsum(sizes > 0) - 1) * (self.width - 1)
        return (
            codes,
            words.vocabulary,
            np.arange(sizes.sum()) + np.repeat(skipped, sizes),
            sizes,
        )


def _deduplicate_per_text(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's slice of ``values`` in place; return its distinct values and their count."""
    for start, end in pairwise([0, *np.cumsum(sizes).tolist()]):
        values[start:end].sort()
    text_indices = np.repeat(np.arange(len(sizes)), sizes)
    is_first = np.ones(len(values), dtype=bool)
    is_first[1:] = (values[1:] != values[:-1]) | (text_indices[1:] != text_indices[:-1])
    return values[is_first], np.bincount(text_indices[is_first], minlength=len(sizes))


def _symmetric_difference_bounds(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a lower bound on the symmetric difference size for each pair of shingle sets.

    Each shingle flips one bit in its set's parity bitmap, so every bit that differs between two
    bitmaps implies at least one shingle that is in only one of the sets.
    """
    bit_indices = (
        np.repeat(np.arange(len(sizes)), sizes) * _PARITY_BITS + shingles % _PARITY_BITS
    )
    flips = np.bincount(bit_indices, minlength=len(sizes) * _PARITY_BITS).reshape(
        len(sizes), -1
    )
    signs = (1 - 2 * (flips & 1)).astype(np.float32)
    return (_PARITY_BITS - (signs @ signs.T).astype(np.int64)) // 2


def _count_shared_half_keys(half_keys: pa.ListArray) -> np.ndarray:
    """Return the number of half keys shared by each pair of rows."""
    keys, key_indices = np.unique(half_keys.flatten().to_numpy(), return_inverse=True)
    has_key = np.zeros((len(half_keys), len(keys)), dtype=np.float32)
    has_key[half_keys.value_parent_indices().to_numpy(), key_indices] = 1
    return has_key @ has_key.T
