"""Streaming byte-level BPE encoder and decoder, implemented as constant-memory transducers.

Future input can change earlier tokens, but only through a chain of merges of increasing rank, and
therefore only within a distance determined by the merge list (Berglund and van der Merwe, 2023).
Tokens that end further back are final and can be emitted.
"""

import codecs
import re
from array import array
from collections.abc import Sequence
from itertools import pairwise, repeat

import numpy as np

_CACHED_PIECES = 1 << 19
_MAX_CACHED_PIECE_CHARS = 32
# The split pattern needs at most this many characters of lookahead to determine a piece.
_SPLIT_LOOKAHEAD = 2
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")


class Vocabulary:
    """A BPE vocabulary: token bytes, ranked merges as pairs of token IDs, and special tokens.

    ``full_split`` pre-tokenizes text into pieces. ``basic_split`` is a faster equivalent for text
    within the Basic Multilingual Plane (BMP).
    """

    def __init__(
        self,
        tokens: Sequence[bytes],
        merges: Sequence[tuple[int, int]],
        special_tokens: dict[str, int],
        basic_split: re.Pattern,
        full_split: re.Pattern,
    ):
        token_to_id = {
            token: id_
            for id_, token in enumerate(tokens)
            if id_ not in special_tokens.values()
        }
        self.tokens = list(tokens)
        self.special = special_tokens
        self.byte_ids = [token_to_id[bytes([byte])] for byte in range(256)]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.merged = [
            token_to_id[tokens[left] + tokens[right]] for left, right in merges
        ]
        self.lookahead = self._sufficient_lookahead(merges)
        self._window = 2 * max(self.lookahead, *map(len, tokens))
        self.basic_split = basic_split
        self.full_split = full_split

    def merge(self, data: bytes) -> list[int]:
        """Encode bytes as token IDs, merging the lowest-ranked pair first (leftmost on ties)."""
        get_rank = self.ranks.get
        no_merge_rank = len(self.merged)
        ids = list(map(self.byte_ids.__getitem__, data))
        ranks = list(map(get_rank, pairwise(ids), repeat(no_merge_rank)))
        while ranks and (rank := min(ranks)) < no_merge_rank:
            pos = ranks.index(rank)
            del ids[pos], ranks[pos]
            ids[pos] = token_id = self.merged[rank]
            if pos:
                ranks[pos - 1] = get_rank((ids[pos - 1], token_id), no_merge_rank)
            if pos < len(ranks):
                ranks[pos] = get_rank((token_id, ids[pos + 1]), no_merge_rank)
        return ids

    def merge_piece(self, data: bytes, is_complete: bool = True) -> tuple[array, bytes]:
        """Encode one piece with a sliding window. Return finalized IDs and the remaining bytes."""
        ids, consumed = array("i"), 0
        while len(data) - consumed >= self._window:
            safe_end = consumed + self._window - self.lookahead
            for token_id in self.merge(data[consumed : consumed + self._window]):
                if consumed + len(self.tokens[token_id]) > safe_end:
                    break
                ids.append(token_id)
                consumed += len(self.tokens[token_id])
        if not is_complete:
            return ids, data[consumed:]
        ids.extend(self.merge(data[consumed:]))
        return ids, b""

    def _sufficient_lookahead(self, merges: Sequence[tuple[int, int]]) -> int:
        """Return the number of lookahead bytes that guarantees a token is final.

        ``max_distance`` tracks how far from the end of the available input each token can start and
        still change. If the right token of a merge can change, so can its left token and its
        result, both of which start earlier.
        """
        max_distance = dict.fromkeys(self.byte_ids, 0)
        for (left, right), merged_id in zip(merges, self.merged):
            if (
                left not in max_distance
                or right not in max_distance
                or merged_id in max_distance
            ):
                raise ValueError(
                    "Every token must be made by one merge, before any that uses it."
                )
            max_distance[left] = max_distance[merged_id] = max(
                max_distance[left], max_distance[right] + len(self.tokens[left])
            )
        return max(max_distance.values())


class Encoder:
    """Incremental encoder that produces the same tokens regardless of how the text is chunked.

    Between chunks it buffers a possible special-token prefix, the last few characters, and fewer
    unmerged bytes than twice the lookahead. ``finish`` ends the current text and resets the encoder
    for the next. Encoders with the same vocabulary may share a ``piece_cache``.
    """

    def __init__(self, vocabulary: Vocabulary, piece_cache: "PieceCache | None" = None):
        self._vocabulary = vocabulary
        special_tokens = sorted(vocabulary.special, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._special_chars = max(map(len, special_tokens), default=1)
        self._pieces = PieceCache(vocabulary) if piece_cache is None else piece_cache
        self._unmatched = ""
        self._unsplit = ""
        self._unmerged = b""

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes not yet emitted as tokens."""
        return len(self._unmatched) + len(self._unsplit) + len(self._unmerged)

    def feed(self, chunk: str) -> array:
        """Consume a chunk and return the token IDs that it finalizes."""
        return self._advance(chunk, is_last=False)

    def finish(self, chunk: str = "") -> array:
        """Consume the last chunk of the text and flush all remaining token IDs."""
        return self._advance(chunk, is_last=True)

    def _advance(self, chunk: str, is_last: bool) -> array:
        text = self._unmatched + chunk
        ids = array("i")
        consumed = 0
        safe_end = len(text) if is_last else len(text) - self._special_chars + 1
        for match in self._special.finditer(text):
            if match.start() < safe_end:
                ids += self._ordinary(text[consumed : match.start()], is_last=True)
                ids.append(self._vocabulary.special[match[0]])
                consumed = match.end()
        safe_end = max(safe_end, consumed)
        self._unmatched = text[safe_end:]
        return ids + self._ordinary(text[consumed:safe_end], is_last)

    def _ordinary(self, chunk: str, is_last: bool) -> array:
        """Pre-tokenize text and encode the finalized pieces. Merges never span two pieces."""
        text = self._unsplit + chunk
        vocabulary = self._vocabulary
        is_bmp = text.isascii() or not _NON_BMP_PATTERN.search(text)
        pieces = (vocabulary.basic_split if is_bmp else vocabulary.full_split).findall(
            text
        )
        self._unsplit, piece_prefix = (
            ("", "") if is_last else _pop_pending_pieces(pieces)
        )
        ids = array("i")
        if pieces and self._unmerged:
            ids, self._unmerged = vocabulary.merge_piece(
                self._unmerged + pieces.pop(0).encode()
            )
        ids.frombytes(b"".join(map(self._pieces.__getitem__, pieces)))
        if piece_prefix:
            finalized_ids, self._unmerged = vocabulary.merge_piece(
                self._unmerged + piece_prefix.encode(), False
            )
            ids += finalized_ids
        return ids


class Decoder:
    """Incremental decoder that buffers at most three bytes of an incomplete UTF-8 character.

    Invalid byte sequences decode to U+FFFD. ``finish`` resets the decoder for the next text.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Pad both ends so that out-of-range IDs are clipped to an empty entry.
        self._bytes_of = np.array([b"", *vocabulary.tokens, b""], dtype=object)
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Sequence[int] | np.ndarray) -> str:
        """Decode token IDs and return the completed characters. Unknown IDs are skipped."""
        tokens = self._bytes_of.take(np.asarray(ids, np.int64) + 1, mode="clip")
        return self._characters.decode(b"".join(tokens.tolist()))

    def finish(self) -> str:
        """Flush the decoder: return U+FFFD if input ended mid-character, else an empty string."""
        return self._characters.decode(b"", final=True)


class PieceCache(dict):
    """Bounded cache from complete pieces to their packed token IDs. Only short pieces are stored.

    Frequent pieces tend to appear early, so a full cache evicts the newest half of its entries.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        packed_ids = self._vocabulary.merge_piece(piece.encode())[0].tobytes()
        if len(piece) <= _MAX_CACHED_PIECE_CHARS:
            if len(self) >= _CACHED_PIECES:
                for _ in range(len(self) // 2):
                    self.popitem()
            self[piece] = packed_ids
        return packed_ids


def _pop_pending_pieces(pieces: list[str]) -> tuple[str, str]:
    """Pop the trailing pieces that further input could change.

    Returns the text to buffer and, if a long piece was popped, the prefix split off from it. That
    prefix is guaranteed to belong to the same piece as the start of the buffered text.
    """
    pending = ""
    while pieces and len(pending) < _SPLIT_LOOKAHEAD:
        piece = pieces.pop()
        if len(piece) > 2 * _SPLIT_LOOKAHEAD:
            return piece[-_SPLIT_LOOKAHEAD:] + pending, piece[:-_SPLIT_LOOKAHEAD]
        pending = piece + pending
    return pending, ""
