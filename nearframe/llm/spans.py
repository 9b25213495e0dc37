"""Store the words of many texts in one buffer, so that every n-gram is a contiguous byte span."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearframe.functions.arrays import batch_by_cost

_WORD, _BLANK, _BREAK = range(3)
# A gather needs 24 bytes of indices per output byte; this batch size keeps them in the CPU cache.
_BATCH_BYTES = 1 << 15


@dataclass(frozen=True)
class WordSpans:
    """A buffer of ASCII-lowercased words, each followed by a single space.

    Attributes:
        data: The UTF-8 bytes of the words.
        offsets: The start offset of each word, followed by the end offset of the buffer.
        room: For each word, the number of words left in its segment, including itself.
        counts: The word count of each text.
    """

    data: np.ndarray
    offsets: np.ndarray
    room: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(
        texts: pa.Array, word_delimiters: bytes, segment_delimiters: bytes = b""
    ) -> "WordSpans":
        """Split non-null texts into words on spaces and the given ASCII delimiters.

        A segment ends at any of the ``segment_delimiters`` or at the end of a text.
        """
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(texts).cast(pa.string()), "", " "
        )
        text_offsets = np.frombuffer(terminated.buffers()[1], np.int32, len(texts) + 1)
        raw_bytes = np.frombuffer(terminated.buffers()[2], np.uint8, text_offsets[-1])
        class_lookup = np.full(256, _WORD, np.uint8)
        (
            class_lookup[list(b" " + word_delimiters)],
            class_lookup[list(segment_delimiters)],
        ) = (_BLANK, _BREAK)
        byte_classes = class_lookup.take(raw_bytes)

        in_word = byte_classes == _WORD
        after_word = np.append(False, in_word[:-1])
        starts, ends = np.flatnonzero(in_word != after_word).reshape(-1, 2).T.copy()
        offsets = np.append(0, np.cumsum(ends - starts + 1))
        data = raw_bytes[in_word | after_word]
        data[offsets[1:] - 1] = ord(" ")

        text_ends = np.searchsorted(starts, text_offsets)
        segment_ends = np.union1d(
            text_ends, np.searchsorted(starts, np.flatnonzero(byte_classes == _BREAK))
        )
        remaining_words = np.repeat(
            segment_ends[1:], np.diff(segment_ends)
        ) - np.arange(len(starts))
        return WordSpans(data, offsets, remaining_words, np.diff(text_ends))

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def runs(
        self, start_indices: np.ndarray, words: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return byte offsets and lengths of the n-grams of size ``words`` at ``start_indices``."""
        starts = self.offsets[start_indices]
        return starts, np.maximum(self.offsets[start_indices + words] - starts - 1, 0)

    def phrases(self, start_indices: np.ndarray, words: np.ndarray | int) -> pa.Array:
        """Return the n-grams located by ``runs`` as a string array."""
        starts, lengths = self.runs(start_indices, words)
        output_offsets = np.append(0, np.cumsum(lengths))
        shifts = starts - output_offsets[:-1]
        output_bytes = np.empty(output_offsets[-1], np.uint8)
        for batch in batch_by_cost(lengths, _BATCH_BYTES):
            start = output_offsets[batch[0]]
            end = output_offsets[batch[-1] + 1]
            source_indices = np.arange(start, end) + np.repeat(
                shifts[batch], lengths[batch]
            )
            output_bytes[start:end] = self.data.take(source_indices)
        buffers = map(pa.py_buffer, (output_offsets, output_bytes))
        return pa.LargeStringArray.from_buffers(len(starts), *buffers).cast(pa.string())
