"""Phrase counting with one weighted de Bruijn graph per language of a corpus.

An *edge* is an n-gram of ``longest`` words, weighted by its occurrence count. It connects its
prefix node to its overlapping suffix node. Each occurrence of a node either continues along an
outgoing edge or ends its text segment, so::

    count(node) = weight of its outgoing edges + segments that end in it

The nodes are in turn the edges of the graph one order lower. The same rule therefore yields all
shorter counts, down to the empty phrase, whose count is the total number of words. Each word in
the corpus is emitted once, as an edge or a segment end, rather than once per n-gram length.

Most long n-grams occur only once, so a first pass builds a prefilter over n-grams of up to three
words. A segment is treated as ending wherever it would continue with an n-gram that cannot be
frequent. Counts of frequent phrases remain exact. More n-grams pass the prefilter as the corpus
grows, but a task never emits more partial counts than it has words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearframe.functions.arrays import runs as equal_stretches
from nearframe.llm.count_screen import PARTIAL_COUNTS_SCHEMA, CountTable, Screen
from nearframe.llm.documents import create_iteration_table, summarize_texts
from nearframe.llm.spans import WordSpans
from nearframe.llm.words import hash_strings, splitmix64
from nearframe.session import ObservedMetrics, get_shuffle_partitions

UNKNOWN_LANGUAGE = "und"
PHRASE_KEYS = ["lang", "phrase"]

_BLANKS = b"\t"
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_SCREENED_WORDS = 3
_TYPICAL_WORD_BYTES = 6
_PENDING_ROWS = 1 << 19
# N-grams overlap, so as strings they are several times the text size. Process long texts in chunks.
_NGRAM_BATCH_SIZE = 1 << 18
_NGRAM_KEYS = ["lang", "phrase", "words"]
_WEIGHTED_NGRAMS_SCHEMA = "lang string, phrase string, words int, weight long"
_PACKED_SCHEMA = pa.schema(
    {"lang": "string", "phrase": "string", "words": "int32", "weight": "int64"}
)
_SOURCE_NODE_EXPRS = (
    "substring_index(phrase, ' ', words - 1) AS phrase",
    "words - 1 AS words",
)
_TARGET_NODE_EXPRS = (
    "substring_index(phrase, ' ', 1 - words) AS phrase",
    "words - 1 AS words",
)


@dataclass(frozen=True)
class PhraseGraph:
    """The de Bruijn graphs of all orders, restricted to frequent phrases.

    Attributes:
        longest: The number of words in an edge.
        phrases: One row per frequent phrase, with ``lang``, ``phrase``, ``words`` (its length) and
            ``weight``. ``heaviest_in`` and ``heaviest_out`` hold the ``weight`` and ``phrase`` of
            its most frequent one-word extension to the left and right, or null if none is frequent.
    """

    longest: int
    phrases: DataFrame

    @staticmethod
    def of(docs: DataFrame, longest: int, min_count: int) -> "PhraseGraph":
        """Build the graph of phrases up to ``longest`` words, with ``min_count`` per ``lang``."""
        if longest < 2 or min_count < 1:
            raise ValueError("Need longest >= 2 and min_count >= 1.")
        state_table = create_iteration_table(docs.sparkSession)
        ngram_counts = state_table.write(
            _count_edges_and_segment_ends(docs, longest, min_count)
        )
        frequent = state_table.write(
            _derive_node_counts(ngram_counts, longest).filter(f"weight >= {min_count}")
        )
        phrases = state_table.write(_with_heaviest_edges(frequent))
        state_table.retire(keep=1)
        return PhraseGraph(longest, phrases)

    def paths(self) -> DataFrame:
        """Compact frequent edges into unary paths: ``lang``, ``path`` (word array) and ``weight``.

        A node is unary if one incoming and one outgoing edge each carry its entire weight. Every
        occurrence of a path's first edge therefore continues to its last, so a path is never longer
        than one document segment and never a cycle. Path heads are found by pointer jumping.
        """
        is_unary = "heaviest_in.weight = weight AND heaviest_out.weight = weight"
        links = self.phrases.filter(
            f"words = {self.longest - 1} AND {is_unary}"
        ).selectExpr(
            "lang", "heaviest_out.phrase", "heaviest_in.phrase AS head", "1L AS hops"
        )
        last_words_expr = "sort_array(collect_list(struct(hops, substring_index(phrase, ' ', -1) AS word)))"
        return (
            self.phrases.filter(f"words = {self.longest}")
            .join(_resolve_path_heads(links), PHRASE_KEYS, "left")
            .groupBy("lang", F.coalesce("head", "phrase").alias("head"), "weight")
            .agg(F.expr(f"{last_words_expr}.word AS added"))
            .selectExpr(
                "lang",
                f"concat(slice(split(head, ' '), 1, {self.longest - 1}), added) AS path",
                "weight",
            )
        )


def _count_edges_and_segment_ends(
    docs: DataFrame, longest: int, min_count: int
) -> DataFrame:
    """Return ``_WEIGHTED_NGRAMS_SCHEMA`` rows; those under ``longest`` words are segment ends.

    Most tasks see the same frequent n-grams. Their partial counts are shuffled as one serialized
    Arrow batch per partition and merged before conversion to rows, which ``_derive_node_counts``
    then scans once per n-gram length.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
        "lang"
    )
    total_bytes = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    count_table = CountTable(
        total_bytes * _SCREENED_WORDS // _TYPICAL_WORD_BYTES, min_count
    )

    def count_short_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return count_table.partial_counts(
            hashes[words.room > offset]
            for words, hashes_by_length in map(_hash_ngrams, batches)
            for offset, hashes in enumerate(hashes_by_length)
        )

    screen = count_table.screen(
        summarize_texts(docs, count_short_ngrams, PARTIAL_COUNTS_SCHEMA, lang)
    )
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(screen.bitmap)
    num_partitions = get_shuffle_partitions(docs.sparkSession)

    def emit_packed_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_screen = Screen(count_table.cells, broadcast_bitmap.value)
        chunks = (
            chunk
            for rows in batches
            for chunk in _extract_longest_ngrams(rows, local_screen, longest)
        )
        for counts in _aggregate_in_task(chunks):
            yield _packed(counts, num_partitions)

    packed_counts = summarize_texts(
        docs, emit_packed_counts, "partition int, pack binary", lang
    )
    return packed_counts.repartitionById(num_partitions, "partition").mapInArrow(
        _merge_packed_counts, _WEIGHTED_NGRAMS_SCHEMA
    )


def _hash_ngrams(rows: pa.RecordBatch) -> tuple[WordSpans, list[np.ndarray]]:
    """Return the word spans and, per prefiltered length, a (language, n-gram) hash at each word."""
    words = WordSpans.of(rows["text"], _BLANKS, _PIECE_ENDS)
    encoded = words.phrases(np.arange(len(words.room)), 1).dictionary_encode()
    word_hashes = hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]
    hashes = [np.repeat(splitmix64(hash_strings(rows["lang"])), words.counts)]
    for offset in range(_SCREENED_WORDS):
        hashes.append(splitmix64(hashes[-1] + np.roll(word_hashes, -offset)))
    return words, hashes[1:]


def _extract_longest_ngrams(
    rows: pa.RecordBatch, screen: Screen, longest: int
) -> Iterator[pa.Table]:
    """Count the longest n-gram starting at each word that fits its segment and may be frequent."""
    words, hashes = _hash_ngrams(rows)
    lengths = np.zeros(len(words.room), np.int32)
    is_candidate = np.ones(len(words.room), bool)
    for offset in range(longest):
        is_candidate &= np.roll(is_candidate, -1) & (words.room > offset)
        if offset < len(hashes):
            is_candidate[is_candidate] = screen.passes(hashes[offset][is_candidate])
        lengths += is_candidate
    langs = rows["lang"].cast(pa.string())
    text_idx = words.owners
    for start in range(0, len(lengths), _NGRAM_BATCH_SIZE):
        word_idx = np.arange(start, min(start + _NGRAM_BATCH_SIZE, len(lengths)))
        columns = (
            langs.take(text_idx[word_idx]),
            words.phrases(word_idx, lengths[word_idx]),
            lengths[word_idx],
        )
        yield _sum_weights(
            [
                pa.table(
                    [*columns, np.ones(len(word_idx), np.int64)],
                    [*_NGRAM_KEYS, "weight"],
                )
            ]
        )


def _packed(counts: pa.Table, num_partitions: int) -> pa.RecordBatch:
    """Hash-partition the counts by phrase and serialize one Arrow batch per partition."""
    partition_ids = (hash_strings(counts["phrase"]) % np.uint64(num_partitions)).astype(
        np.int32
    )
    order = np.argsort(partition_ids)
    sorted_counts = pa.concat_batches(
        counts.take(order)
        .select(_PACKED_SCHEMA.names)
        .cast(_PACKED_SCHEMA)
        .to_batches()
    )
    starts, lengths = equal_stretches(partition_ids[order])
    payloads = [
        sorted_counts.slice(*span).serialize().to_pybytes()
        for span in zip(starts, lengths)
    ]
    return pa.record_batch(
        {"partition": partition_ids[order[starts]], "pack": payloads}
    )


def _merge_packed_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def deserialize(payloads: pa.Array) -> pa.Table:
        decoded = [
            pa.ipc.read_record_batch(pa.py_buffer(payload.as_py()), _PACKED_SCHEMA)
            for payload in payloads
        ]
        return pa.Table.from_batches(decoded, _PACKED_SCHEMA).combine_chunks()

    for counts in _aggregate_in_task(deserialize(batch["pack"]) for batch in batches):
        yield from counts.to_batches()


def _aggregate_in_task(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Sum weights per n-gram in bounded memory, flushing the buffer when it stops shrinking."""
    pending: list[pa.Table] = []
    for table in filter(len, tables):
        pending.append(table)
        if sum(map(len, pending)) > _PENDING_ROWS:
            pending = [_sum_weights(pending)]
            if len(pending[0]) > _PENDING_ROWS * 3 // 4:
                yield pending.pop()
    if pending:
        yield _sum_weights(pending)


def _sum_weights(tables: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(tables)
        .group_by(_NGRAM_KEYS, use_threads=False)
        .aggregate([("weight", "sum")])
    )
    return sums.rename_columns({"weight_sum": "weight"})


def _derive_node_counts(ngram_counts: DataFrame, longest: int) -> DataFrame:
    """Aggregate the edge weights, then roll them up into successively shorter nodes.

    Every step is a sum, so high-degree nodes are partially aggregated before the shuffle.
    """

    def sum_by_ngram(ngrams: DataFrame) -> DataFrame:
        return ngrams.groupBy(*_NGRAM_KEYS).agg(F.sum("weight").alias("weight"))

    levels = [sum_by_ngram(ngram_counts.filter(f"words = {longest}"))]
    for length in reversed(range(longest)):
        outgoing = levels[-1].selectExpr("lang", *_SOURCE_NODE_EXPRS, "weight")
        levels.append(
            sum_by_ngram(outgoing.union(ngram_counts.filter(f"words = {length}")))
        )
    return reduce(DataFrame.union, levels)


def _with_heaviest_edges(phrases: DataFrame) -> DataFrame:
    edges = phrases.filter("words > 1").withColumn("edge", F.struct("weight", "phrase"))
    return (
        phrases.selectExpr(
            *_NGRAM_KEYS, "weight", "NULL AS heaviest_in", "NULL AS heaviest_out"
        )
        .union(edges.selectExpr("lang", *_TARGET_NODE_EXPRS, "NULL", "edge", "NULL"))
        .union(edges.selectExpr("lang", *_SOURCE_NODE_EXPRS, "NULL", "NULL", "edge"))
        .groupBy(*_NGRAM_KEYS)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("weight", "heaviest_in", "heaviest_out")
            )
        )
    )


def _resolve_path_heads(links: DataFrame) -> DataFrame:
    """Resolve each edge's ``head`` to the start of its path, doubling the jump each iteration."""
    state_table = create_iteration_table(links.sparkSession)
    while True:
        head_links = links.toDF("lang", "head", "further", "more_hops")
        metrics = ObservedMetrics(
            links.join(head_links, ["lang", "head"], "left"), moved="count(further)"
        )
        jump_exprs = (
            "coalesce(further, head) AS head",
            "hops + zeroifnull(more_hops) AS hops",
        )
        links = state_table.write(metrics.frame.selectExpr(*PHRASE_KEYS, *jump_exprs))
        state_table.retire(keep=1)
        if not metrics.totals()["moved"]:
            return links
