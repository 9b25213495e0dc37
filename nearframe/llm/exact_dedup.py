"""Incremental exact deduplication of a corpus, checking each batch against immutable snapshots.

Each snapshot has binary fuse filters over its digests. A new batch is probed against the filters,
and only the positives are looked up in the snapshot's buckets and compared byte by byte. Duplicates
within the batch are grouped separately. Only texts whose digest occurs more than once are compared,
and a heavily duplicated text is shuffled only once per task.

Texts are equal if they are identical after collapsing each run of ASCII whitespace to one space.
Null is treated as empty, and texts of any length are compared in full. The document from the
earliest batch is kept, with ties broken by smallest ``doc_id``. A row with a null id cannot be
referenced, so it is never compared and always kept. Identical rows all get the same decision. An
empty input gives an empty result, and no other columns are read.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearframe.llm.documents import (
    materialize_and_count,
    with_join_hint,
    filter_kept_documents,
    materialize_lookup,
    text_or_empty,
    get_texts_by_ids,
)
from nearframe.llm.fuse import FuseFilter
from nearframe.operators.sizing import hint_by_size
from nearframe.session import materialize, get_shuffle_partitions
from nearframe.sources.files import CommitLog, Location, unique_name

KEYS_PER_FILTER = 1 << 20

# Matches any whitespace run except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_DIGEST_BITS = 60
_ENTRY_SCHEMA = "digest long, doc_id long"
_FILTER_SCHEMA = "shard long, seed int, segment_bits int, fingerprints binary"
_CLASS_ROW_BYTES = 128
_FILTERS_PER_FILE = 8
_MAX_PUSHDOWN_VALUES = 1000


@dataclass(frozen=True)
class Snapshot:
    """An index of the documents that one batch added to the corpus.

    ``entries`` maps digests to document ids; entries that share a digest form a bucket. ``filters``
    has one fuse filter per shard, keyed by ``digest % shards``. Texts are read from ``docs``, the
    batch's source table, which must not change.
    """

    docs: DataFrame
    entries: DataFrame
    filters: DataFrame
    shards: int
    digest_bits: int

    def save(self, path: str) -> None:
        """Write the entries and filters to a directory that does not already contain a snapshot.

        Both are sorted, so a small batch reads only the Parquet pages for its shards and digests.
        """
        root = Location(self.docs.sparkSession, path)
        data_dir = unique_name()
        self.entries.orderBy("digest").write.parquet((root / data_dir / "entries").path)
        filter_writer = self.filters.orderBy("shard").write.option(
            "maxRecordsPerFile", _FILTERS_PER_FILE
        )
        filter_writer.parquet((root / data_dir / "filters").path)
        CommitLog(root).publish(
            {"data": data_dir, "shards": self.shards, "bits": self.digest_bits}
        )

    @staticmethod
    def open(path: str, docs: DataFrame) -> "Snapshot":
        """Load the saved snapshot of the batch ``docs`` from ``path``."""
        spark = docs.sparkSession
        state = CommitLog(Location(spark, path)).read_newer()
        if state is None:
            raise FileNotFoundError(f"There is no snapshot at {path}.")
        entries = spark.read.schema(_ENTRY_SCHEMA).parquet(
            f"{path}/{state['data']}/entries"
        )
        filters = spark.read.schema(_FILTER_SCHEMA).parquet(
            f"{path}/{state['data']}/filters"
        )
        return Snapshot(docs, entries, filters, state["shards"], state["bits"])

    def screen(self, digests: DataFrame, count: int) -> DataFrame:
        """Filter ``count`` distinct digests to those that may be in this snapshot.

        A batch larger than the snapshot is split into finer shards, and each filter is replicated
        to all of its sub-shards.
        """
        probe_shards = max(self.shards, _shard_count(digests, count))
        replicate_expr = (
            f"explode(sequence(shard, {probe_shards - 1}L, {self.shards}L)) AS lane"
        )
        filters = self.filters.filter(
            _pushdown_predicate("shard", digests, count, f"digest % {self.shards}")
        )
        filters = filters.selectExpr(
            replicate_expr, "seed", "segment_bits", "fingerprints"
        )
        probes = digests.selectExpr(f"digest % {probe_shards} AS lane", "digest")
        cogrouped = probes.groupBy("lane").cogroup(filters.groupBy("lane"))
        return cogrouped.applyInArrow(_probe_filters, "digest long")

    def fetch(self, digests: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
        """Look up ``count`` distinct digests and return the matching entries and their texts."""
        entries = self.entries.filter(_pushdown_predicate("digest", digests, count))
        buckets, num_entries = materialize_and_count(
            entries.join(with_join_hint(digests, count), "digest", "left_semi")
        )
        return buckets, get_texts_by_ids(
            self.docs.filter(_pushdown_predicate("doc_id", buckets, num_entries)),
            buckets,
        )


@dataclass(frozen=True)
class DedupBatchResult:
    """A batch with ``doc_id``, ``keep_id``, ``kept``, ``text_sha256`` and ``digest`` per row."""

    docs: DataFrame
    verdicts: DataFrame
    digest_bits: int

    def freeze(self) -> Snapshot:
        """Build a snapshot of the kept documents for deduplicating later batches."""
        kept_entries = self.verdicts.filter("kept AND doc_id IS NOT NULL").select(
            "digest", "doc_id"
        )
        entries, count = materialize_and_count(kept_entries.distinct())
        num_shards = _shard_count(entries, count)
        by_shard = entries.selectExpr(
            f"digest % {num_shards} AS shard", "digest"
        ).groupBy("shard")
        filters = materialize(by_shard.applyInArrow(_build_filter_row, _FILTER_SCHEMA))
        return Snapshot(self.docs, entries, filters, num_shards, self.digest_bits)


def deduplicate_batch(
    docs: DataFrame, snapshots: Sequence[Snapshot] = (), digest_bits: int = _DIGEST_BITS
) -> DedupBatchResult:
    """Map each new document to its canonical document in the snapshots or in the same batch.

    A digest is the first ``digest_bits`` bits of the text's SHA-256. A digest collision costs an
    extra comparison but never changes the result.
    """
    if any(snapshot.digest_bits != digest_bits for snapshot in snapshots):
        raise ValueError("The snapshots were made with digests of another length.")
    hashed_docs = materialize(_compute_digests(docs, digest_bits).drop("text"))
    docs_with_id = hashed_docs.filter("doc_id IS NOT NULL")
    digests, count = materialize_and_count(docs_with_id.groupBy("digest").count())

    candidate_digests = digests.filter("count > 1").select("digest")
    existing_docs = _compute_digests(docs, digest_bits).limit(0)
    for snapshot in snapshots:
        buckets, texts = snapshot.fetch(
            *materialize_and_count(snapshot.screen(digests, count))
        )
        candidate_digests = candidate_digests.union(buckets.select("digest"))
        existing_docs = existing_docs.union(_compute_digests(texts, digest_bits))

    candidates = docs_with_id.join(
        materialize_lookup(candidate_digests), "digest", "left_semi"
    )
    dedup_keys = ["digest", "text"]
    by_text = _compute_digests(get_texts_by_ids(docs, candidates), digest_bits).groupBy(
        *dedup_keys, "text_sha256"
    )
    existing_ids = existing_docs.groupBy(*dedup_keys).agg(
        F.min("doc_id").alias("known_id")
    )
    canonical_ids, num_groups = materialize_and_count(
        by_text.agg(F.min("doc_id").alias("first_id"))
        .join(existing_ids.hint("merge"), dedup_keys, "left")
        .drop(*dedup_keys)
    )
    canonical_ids = hint_by_size(canonical_ids, num_groups * _CLASS_ROW_BYTES)
    decisions = hashed_docs.join(canonical_ids, "text_sha256", "left").selectExpr(
        "doc_id",
        "IF(doc_id IS NULL, NULL, coalesce(known_id, first_id, doc_id)) AS keep_id",
        "doc_id IS NULL OR known_id IS NULL AND doc_id = coalesce(first_id, doc_id) AS kept",
        "text_sha256",
        "digest",
    )
    return DedupBatchResult(docs, decisions, digest_bits)


def find_exact_duplicates(
    docs: DataFrame, batches: int = 2, digest_bits: int = _DIGEST_BITS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    The corpus is processed in ``batches`` ascending id ranges, so each duplicate group keeps its
    smallest id.
    """
    results, snapshots = [], []
    for batch in _split_by_id_range(docs.select("doc_id", "text"), batches):
        if results:
            snapshots.append(results[-1].freeze())
        results.append(deduplicate_batch(batch, snapshots, digest_bits))
    decisions = reduce(DataFrame.union, (result.verdicts for result in results))
    group_sizes = materialize_lookup(
        decisions.groupBy("keep_id", "digest").count().filter("count > 1")
    )
    return decisions.join(group_sizes, ["keep_id", "digest"], "left").selectExpr(
        "doc_id", "keep_id", "coalesce(count, 1) AS group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Keep one row from each group of duplicate texts, preserving all columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, batches))


def _split_by_id_range(docs: DataFrame, num_batches: int) -> list[DataFrame]:
    fractions = [step / num_batches for step in range(1, num_batches + 1)]
    quantiles = docs.select(F.percentile_approx("doc_id", fractions)).first()[0] or []
    bounds = sorted(set(quantiles[:-1]))
    if not bounds:
        return [docs]
    inner_ranges = [
        f"doc_id > {low} AND doc_id <= {high}" for low, high in pairwise(bounds)
    ]
    ranges = [
        f"doc_id IS NULL OR doc_id <= {bounds[0]}",
        *inner_ranges,
        f"doc_id > {bounds[-1]}",
    ]
    return [docs.filter(condition) for condition in ranges]


def _compute_digests(docs: DataFrame, digest_bits: int) -> DataFrame:
    normalized_text = F.regexp_replace(
        text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "
    )
    hash_prefix = F.conv(F.substring("text_sha256", 1, _DIGEST_BITS // 4), 16, 10).cast(
        "long"
    )
    return (
        docs.select(F.col("doc_id").cast("long"), normalized_text.alias("text"))
        .withColumn("text_sha256", F.sha2("text", 256))
        .withColumn(
            "digest",
            F.zeroifnull(F.shiftright(hash_prefix, _DIGEST_BITS - digest_bits)),
        )
    )


def _pushdown_predicate(
    column: str, df: DataFrame, count: int, value_expr: str | None = None
) -> Column:
    """Build an ``IN`` pushdown filter from the values in ``df``; a no-op if ``count`` is large."""
    if count > _MAX_PUSHDOWN_VALUES:
        return F.lit(True)
    in_list = ", ".join(
        {f"{value}L" for (value,) in df.selectExpr(value_expr or column).collect()}
    )
    return F.expr(f"{column} IN ({in_list})" if in_list else "false")


def _shard_count(df: DataFrame, num_keys: int) -> int:
    """Return a power-of-two shard count, so that the shards of any two tables nest."""
    min_shards = max(
        num_keys // KEYS_PER_FILTER + 1, get_shuffle_partitions(df.sparkSession)
    )
    return 1 << (min_shards - 1).bit_length()


def _build_filter_row(entries: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.of(entries["digest"].to_numpy())
    return pa.table(
        {
            "shard": entries["shard"][:1],
            "seed": pa.array([fuse_filter.seed], pa.int32()),
            "segment_bits": pa.array([fuse_filter.segment_bits], pa.int32()),
            "fingerprints": [fuse_filter.fingerprints.tobytes()],
        }
    )


def _probe_filters(asked: pa.Table, filters: pa.Table) -> pa.Table:
    digests = asked["digest"].to_numpy()
    found = np.zeros(len(digests), dtype=bool)
    for row in filters.to_pylist():
        fingerprints = np.frombuffer(row["fingerprints"], np.uint8)
        found |= FuseFilter(row["seed"], row["segment_bits"], fingerprints).contains(
            digests
        )
    return pa.table({"digest": digests[found]})
