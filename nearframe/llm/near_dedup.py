"""Near-duplicate detection using MinHash LSH with tensored banding, verified on full shingle sets.

Candidate pairs are never materialized as rows, and no bucket is capped or collected in one task:

1. Documents with identical shingle sets are deduplicated to a single representative.
2. Bucket keys are built only from half keys that two documents share; the others cannot collide.
3. Each candidate is assigned to a *hub*, the best-connected document in any of its buckets. A hub's
   candidates are split into bounded blocks, and each block is verified together with the hub. This
   connects nearly all of a cluster, however large, at a cost linear in its size.
4. Documents in buckets that still span several components are resolved exactly. They are compared
   only where the prefix filter in ``nearframe.llm.prefixes`` leaves a possible match.

Texts are tokenized on ASCII whitespace, with A-Z lowercased, and are never truncated. A text with
fewer words than a shingle forms a single shingle. Rows with a null id, a null text or no words
match nothing and are kept. Rows that share an id are one vertex in the similarity graph, and each
gets an output row. Empty input gives an empty result, and only ``doc_id`` and ``text`` are read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearframe.llm.components import connected_components
from nearframe.llm.documents import (
    add_columns,
    materialize_and_count,
    filter_kept_documents,
    materialize_lookup,
    get_texts_by_ids,
)
from nearframe.llm.minhash import EDGE_SCHEMA, SKETCH_SCHEMA, SimilarityConfig
from nearframe.llm.prefixes import assign_tiles_by_prefix
from nearframe.session import materialize, get_shuffle_partitions

BLOCK_BYTES = 1 << 20

# Minimum size counted per document, which also bounds the number of documents in a block.
_MIN_DOCUMENT_BYTES = 8 << 10
_SET_HASH_COLUMNS = ["set_high", "set_low"]


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    ``block_bytes`` is the approximate amount of text on each side of a task's comparison.
    """
    weight = (
        F.greatest(F.octet_length("text"), F.lit(_MIN_DOCUMENT_BYTES)) / block_bytes
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text", weight.alias("weight"))
    sketches = materialize(
        add_columns(texts, similarity.sketch, SKETCH_SCHEMA).drop("text")
    )

    is_comparable = F.expr("doc_id IS NOT NULL AND n_shingles > 0")
    by_set_hash = sketches.filter(is_comparable).groupBy(*_SET_HASH_COLUMNS)
    id_bounds = by_set_hash.agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    sketches = sketches.join(
        materialize_lookup(id_bounds.filter("first < last").drop("last")),
        _SET_HASH_COLUMNS,
        "left",
    )
    representative_id = F.coalesce(F.when(is_comparable, F.col("first")), "doc_id")
    sketches = sketches.withColumn("first", representative_id)

    unique_sketches = (
        sketches.filter(is_comparable).filter("doc_id = first").drop("first")
    )
    components = _find_components(unique_sketches, texts, similarity, block_bytes)
    return sketches.join(
        components.withColumnRenamed("doc_id", "first"), "first", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, first) AS component_id",
        "doc_id <=> coalesce(component_id, first) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns."""
    return filter_kept_documents(docs, find_near_duplicates(docs, similarity))


def _find_components(
    sketches: DataFrame, docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return the component of every document with a match. Shingle sets must be distinct."""
    shared_sketches, _ = _filter_shared_half_keys(sketches, "min(doc_id) < max(doc_id)")
    candidates = materialize(_assign_blocks(_assign_hubs(shared_sketches), "hub"))
    half_keys = candidates.groupBy("doc_id").agg(
        F.flatten(F.collect_set("halves")).alias("halves")
    )
    texts = materialize(
        get_texts_by_ids(docs, candidates)
        .join(half_keys.hint("merge"), "doc_id")
        .distinct()
    )

    tile_assignments = candidates.selectExpr(
        "block AS tile", "explode(array(doc_id, hub)) AS doc_id"
    )
    singletons = tile_assignments.distinct().withColumn("component_id", F.col("doc_id"))
    components = connected_components(_confirm(singletons, texts, similarity))

    labeled_candidates = candidates.join(components, "doc_id", "left")
    unresolved, unresolved_count = _filter_shared_half_keys(
        labeled_candidates.withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        ),
        "min(component_id) < max(component_id) AND min(block) < max(block)",
    )
    if not unresolved_count:
        return components
    unresolved_texts = texts.join(
        materialize_lookup(unresolved.select("doc_id", "component_id").distinct()),
        "doc_id",
    )
    edges = _confirm(
        assign_tiles_by_prefix(unresolved_texts, similarity, block_bytes),
        texts,
        similarity,
    )
    return connected_components(materialize(edges.union(components)))


def _filter_shared_half_keys(
    sketches: DataFrame, shared_condition: str
) -> tuple[DataFrame, int]:
    """Keep the half keys whose documents satisfy the aggregate ``shared_condition``.

    Return the documents left with at least two half keys, and their count. ``pull`` is the sum of
    the document frequencies of a document's remaining half keys.
    """
    sketches = sketches.drop("pull")
    doc_columns = [name for name in sketches.columns if name != "halves"]
    exploded = sketches.select(*doc_columns, F.explode("halves").alias("half"))
    key_stats = exploded.groupBy("half").agg(
        F.expr(shared_condition).alias("is_shared"), F.count("*").alias("pull")
    )
    return materialize_and_count(
        exploded.join(
            materialize_lookup(key_stats.filter("is_shared").drop("is_shared")), "half"
        )
        .groupBy(*doc_columns)
        .agg(
            F.array_sort(F.collect_set("half")).alias("halves"),
            F.sum("pull").alias("pull"),
        )
        .filter("size(halves) >= 2")
    )


def _explode_buckets(sketches: DataFrame, *columns: str) -> DataFrame:
    """Emit ``columns`` once per bucket ``key``, the hash of a pair of the document's half keys."""
    first_halves = sketches.selectExpr(
        *columns, "halves", "posexplode(halves) AS (place, half)"
    )
    second_half_expr = "explode(slice(halves, place + 2, size(halves))) AS other"
    return first_halves.selectExpr(*columns, "half", second_half_expr).selectExpr(
        *columns, "xxhash64(half, other) AS key"
    )


def _assign_hubs(sketches: DataFrame) -> DataFrame:
    """Keep documents that share a bucket and add ``hub``, the highest-``pull`` id in their buckets."""
    members = _explode_buckets(sketches, "doc_id", "pull")
    buckets = members.groupBy("key").agg(
        F.max(F.struct("pull", "doc_id")).alias("best"), F.count("*").alias("size")
    )
    bucket_hubs = materialize_lookup(
        buckets.filter("size > 1").selectExpr("key", "best.pull", "best.doc_id AS hub")
    )
    hubs_by_doc = members.drop("pull").join(bucket_hubs, "key").groupBy("doc_id")
    hubs = hubs_by_doc.agg(F.max(F.struct("pull", "hub"))["hub"].alias("hub"))
    return sketches.join(materialize_lookup(hubs), "doc_id")


def _assign_blocks(sketches: DataFrame, *group_columns: str) -> DataFrame:
    """Add ``block`` by hash-partitioning each group into as many blocks as its weight requires."""
    block_counts = sketches.groupBy(*group_columns).agg(
        F.ceil(F.sum("weight")).alias("blocks")
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("blocks", F.lit(1)))
    return (
        sketches.join(
            materialize_lookup(block_counts.filter("blocks > 1")),
            list(group_columns),
            "left",
        )
        .withColumn("block", F.xxhash64(*group_columns, salt))
        .drop("blocks")
    )


def _confirm(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join the tile assignments in ``seats`` to their texts and return each tile's verified edges."""
    tile_texts = seats.join(texts.hint("merge"), "doc_id")
    tiles = tile_texts.repartition(
        get_shuffle_partitions(seats.sparkSession), "tile"
    ).groupBy("tile")
    return materialize(
        tiles.applyInArrow(lambda tile: similarity.confirm(tile), EDGE_SCHEMA)
    )
