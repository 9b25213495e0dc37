"""The tile scan shared by exact search, approximate search and clustering."""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from nearframe.functions.arrays import (
    LazyMatrix,
    Matrix,
    to_native_matrix,
    batch_by_cost,
    count_prior_duplicates,
    first_duplicate_indices,
    to_list_array,
    to_matrix,
)
from nearframe.functions.blocks import RecordSets, iter_all_pair_batches
from nearframe.functions.codes import decode, encode
from nearframe.functions.distances import PairwiseDistances, Mask, RecordFactor
from nearframe.functions.regions import (
    LEAST_QUERIES,
    LEAST_RECORDS,
    NUM_TRIAL_QUERIES,
    helpful_regions,
)
from nearframe.operators.skew import first_k, rank_within
from nearframe.operators.tiles import Workload, map_tiles

COLLECTION_KEYS = ("collection_name",)
VALIDITY_COLUMNS = ("valid_from", "valid_until")
# Query columns that only control the scan, and record columns that limit a record's visibility.
SCAN_CONTROL_COLUMNS = ("embedding", "radius", "cells", "as_of", "signature")
VISIBILITY_COLUMNS = (*VALIDITY_COLUMNS, "signatures")

# A tile's queries are searched in slices, limited by both row count and number of cell probes.
_QUERIES_PER_BATCH = 8192
_VISITS_PER_BATCH = 1 << 18
# A query has hits only in the batches containing its cells, so small batches add few partial hits.
_CELL_BYTES_PER_BATCH = 8 << 20
# Every hit copies columns from both sides, so hits are emitted in batches of about this size.
_HIT_BYTES_PER_BATCH = 4 << 20
# Size of a hit's rank, distance and cosine.
_MEASURE_BYTES = 20
# Tied distances are computed pair by pair. Below these counts, pruning duplicates does not pay off.
_SMALL_PAIR_COUNT = 1 << 16
_SMALL_PAIR_COUNT_PER_RECORD = 8
_SMALL_DUPLICATE_COUNT = 256
# Above this many partial hits per query, the merge runs in stages.
_HITS_PER_MERGE = 1_000_000


def scan_tiles(
    queries: DataFrame,
    records: DataFrame,
    workload: Workload,
    query_columns: Sequence[str],
    record_columns: Sequence[str],
    *,
    with_cosine: bool = False,
    with_code: bool = False,
) -> DataFrame:
    """Find each query's nearest records in every tile it is assigned to.

    Queries need ``query_id, embedding, k`` and their group's ``metric``; records need ``seq`` and
    ``embedding`` or its ``code``. All vectors must be valid. Four query columns narrow the search:

    ``radius``     only records within this distance
    ``cells``      only records whose ``cell`` is listed
    ``signature``  only records that list this filter in their ``signatures``
    ``as_of``      only records with ``valid_from <= as_of < valid_until``

    The result has the selected columns from both sides, the ``rank`` within the tile, the
    ``distance`` and, optionally, the ``cosine`` similarity and the query vector's ``code``.
    """
    fields = [queries.schema[name] for name in query_columns]
    if with_code:
        fields.append(StructField("code", BinaryType()))
    passthrough_cols = [field.name for field in fields]
    fields += [records.schema[name] for name in record_columns]
    schema = StructType(fields).add("rank", IntegerType()).add("distance", DoubleType())
    if with_cosine:
        schema.add("cosine", DoubleType())
    search = partial(_search_tile, passthrough_cols, list(record_columns), with_cosine)

    def search_with_code(
        query_batch: pa.RecordBatch, record_batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        return search(
            query_batch.append_column("code", encode(query_batch["embedding"])),
            record_batch,
        )

    tile_fn = search_with_code if with_code else search
    record_bytes = _CELL_BYTES_PER_BATCH if "cells" in queries.columns else math.inf
    return map_tiles(
        queries, records, workload, tile_fn, schema, record_bytes=record_bytes
    )


def get_passthrough_columns(queries: DataFrame) -> list[str]:
    """Return the query columns that are copied to each hit: all but the scan control columns."""
    return [name for name in queries.columns if name not in SCAN_CONTROL_COLUMNS]


def merge_tiles(
    hits: DataFrame, keys: Sequence[str], tiles: int, largest_k: int
) -> DataFrame:
    """Merge each query's partial hits from about ``tiles`` tiles into a reranked top ``k``."""
    query_keys = [*keys, "query_id"]
    order = ["distance", "seq"]
    if tiles * largest_k > _HITS_PER_MERGE:
        return first_k(hits, query_keys, order, largest_k)
    return rank_within(hits, query_keys, order)


def _search_tile(
    query_columns: list[str],
    record_columns: list[str],
    with_cosine: bool,
    queries: pa.RecordBatch,
    records: pa.RecordBatch,
) -> Iterator[pa.RecordBatch]:
    """Yield one tile's hits. Vectors keep their input type and are cast to float64 in chunks."""
    query_fields = queries.schema.names
    num_pairs = len(queries) * len(records)
    query_slices = _get_query_slices(queries)
    order, cells = np.asarray(pc.sort_indices(records, [("seq", "ascending")])), None
    if "cells" in query_fields:
        cells = np.asarray(records["cell"])
        visits = (
            pc.list_flatten(queries["cells"][query_slice])
            for query_slice in query_slices
        )
        probe_counts = sum(
            np.bincount(cell_ids, minlength=cells.max() + 1)[cells]
            for cell_ids in visits
        )
        order = order[probe_counts[order] > 0]
        num_pairs = probe_counts.sum()
    if not num_pairs:
        return
    k = np.minimum(np.asarray(queries["k"], dtype=np.int64), len(order))
    radius = (
        np.asarray(queries["radius"])
        if "radius" in query_fields
        else np.full(len(k), np.inf)
    )
    filter_ids, matched_filters = _encode_filters(queries, records)

    order, vectors, tile_mask = _select_candidate_records(
        queries, records, order, matched_filters, k, num_pairs
    )
    metric = queries["metric"][0].as_py()
    record_sets = None
    if cells is not None or matched_filters is not None:
        record_sets = RecordSets(
            None if matched_filters is None else matched_filters.take(order),
            None if cells is None else cells[order],
        )
    factor = RecordFactor(vectors, metric)
    regions = None
    is_large = len(queries) >= LEAST_QUERIES and len(order) >= LEAST_RECORDS
    if is_large and metric == "l2" and not (record_sets or tile_mask):
        sample_idx = np.linspace(0, len(queries) - 1, NUM_TRIAL_QUERIES, dtype=np.int64)
        sample_distances = PairwiseDistances(
            to_matrix(queries["embedding"].take(sample_idx)), vectors, metric, factor
        )
        regions = helpful_regions(sample_distances, k[sample_idx], radius[sample_idx])
    projections = (queries.select(query_columns), records.select(record_columns))
    hit_bytes = _MEASURE_BYTES + sum(
        batch.nbytes // max(len(batch), 1) for batch in projections
    )
    hits_per_batch = max(_HIT_BYTES_PER_BATCH // hit_bytes, 1)

    for query_slice in query_slices:
        pairwise = PairwiseDistances(
            to_matrix(queries["embedding"][query_slice]), vectors, metric, factor
        )
        slice_radius = radius[query_slice]
        if record_sets:
            probed_cells = None if cells is None else queries["cells"][query_slice]
            block_batches = record_sets.portions(
                filter_ids[query_slice], probed_cells, k[query_slice]
            )
        elif regions:
            block_batches, slice_radius = regions.narrow(
                pairwise, k[query_slice], slice_radius
            )
        else:
            block_batches = iter_all_pair_batches(k[query_slice], len(order))
        for blocks, unprobed_mask in block_batches:
            mask = _build_slice_mask(tile_mask, query_slice.start, unprobed_mask)
            hits = pairwise.nearest(blocks, k[query_slice], slice_radius, mask)
            for start in range(0, len(hits[0]), hits_per_batch):
                rows, columns, distances, ranks = (
                    array[start : start + hits_per_batch] for array in hits
                )
                query_idx, record_idx = pa.array(query_slice.start + rows), pa.array(
                    order[columns]
                )
                output = {name: queries[name].take(query_idx) for name in query_columns}
                output |= {
                    name: records[name].take(record_idx) for name in record_columns
                }
                output |= {"rank": ranks.astype(np.int32), "distance": distances}
                if with_cosine:
                    output["cosine"] = 0.0 - pairwise.exact(rows, columns, "cosine")
                yield pa.record_batch(output)
        # Free the memory now, or it would still be held while the next slice's instance is built.
        del pairwise


def _get_query_slices(queries: pa.RecordBatch) -> list[slice]:
    costs = np.full(len(queries), _VISITS_PER_BATCH // _QUERIES_PER_BATCH)
    if "cells" in queries.schema.names:
        costs = np.maximum(costs, pc.list_value_length(queries["cells"]).fill_null(0))
    return [
        slice(rows[0], rows[-1] + 1) for rows in batch_by_cost(costs, _VISITS_PER_BATCH)
    ]


def _encode_filters(
    queries: pa.RecordBatch, records: pa.RecordBatch
) -> tuple[np.ndarray, pa.ListArray | None]:
    """Dictionary-encode filters, returning each query's filter ID and each record's matching IDs."""
    if "signature" not in queries.schema.names:
        return np.zeros(len(queries), dtype=np.int32), None
    filters = queries["signature"].dictionary_encode()
    filter_ids = pc.index_in(pc.list_flatten(records["signatures"]), filters.dictionary)
    record_idx = pc.list_parent_indices(records["signatures"]).filter(
        filter_ids.is_valid()
    )
    matched_filters = to_list_array(
        filter_ids.drop_null(), np.bincount(record_idx, minlength=len(records))
    )
    return np.asarray(filters.indices), matched_filters


def _make_vector_reader(records: pa.RecordBatch) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that reads the vectors at the given row indices as float64."""
    if "code" in records.schema.names:
        return lambda rows: decode(records["code"].take(rows))
    embeddings = to_native_matrix(records["embedding"])
    return lambda rows: embeddings[rows].astype(np.float64, copy=False)


def _select_candidate_records(
    queries: pa.RecordBatch,
    records: pa.RecordBatch,
    order: np.ndarray,
    matched_filters: pa.ListArray | None,
    k: np.ndarray,
    num_pairs: int,
) -> tuple[np.ndarray, LazyMatrix, Mask | None]:
    """Return the indices, vectors and mask of the records in ``order`` that can be hits.

    The earlier record wins ties, so only the first k duplicates of a vector can be in the top k.
    Records count as duplicates only if they are visible to the same queries.
    """
    read_vectors = _make_vector_reader(records)
    has_as_of = "as_of" in queries.schema.names
    validity_bounds = [
        np.asarray(records[name]) for name in VALIDITY_COLUMNS if has_as_of
    ]
    filter_set_ids = np.zeros(len(records))
    if matched_filters is not None:
        filter_keys = pc.binary_join(matched_filters.cast(pa.list_(pa.string())), ",")
        filter_set_ids = np.asarray(filter_keys.dictionary_encode().indices)

    def build_dedup_keys(indices: np.ndarray, *extra_cols: np.ndarray) -> LazyMatrix:
        return LazyMatrix(
            lambda idx: np.column_stack(
                [read_vectors(idx), *(col[idx] for col in extra_cols)]
            ),
            indices,
        )

    prior_duplicates = np.zeros(len(order))
    if num_pairs > max(_SMALL_PAIR_COUNT, _SMALL_PAIR_COUNT_PER_RECORD * len(order)):
        validity_keys = [bound.view(np.float64) for bound in validity_bounds]
        prior_duplicates = count_prior_duplicates(
            build_dedup_keys(order, filter_set_ids, *validity_keys)
        )
        is_candidate = prior_duplicates < k.max()
        order, prior_duplicates = order[is_candidate], prior_duplicates[is_candidate]

    vectors = LazyMatrix(read_vectors, order)
    if has_as_of:
        as_of = np.asarray(queries["as_of"])
        dedup_keys = build_dedup_keys(order, filter_set_ids)
        return (
            order,
            vectors,
            _build_validity_mask(
                as_of, k, dedup_keys, *(bound[order] for bound in validity_bounds)
            ),
        )
    if prior_duplicates.max() > _SMALL_DUPLICATE_COUNT:
        return (
            order,
            vectors,
            lambda rows, columns: prior_duplicates[columns] >= k[rows, None],
        )
    return order, vectors, None


def _build_slice_mask(
    tile_mask: Mask | None, start: int, slice_mask: Mask | None
) -> Mask | None:
    """Return the union of both exclusion masks for the query slice that begins at ``start``."""
    if not tile_mask:
        return slice_mask
    if not slice_mask:
        return lambda rows, columns: tile_mask(start + rows, columns)
    return lambda rows, columns: tile_mask(start + rows, columns) | slice_mask(
        rows, columns
    )


def _build_validity_mask(
    as_of: np.ndarray,
    k: np.ndarray,
    vectors: Matrix,
    start: np.ndarray,
    end: np.ndarray,
) -> Mask:
    """Build a mask that excludes records that are not valid at a query's ``as_of`` time.

    For heavily duplicated vectors, it also excludes the valid duplicates after the first k.
    """
    group_ids = first_duplicate_indices(vectors)
    large_groups = np.flatnonzero(np.bincount(group_ids) > _SMALL_DUPLICATE_COUNT)

    def is_excluded(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        mask = (as_of[rows, None] < start[columns]) | (
            as_of[rows, None] >= end[columns]
        )
        for group_id in large_groups:
            duplicate_idx = np.flatnonzero(group_ids[columns] == group_id)
            duplicate_rank = np.cumsum(~mask[:, duplicate_idx], axis=1, dtype=np.int32)
            mask[:, duplicate_idx] |= duplicate_rank > k[rows, None]
        return mask

    return is_excluded
