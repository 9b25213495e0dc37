"""Write pages to WARC files, and read WARC files in parallel splits.

A split starts at an arbitrary byte and a payload may contain anything, even another archive, so a
magic number alone cannot identify a record boundary. Tasks emit the offset of each candidate record
and of its successor, and pointer jumping keeps the candidates reachable from the start of the file.

A null ``html`` is written as an empty payload and a null ``url`` as ``about:blank``. Payloads and
URLs are never truncated. A page without an ID is always a response record and is never the target
of a revisit. Duplicate rows are written as identical records. An empty table writes no files, and
reading no files returns an empty table. Other columns are ignored.

Tasks open archives through Arrow's file systems: shared mounts, HDFS, S3, GCS and Azure.
"""

import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from nearframe.llm.documents import create_iteration_table
from nearframe.llm.warc_records import (
    Record,
    Split,
    format_record,
    payload_digest,
    resolve,
)
from nearframe.operators.sizing import broadcast_if_small
from nearframe.operators.skew import salted_lookup
from nearframe.session import ObservedMetrics, materialize, get_shuffle_partitions
from nearframe.sources.files import Location, unique_name

SPLIT_BYTES = 8 << 20
PAGE_ID_FIELD = "Page-ID"

_SPLITS_PER_TASK = 16
_OUTPUT_BATCH_BYTES = 4 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = """path string, offset long, record_type string, record_id string, refers_to_id string,
    url string, page_id long, fields map<string, string>, payload binary, payload_digest string"""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new or empty directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID is written as a response and the others as revisits of it. Returns the ``path`` and
    ``length`` of each file. Each task writes one temporary file and renames it on completion, so a
    retry overwrites the output rather than appending to it.
    """
    output_dir = Location(pages.sparkSession, output_dir).qualified()
    if Location(pages.sparkSession, output_dir).names():
        raise FileExistsError(f"{output_dir} is not empty.")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    content_groups = payloads.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = content_groups.agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    )
    originals = originals.where("original < last").drop("last")
    records = salted_lookup(
        payloads, originals, ["content"], "page_id", "left"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "IF(original < page_id, original, NULL) AS original",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        filename = f"part-{TaskContext.get().partitionId():06d}.warc{'.gz' * compress}"
        filesystem, directory = resolve(output_dir)
        filesystem.create_dir(directory)
        temp_path = f"{directory}/_draft-{unique_name()}"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as out:
            for batch in chain([first_batch], batches):
                for row in zip(*batch.columns):
                    fields, block = _build_page_record(
                        *(value.as_py() for value in row), output_dir, warc_date
                    )
                    out.write(format_record(fields, block, compress))
            length = out.tell()
        filesystem.move(temp_path, f"{directory}/{filename}")
        yield pa.record_batch(
            {"path": [f"{output_dir}/{filename}"], "length": [length]}
        )

    return materialize(records.mapInArrow(write_partition, "path string, length long"))


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of ``.warc`` and ``.warc.gz`` files."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    return spark.read.load(directory, "binaryFile", **options).select("path", "length")


def read_archives(
    archives: DataFrame, split_bytes: int = SPLIT_BYTES, strict: bool = True
) -> DataFrame:
    """Read the records of the files that ``archives`` lists by ``path`` and ``length``.

    Returns each record's path, offset, type, IDs, ``url``, header ``fields``, ``payload`` and a
    digest computed from that payload. The payload and digest are null for revisits; see
    ``resolve_revisits``. Payloads are not shuffled.

    A corrupt or truncated record fails the job. If ``strict`` is false, reading of that file stops
    instead, with a final row of type ``damaged``. A compressed file must have one gzip member per
    record.
    """
    archives = archives.withColumn("path", _qualified_path(archives.sparkSession))
    metrics = ObservedMetrics(
        archives.where("length > 0").selectExpr(
            "path", f"ceil(length / {split_bytes}) AS splits"
        ),
        total="sum(splits)",
        longest="max(splits)",
    )
    files = materialize(metrics.frame)
    total_splits, max_splits_per_file = metrics.totals().values()
    num_partitions = max(
        min(total_splits, get_shuffle_partitions(archives.sparkSession)),
        total_splits // _SPLITS_PER_TASK,
        1,
    )

    offsets_expr = (
        f"explode(sequence(0, (splits - 1) * {split_bytes}, {split_bytes})) AS offset"
    )
    splits = files.selectExpr("path", offsets_expr).repartition(num_partitions)
    links = splits.mapInArrow(
        lambda batches: _links(batches, split_bytes),
        "path string, offset long, exit long",
    )
    exit_offsets = _find_reachable_links(
        materialize(links), max_splits_per_file
    ).selectExpr("path", "exit AS offset")
    start_offsets = (
        files.selectExpr("path", "0L AS offset")
        .union(exit_offsets)
        .repartition(num_partitions)
    )
    arrow_type = to_arrow_type(StructType.fromDDL(_RECORD_SCHEMA))
    return start_offsets.mapInArrow(
        lambda batches: _to_record_batches(
            _rows(batches, split_bytes, strict), arrow_type
        ),
        _RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its target record and add that page ID as ``refers_to``.

    The columns may be the payload or anything derived from it. They are null if the target record
    is missing.
    """
    records = materialize(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit)
    non_revisits = records.where(~is_revisit)
    referenced_ids = broadcast_if_small(revisits.select("refers_to_id").distinct())
    targets = non_revisits.selectExpr(
        "record_id AS refers_to_id", "page_id AS refers_to", *columns
    )
    targets = targets.join(referenced_ids, "refers_to_id", "left_semi").dropDuplicates(
        ["refers_to_id"]
    )
    resolved = revisits.drop(*columns).join(
        broadcast_if_small(targets), "refers_to_id", "left"
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _qualified_path(spark: SparkSession) -> Column:
    """Qualify ``path`` with the cluster's default file system, which tasks cannot look up."""
    root, working_dir = (
        Location(spark, base_path).qualified().rstrip("/") for base_path in "/."
    )
    path = F.col("path")
    prefix = F.when(path.rlike(r"^[a-z][\w+.-]*:"), "").when(path.startswith("/"), root)
    return F.concat(prefix.otherwise(f"{working_dir}/"), path)


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_page_id: int | None,
    crawl_uri: str,
    warc_date: str,
) -> tuple[dict[str, object], bytes]:
    digest = payload_digest(payload)
    is_revisit = original_page_id is not None

    def build_record_id(page_key: int | str | None) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{crawl_uri}#{page_key!r}/{digest}')}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(url if page_id is None else page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(original_page_id) if is_revisit else None,
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    header_prefix = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
    http_header = f"{header_prefix}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return fields, http_header if is_revisit else http_header + payload


def _open_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[tuple[str, int, int, int, Split]]:
    """Yield ``(path, offset, split_end, file_size, split)`` for each row of path and offset."""
    for batch in batches:
        for path, offset in zip(*batch.to_pydict().values()):
            filesystem, fs_path = resolve(path)
            with filesystem.open_input_file(fs_path) as file:
                split_end = min((offset // split_bytes + 1) * split_bytes, file.size())
                yield path, offset, split_end, file.size(), Split(
                    file, offset, split_end, fs_path.endswith(".gz")
                )


def _links(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate records with the ``exit`` offset at which their chain enters a later split.

    Pointer jumping within a split needs no shuffle, so it is done here. Chains that terminate
    within the split are dropped.
    """
    for path, _, split_end, file_size, split in _open_splits(batches, split_bytes):
        offsets, successors = (
            np.array([*split.candidates()], dtype=np.int64).reshape(-1, 2).T
        )
        next_indices = np.minimum(
            np.searchsorted(offsets, successors), len(offsets) - 1
        )
        tail_indices = np.where(
            offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
        )
        for _ in range(len(offsets).bit_length()):
            tail_indices = tail_indices[tail_indices]
        exit_offsets = successors[tail_indices]
        crosses_split = (split_end <= exit_offsets) & (exit_offsets < file_size)
        paths = pa.repeat(path, np.count_nonzero(crosses_split))
        yield pa.record_batch(
            {
                "path": paths,
                "offset": offsets[crosses_split],
                "exit": exit_offsets[crosses_split],
            }
        )


def _find_reachable_links(links: DataFrame, max_chain_length: int) -> DataFrame:
    """Return the cross-split links that are reachable from the start of their file.

    Each pointer-jumping iteration marks the targets of reached links, then doubles every jump.
    """
    link_targets = broadcast_if_small(
        links.selectExpr("path", "exit AS offset").distinct()
    )
    join_keys = ["path", "offset"]
    iteration_table = create_iteration_table(links.sparkSession)
    nodes = links.where("offset = 0").unionByName(
        links.join(link_targets, join_keys, "left_semi")
    )
    nodes = nodes.withColumns({"jump": F.col("exit"), "reached": F.col("offset") == 0})
    for _ in range(max(max_chain_length - 2, 0).bit_length()):
        reached_targets = nodes.where("reached").selectExpr(
            "path", "jump AS offset", "true AS marked"
        )
        next_jumps = nodes.selectExpr("path", "offset AS jump", "jump AS doubled")
        nodes = iteration_table.write(
            nodes.join(reached_targets, join_keys, "left")
            .join(next_jumps, ["path", "jump"], "left")
            .selectExpr(
                *join_keys,
                "exit",
                "doubled AS jump",
                "reached OR marked IS TRUE AS reached",
            )
        )
        iteration_table.retire(keep=1)
    return nodes.where("reached")


def _rows(
    batches: Iterator[pa.RecordBatch], split_bytes: int, strict: bool
) -> Iterator[dict]:
    """Yield one row per record, reading from each verified offset to the end of its split."""
    for path, offset, split_end, _, split in _open_splits(batches, split_bytes):
        while offset < split_end and (parsed := split.record(offset)):
            yield {"path": path, "offset": offset, **_record_to_row(parsed[0])}
            offset = parsed[1]
        if offset < split_end:
            if strict:
                raise ValueError(f"{path} has no whole record at byte {offset}.")
            yield {"path": path, "offset": offset, "record_type": "damaged"}


def _record_to_row(record: Record) -> dict:
    get_field = record.fields.get
    payload = None if get_field("warc-type") == "revisit" else record.payload
    return {
        "record_type": get_field("warc-type"),
        "record_id": get_field("warc-record-id"),
        "refers_to_id": get_field("warc-refers-to"),
        "url": get_field("warc-target-uri"),
        "page_id": _parse_long(get_field(PAGE_ID_FIELD.lower(), "")),
        "fields": record.fields,
        "payload": payload,
        "payload_digest": None if payload is None else payload_digest(payload),
    }


def _parse_long(text: str) -> int | None:
    is_valid_long = (
        re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_valid_long else None


def _to_record_batches(
    rows: Iterator[dict], arrow_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("payload") or b"") + 1024
        if batch_bytes >= _OUTPUT_BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(batch, arrow_type))
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_struct_array(pa.array(batch, arrow_type))
