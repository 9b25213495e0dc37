"""Jobs that run each corpus operator over a directory of tables.

The input tables are ``documents``, their ``labels``, raw ``pages``, ``conversations``, and a
``benchmark`` of texts that a model should perform well on.

The jobs summarize each row with counts and digests so that two runs can be compared cheaply. Call
the operators directly to get the texts, spans, tokens and files themselves.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearframe.llm import bpe, warc
from nearframe.llm.chat import format_chats, parse_chats
from nearframe.llm.collocations import mine_collocations
from nearframe.llm.exact_dedup import find_exact_duplicates
from nearframe.llm.licenses import scan_licenses
from nearframe.llm.minhash import SimilarityConfig
from nearframe.llm.mixing import mix_sources
from nearframe.llm.near_dedup import find_near_duplicates
from nearframe.llm.pii import CORE_RECOGNIZERS, detect_pii, redact_pii
from nearframe.llm.quality import score_quality, train_quality_model
from nearframe.llm.resampling import sample_documents, fit_importance_model
from nearframe.llm.sharding import build_shard_manifest
from nearframe.llm.toxicity import score_toxicity, train_toxicity_model
from nearframe.llm.transducer import Vocabulary
from nearframe.session import get_shared_dir
from nearframe.sources.files import unique_name
from nearframe.sources.tables import table_path

# Notice phrases whose occurrences are counted in the license report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's record metadata.

    Size and digest refer to the full payload. Revisit records inherit them from the response
    record they refer to.
    """
    archive_dir = out_dir or f"{get_shared_dir(spark)}/archives/{unique_name()}"
    archives = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir
    )
    records = warc.read_archives(archives).withColumn(
        "payload_bytes", F.length("payload")
    )
    metadata_df = records.drop("payload", "fields", "url", "path", "offset")
    return warc.resolve_revisits(
        metadata_df, "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "bigint(payload_bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and its rule-based and tree-model quality results."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    result_cols = "base_failed", "kept", "quality_score"
    return score_quality(docs, model).select("doc_id", *count_cols, *result_cols)


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% or higher Jaccard similarity of 5-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``; count and hash those of core kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        fields = "kind", "start", "end"
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        )
        return F.array_join(formatted, ",")

    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    return detect_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def redact_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its PII replaced by placeholders such as ``[EMAIL]``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    redacted_df = redact_pii(docs.selectExpr("doc_id", "text", "text AS original"))
    return redacted_df.selectExpr("doc_id", "text", "NOT text <=> original AS redacted")


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the corpus, weighting each source by the square root of its size."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def shard_corpus(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a slot in shards of nearly equal byte size, with a text checksum.

    ``law`` names the quantity being balanced. ``grown_shard`` is null because adding a shard moves
    every shard boundary.
    """
    return build_shard_manifest(
        read_corpus_table(spark, data_dir, "documents"), shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalization."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def report_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and the word positions of its ``BASE_PHRASES`` matches."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["word"]).alias("first_word"),
        F.array_max(base_notices["word"]).alias("last_word"),
        format_labels(base_notices["label"]).alias("base_labels"),
        format_labels(F.concat(base_notices["label"], "licenses")).alias("labels"),
        "score",
        "permitted",
    )


def judge_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with 20% of the labels ``held_out`` for testing."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_corpus_table(spark, data_dir, "labels")
    model = train_toxicity_model(docs, labels.filter(~is_held_out))
    scored_df = score_toxicity(docs, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "n_hits"
    )


def tokenize_corpus(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, and hash its token IDs and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode_and_decode(docs, load_corpus_vocabulary(spark, tokenizer)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.expr(
            "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def report_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among phrases with at least 100 occurrences.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its
    lowest-scoring split, and ``n`` is the total word count.
    """
    count_exprs = (
        "occurrences AS a",
        "left_count AS l",
        "right_count AS r",
        "total_words AS n",
    )
    collocations = mine_collocations(read_corpus_table(spark, data_dir, "documents"))
    return collocations.selectExpr(
        "lang", "rank", "phrase", *count_exprs, "score", "passage_words"
    )


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation for training, parse it back, and summarize the result."""
    return summarize_chats(read_corpus_table(spark, data_dir, "conversations"))


def resample_towards_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to the benchmark and importance-sample 25% of them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_importance_model(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return sample_documents(docs, model).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def summarize_chats(turns: DataFrame) -> DataFrame:
    """Return each conversation's verdict and the sizes and digests of its turns and loss text.

    A digest needs its entire input, so multi-part conversations are reassembled before hashing.
    """
    serialized_turns = (
        r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    )
    parts_df = parse_chats(format_chats(turns)).selectExpr(
        "*",
        f"array_join({serialized_turns}, '') AS spoken",
        "array_join(learnt, '') AS masked",
    )

    def hash_parts(name: str) -> Column:
        part_sql = f"struct(part, IF(n_parts = 1, sha2({name}, 256), {name}) AS share)"
        concat_sql = f"array_join(sort_array(collect_list({part_sql})).share, '')"
        return F.expr(f"IF(max(n_parts) = 1, {concat_sql}, sha2({concat_sql}, 256))")

    return parts_df.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        hash_parts("spoken").alias("turns_sha256"),
        F.sum(F.length("masked")).alias("loss_chars"),
        hash_parts("masked").alias("loss_sha256"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.max("verdict").alias("verdict"),
    )


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table with all of its columns."""
    return spark.read.parquet(table_path(folder, name))


def load_corpus_vocabulary(
    spark: SparkSession, tokenizer: str | None = None
) -> Vocabulary:
    """The given tokenizer file, or else ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``."""
    if tokenizer is None:
        folder = os.environ["TOKENIZER_DIR"]
        folder = folder if ":/" in folder else f"file://{os.path.abspath(folder)}"
        tokenizer = f"{folder}/byte_bpe_50k.json"
    return bpe.load_vocabulary(spark, tokenizer)
