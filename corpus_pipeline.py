"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its
output is checkpointed to Parquet and read back by the next stage, so no stage depends on the
executors of an earlier one. All stages but the last preserve their input columns. Every stage
accepts an empty table.

    python corpus_pipeline.py DATA_DIR OUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearframe.llm.bpe import encode_and_decode
from nearframe.llm.documents import temp_column_name, text_or_empty
from nearframe.llm.exact_dedup import drop_exact_duplicates
from nearframe.llm.jobs import load_corpus_vocabulary, read_corpus_table
from nearframe.llm.minhash import SimilarityConfig
from nearframe.llm.mixing import mix_sources
from nearframe.llm.near_dedup import drop_near_duplicates
from nearframe.llm.quality import drop_low_quality, train_quality_model
from nearframe.session import build_session, get_shared_dir
from nearframe.sources.files import CommitLog, Location, unique_name
from nearframe.sources.outputs import OutputTable
from nearframe.sources.tables import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the heuristic rules or by a tree model trained on ``labels``.

    Null and empty texts are dropped too. Texts are never truncated, and duplicate rows get the
    same result. Other columns pass through unchanged.
    """
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the smallest id and one copy of any duplicate row.

    Rows with a null id are kept. Null text is treated as empty, and texts are never truncated.
    Other columns pass through unchanged.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% shingle similarity), keeping the smallest id in each cluster.

    Duplicate rows are reduced to one. Rows with a null id, null text or no words are kept. Texts
    are never truncated. Other columns pass through unchanged.
    """
    return drop_near_duplicates(docs, SimilarityConfig(percent=80, width=5))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, weighted by the square root of its size.

    Rows are not modified, regardless of their text or columns, so upsampled copies share an id.
    Duplicate input rows each get the same number of copies.
    """
    return mix_sources(docs, annotate=False)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's full text with its ``token_ids``; null or empty text yields no tokens.

    Also adds the token count ``n_tokens`` and the round-trip check ``decodes_to_text``. These three
    overwrite input columns of the same names; all other columns pass through unchanged.
    """
    decoded_col = temp_column_name(docs, "decoded")
    encoded_df = encode_and_decode(docs, load_corpus_vocabulary(spark), decoded_col)
    return encoded_df.withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "decodes_to_text": F.col(decoded_col) == text_or_empty(),
        }
    ).drop("text", decoded_col)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the ``STAGES`` to the ``documents`` table.

    Rerunning with the same ``out_dir`` skips completed stages, and fails if the inputs changed.
    """
    output_root = Location(
        spark, out_dir or f"{get_shared_dir(spark)}/corpus/{unique_name()}"
    )
    if out_dir:
        _check_or_record_inputs(output_root, sf_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output = OutputTable(output_root / name)
        docs = output.read_latest() or output.write(stage(spark, docs, sf_dir))
    return docs


def _check_or_record_inputs(output_root: Location, sf_dir: str) -> None:
    """Record the input table fingerprints on the first run, and verify them on later runs."""
    tables = "documents", "labels"
    fingerprints = {
        name: Location(output_root.spark, table_path(sf_dir, name)).stamp()
        for name in tables
    }
    commit_log = CommitLog(output_root / "inputs")
    recorded = commit_log.read_newer()
    if recorded is None:
        commit_log.publish(fingerprints)
    elif recorded != fingerprints:
        raise ValueError(
            f"{output_root.path} holds the stages of other tables; choose a new folder."
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds the tables documents and labels"
    )
    parser.add_argument("out_dir", help="the folder that gets one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir).show()
