"""From raw documents to token ids: the five stages that prepare a training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is written as Parquet to the shared checkpoint directory and read back, so an executor
failure only recomputes part of one stage. All stages but the last return the ``documents`` columns.

Every stage handles empty tables, nulls in any column and texts of any length, and ignores columns
outside the ``documents`` schema.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.bpe import encode_documents
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.language import UNDETERMINED, identify_languages, train_language_model
from tickloom.llm.near_duplicates import drop_near_duplicates
from tickloom.llm.secrets import redact_findings, scan_secrets
from tickloom.llm.tables import (
    checkpoint_step,
    read_corpus_table,
    read_with_min_parallelism,
)
from tickloom.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose predicted language has a score of at least 0.5.

    The model is trained on the labelled documents, so the result is empty if there are no labels.
    Texts that are null or contain no letters are dropped, and missing labels are filled with the
    prediction. Duplicate rows are either all kept or all dropped.
    """
    predictions_df = identify_languages(
        docs.select(DOCUMENT_COLUMNS), train_language_model(docs)
    )
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    labelled_df = predictions_df.filter(is_known_language).withColumn(
        "lang", F.coalesce("lang", "lang_pred")
    )
    return labelled_df.select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Duplicate rows collapse to one. Documents without words match nothing and are kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with an item in the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    contamination_df = find_contamination(docs.select(DOCUMENT_COLUMNS), benchmark_df)
    return contamination_df.filter("n_hit = 0").select(DOCUMENT_COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder and update ``n_chars``.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged.
    """
    redacted_df = scan_secrets(docs.select(DOCUMENT_COLUMNS)).withColumn(
        "text", redact_findings()
    )
    n_chars = F.when(F.size("findings") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``n_tokens`` and packed ``token_ids``.

    Null and empty texts produce no tokens.
    """
    return encode_documents(docs.select(DOCUMENT_COLUMNS)).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_with_min_parallelism(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_step(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the table of token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
