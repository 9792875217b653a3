"""Queries that run each operator on a full table in a data directory and return flat results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.bpe import encode_documents
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.language import identify_languages, train_language_model
from tickloom.llm.licenses import scan_licenses
from tickloom.llm.main_text import extract_main_text
from tickloom.llm.minhash import MinHashConfig
from tickloom.llm.near_duplicates import find_near_duplicates
from tickloom.llm.secrets import BASE_RULES, scan_secrets
from tickloom.llm.substrings import remove_repeated_passages
from tickloom.llm.tables import read_corpus_table, read_with_min_parallelism
from tickloom.llm.token_counts import count_tokens
from tickloom.llm.top_k import quantize, top_inner_products

CONTEXT_TOKENS = 2048


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over three-word shingles."""
    documents = read_with_min_parallelism(spark, data_dir, "documents")
    return find_near_duplicates(
        documents, MinHashConfig(shingle_words=3, similarity=0.85)
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-rule counts and digest."""

    def format_findings(findings: Column) -> Column:
        entries = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(entries, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_corpus_table(spark, data_dir, "documents"), ledger).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    documents = read_with_min_parallelism(spark, data_dir, "documents")
    return encode_documents(documents, tokenizer, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the 2,048-token context limit."""
    counts = count_tokens(
        read_with_min_parallelism(spark, data_dir, "documents"), tokenizer, cache
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and its notices as ``license:start:end`` word offsets."""
    spans = F.transform(
        "notices", lambda n: F.concat_ws(":", n["license"], n["start"], n["end"])
    )
    return scan_licenses(
        read_with_min_parallelism(spark, data_dir, "documents")
    ).select(
        "doc_id",
        F.size("notices").cast("bigint").alias("n_notices"),
        F.array_join(F.sort_array(F.array_distinct("notices.license")), ",").alias(
            "licenses"
        ),
        F.array_max("notices.containment").alias("containment"),
        F.array_join(spans, ",").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 10-gram overlap with the benchmark: matched words and items."""
    documents = read_with_min_parallelism(spark, data_dir, "documents")
    return find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = extract_main_text(read_with_min_parallelism(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% ``held_out`` split.

    Documents with a null id are in neither split: they are not trained on and their flag is null.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_with_min_parallelism(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = train_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.array_join("languages.lang", ",").alias("languages"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th embedding, quantized in steps of 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    queries = vectors.filter("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    return top_inner_products(queries, vectors, k=20)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows and hash the remaining text."""
    documents = read_with_min_parallelism(spark, data_dir, "documents")
    return remove_repeated_passages(documents, window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
