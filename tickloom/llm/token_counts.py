"""Token counting with a cache keyed by content digest and tokenizer version.

A corpus is recounted whenever its data mix changes, but most of its texts stay the same. Each run
therefore joins its text digests to the cached counts, tokenizes each distinct cache miss once and
appends the result to the cache. A different vocabulary or library release changes the tokenizer
version, so cached counts never go stale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import CachedBroadcast, with_computed_columns
from tickloom.llm.codecs import ENCODING_SLICE_BYTES, Codec, load_codec
from tickloom.llm.content_store import ContentStore, content_digest, join_text_by_digest
from tickloom.llm.tables import checkpoint, null_to_empty
from tickloom.sources.scratch import resolve_output_folder

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def count_tokens(
    documents: DataFrame, tokenizer: str | None = None, cache_dir: str | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` with the UTF-8 size ``n_bytes`` and ``n_tokens`` of ``text``.

    ``cache_dir`` persists counts across runs and can be shared by several tokenizers. If it is
    omitted, the run uses a new, empty cache.

    All rows are returned, including those with a null or duplicate ``doc_id``. Null text is treated
    as empty, with zero bytes and zero tokens. Other columns are ignored.
    """
    spark = documents.sparkSession
    codec = load_codec(tokenizer)
    store = ContentStore(resolve_output_folder(spark, cache_dir), CACHE_SCHEMA)
    version = F.lit(codec.version())
    normalised_text = _normalise_text(null_to_empty(), codec)

    def read_cached_counts() -> DataFrame:
        return store.read(spark).filter(F.col("tokenizer") == version).drop("tokenizer")

    n_bytes = F.octet_length(null_to_empty()).cast("bigint").alias("n_bytes")
    contents = documents.select("doc_id", n_bytes, normalised_text.alias("text"))
    contents = contents.withColumn("digest", content_digest(F.col("text")))
    digests = checkpoint(contents.drop("text"))
    cache_misses = (
        digests.select("digest").distinct().join(read_cached_counts(), "digest", "anti")
    )
    uncached_texts = join_text_by_digest(
        cache_misses, contents.select("digest", "text")
    )
    if uncached_texts is not None:
        new_counts = _compute_token_counts(
            uncached_texts, CachedBroadcast(spark, codec)
        )
        store.append(
            new_counts.select(version.alias("tokenizer"), "digest", "n_tokens")
        )
    counts = read_cached_counts().distinct()
    return digests.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def _normalise_text(text: Column, codec: Codec) -> Column:
    """Normalise text without changing its token count, to improve the cache hit rate."""
    text = F.make_valid_utf8(text)
    if not codec.drops_white_space:
        return text
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def _compute_token_counts(texts: DataFrame, codec: CachedBroadcast[Codec]) -> DataFrame:
    return with_computed_columns(
        texts,
        "text",
        lambda batch: [codec.get().encode(batch).value_lengths()],
        "n_tokens bigint",
        ENCODING_SLICE_BYTES,
    )
