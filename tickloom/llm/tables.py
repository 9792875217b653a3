"""Corpus table schemas and readers, plus the operators' shared join key and checkpoint helpers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.session import session_settings
from tickloom.sources.files import Location
from tickloom.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tickloom.sources.tables import spread, get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
DOCUMENT_KEY = "struct<id_hash: bigint, text_hash: bigint>"

_SMALL_TABLE_BYTES_PER_CORE = 1 << 24
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_with_min_parallelism(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table, repartitioning it if it is so small that its scan would leave cores idle."""
    df = read_corpus_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    location = Location(spark, get_table_path(data_dir, name))
    is_small = (
        len(df.inputFiles()) < cores
        and location.size() < cores * _SMALL_TABLE_BYTES_PER_CORE
    )
    return spread(df) if is_small else df


def null_to_empty(column: str = "text") -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(column, F.lit(""))


def document_key() -> Column:
    """Build a join key that identifies a document even if its ``doc_id`` is null or not unique.

    Unlike a hash of the text alone, it avoids skew when many documents have the same text.
    """
    # Use the exact type the key has when read back, so joins need no cast and no extra shuffle.
    return F.struct(F.xxhash64("doc_id"), F.xxhash64(null_to_empty())).cast(
        DOCUMENT_KEY
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and clean up upstream shuffle files.

    Per-key aggregates are also checkpointed before being joined back to their rows, because Spark
    applies its skew join optimization only if no aggregation shares the join's stage.
    """
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def checkpoint_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of ``step`` and delete the intermediate tables it created."""
    path = create_scratch_folder(spark, "stage").path
    with scratch_scope():
        df = step()
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
