"""Content-addressed result cache, keyed by text digest to avoid reprocessing the same text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.tables import checkpoint
from tickloom.operators.groups import max_broadcast_rows
from tickloom.sources.files import Location
from tickloom.sources.store import create_empty_dataframe


def content_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a non-null text."""
    # Make the result non-nullable so that joins do not recompute it in a pushed-down null filter.
    return F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b""))


@dataclass(frozen=True)
class ContentStore:
    """An append-only Parquet table whose rows are each valid independently.

    A partially failed append cannot corrupt the table, but a retry may write duplicate rows, which
    readers must handle. Concurrent appends are not supported.
    """

    path: str
    schema: str

    def read(self, spark: SparkSession) -> DataFrame:
        if not Location(spark, self.path).exists():
            return create_empty_dataframe(spark, self.schema)
        return spark.read.schema(self.schema).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)


def join_text_by_digest(digests_df: DataFrame, texts_df: DataFrame) -> DataFrame | None:
    """Join ``text`` onto ``digests_df`` by ``digest``, or return None if ``digests_df`` is empty.

    Texts are deduplicated map-side before the shuffle. If the digests are few enough to broadcast,
    as in a daily run on a slowly changing corpus, a semi join drops unmatched texts first.
    """
    digests_df = checkpoint(digests_df)
    row_count = digests_df.count()
    if row_count == 0:
        return None
    if row_count <= max_broadcast_rows(digests_df.sparkSession):
        texts_df = texts_df.join(
            F.broadcast(digests_df.select("digest")), "digest", "semi"
        )
    return texts_df.dropDuplicates(["digest"]).join(digests_df, "digest")
