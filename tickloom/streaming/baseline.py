"""Score live ticks against each symbol's historical baseline, with no warm-up period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.moments import sample_stddev, moment_aggregates
from tickloom.functions.scores import zscore
from tickloom.operators.groups import broadcast_if_small
from tickloom.sources.messages import decode_ticks
from tickloom.sources.scratch import materialize, resolve_output_folder
from tickloom.sources.tables import SCHEMAS, get_table_path, filter_valid_ticks
from tickloom.sources.topics import FolderTopic, Topic, get_captured_topic
from tickloom.streaming.runtime import Run

_SCORED_SCHEMA = (
    "msg_offset bigint, symbol string, event_time timestamp, baseline_ticks bigint,"
    " zscore_price double"
)


def start_baseline_scores(
    spark: SparkSession, ticks: Topic, archive: str, scores: Topic, run: Run
) -> StreamingQuery:
    """Publish each valid tick's z-score against all archived prices for its symbol.

    The archive is aggregated once at startup rather than in every micro-batch.
    """
    history_df = filter_valid_ticks(
        spark.read.schema(SCHEMAS["price_ticks"]).parquet(archive)
    )
    baselines_df = materialize(
        history_df.groupBy("symbol").agg(*moment_aggregates("price"))
    )
    stddev = sample_stddev(F.col("n"), F.col("m2"))
    scored_df = (
        filter_valid_ticks(decode_ticks(run.read(spark, ticks)))
        .join(broadcast_if_small(baselines_df), "symbol", "left")
        .select(
            "msg_offset",
            "symbol",
            "event_time",
            F.expr("nvl(n, 0) AS baseline_ticks"),
            zscore("price", "mean", stddev).alias("zscore_price"),
        )
    )
    return run.publish(scored_df, scores)


def baseline_zscore_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the captured ticks against the archive and return the published rows."""
    output_dir = resolve_output_folder(spark, output)
    scores = FolderTopic(f"{output_dir}/scored_ticks", _SCORED_SCHEMA)
    ticks = get_captured_topic(data_dir, "tick_messages")
    archive_path = get_table_path(data_dir, "price_ticks")
    start_baseline_scores(spark, ticks, archive_path, scores, Run.backlog(output_dir))
    return scores.read(spark)
