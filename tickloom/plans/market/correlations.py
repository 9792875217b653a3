"""Find and group symbols with correlated one-minute returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.components import find_component_roots
from tickloom.operators.correlation import find_correlated_pairs
from tickloom.operators.resampling import minute_returns
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import archived_ticks


def find_correlated_symbols(
    ticks: DataFrame, min_overlap: int = 20, min_correlation: float = 0.5
) -> DataFrame:
    """Return symbol pairs whose returns have a strong positive or negative correlation."""
    return find_correlated_pairs(
        minute_returns(ticks), min_shared=min_overlap, min_strength=min_correlation
    )


def symbol_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all symbol pairs whose one-minute returns are positively or negatively correlated."""
    return find_correlated_symbols(archived_ticks(spark, data_dir))


def group_symbols(
    ticks: DataFrame, min_overlap: int = 20, min_correlation: float = 0.5
) -> DataFrame:
    """Group positively correlated symbols into connected components, each named after its first symbol."""
    pairs = find_correlated_symbols(ticks, min_overlap, min_correlation).filter(
        "correlation > 0"
    )
    edges = materialize(pairs.selectExpr("symbol_a AS low", "symbol_b AS high"))
    degrees = (
        edges.selectExpr("explode(array(low, high)) AS symbol")
        .groupBy("symbol")
        .count()
    )
    roots = find_component_roots(edges).withColumnRenamed("node", "symbol")
    non_root_counts = roots.groupBy(F.col("root").alias("group_symbol")).agg(
        F.count("*").alias("others")
    )
    return (
        ticks.select("symbol")
        .distinct()
        .join(degrees, "symbol", "left")
        .join(roots, "symbol", "left")
        .withColumn("group_symbol", F.coalesce("root", "symbol"))
        .join(non_root_counts, "group_symbol", "left")
        .selectExpr(
            "symbol",
            "group_symbol",
            "nvl(others, 0) + 1 AS group_size",
            "nvl(count, 0) AS link_count",
        )
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols linked by correlated returns, so that their alerts can be consolidated."""
    return group_symbols(archived_ticks(spark, data_dir))
