"""Clustering, PCA and anomaly detection on multi-horizon z-score vectors."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.scores import clamp
from tickloom.functions.times import timestamp_literal
from tickloom.horizons import STANDARD_LABELS
from tickloom.operators.covariance import (
    Covariance,
    centred_weighted_sum,
    covariance_summary,
    fit_covariance,
    is_invertible,
)
from tickloom.plans.models.split import TRAIN_BEFORE
from tickloom.session import ship_code_with_tasks
from tickloom.sources.documents import pivot_latest_scores
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import read_table

# The 99.9th percentile of chi-squared with six degrees of freedom, one per horizon.
ANOMALY_DISTANCE_SQ = 22.46

_MOST_PASSES = 1_000


def build_score_vectors(
    documents: DataFrame, labels: Sequence[str] = STANDARD_LABELS
) -> DataFrame:
    """Pivot the latest scores to ``z_<label>`` per symbol and time, dropping incomplete rows."""
    return pivot_latest_scores(documents, labels).dropna()


def _read_score_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_score_vectors(read_table(spark, data_dir, "zscore_documents"))


def _score_columns(vectors: DataFrame) -> list[str]:
    return [name for name in vectors.columns if name.startswith("z_")]


def cluster_regimes(
    vectors: DataFrame, num_regimes: int = 5, score_limit: float = 5.0, seed: int = 1
) -> DataFrame:
    """Return each vector's k-means ``regime`` (numbered largest first) and centroid distance."""
    score_cols = _score_columns(vectors)
    clamped = materialize(
        vectors.withColumns(
            {z: clamp(z, -score_limit, score_limit) for z in score_cols}
        )
    )
    if clamped.isEmpty():
        return clamped.selectExpr(
            "symbol", "event_time", "0 AS regime", "0D AS distance"
        )

    kmeans = KMeans(k=num_regimes, seed=seed, maxIter=_MOST_PASSES + 1, tol=5e-3)
    model = kmeans.fit(
        clamped.select(array_to_vector(F.array(*score_cols)).alias("features"))
    )
    if model.summary.numIter > _MOST_PASSES:
        raise ArithmeticError(
            f"the regimes have not settled after {_MOST_PASSES} passes"
        )
    assigned = clamped.withColumn(
        "cluster", _nearest_centre(score_cols, model.clusterCenters())
    )
    centroids = assigned.groupBy("cluster").agg(
        F.count("*").alias("size"),
        *(F.avg(name).alias(f"mean_{name}") for name in score_cols),
    )
    size_rank = F.row_number().over(Window.orderBy(F.desc("size"), "cluster")) - 1
    distance_sq = " + ".join(f"pow({name} - mean_{name}, 2)" for name in score_cols)
    # Safe to broadcast: one row per regime.
    ranked_centroids = F.broadcast(centroids.withColumn("regime", size_rank))
    return assigned.join(ranked_centroids, "cluster").selectExpr(
        "symbol", "event_time", "regime", f"sqrt({distance_sq}) AS distance"
    )


def _nearest_centre(columns: Sequence[str], centroids: Sequence[np.ndarray]) -> Column:
    """Return the nearest centroid's index, using Spark codegen instead of the model's UDF."""
    candidates = []
    for index, centroid in enumerate(centroids):
        squared_diffs = (
            f"pow({name} - {mean!r}D, 2)"
            for name, mean in zip(columns, centroid.tolist())
        )
        candidates.append(
            f"struct({' + '.join(squared_diffs)} AS distance, {index} AS number)"
        )
    return F.expr(f"array_min(array({', '.join(candidates)})).number")


def zscore_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the score vectors into five market regimes, such as a brief dip in an uptrend."""
    return cluster_regimes(_read_score_vectors(spark, data_dir))


def principal_components(vectors: DataFrame) -> DataFrame:
    """Return the variance, explained variance ratio and loading per component and horizon."""
    score_cols = _score_columns(vectors)
    labels = [name.removeprefix("z_") for name in score_cols]
    n_features = len(score_cols)

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covariance = Covariance.from_summary(batch.to_pylist()[0])
            if covariance is None:
                continue
            variances, axes = np.linalg.eigh(covariance.matrix)
            variances = variances[::-1].clip(0)
            axes = axes.T[::-1]
            axes = (
                axes
                * np.sign(axes[np.arange(n_features), np.abs(axes).argmax(axis=1)])[
                    :, None
                ]
            )
            variance_ratios = variances / (variances.sum() or np.nan)
            yield pa.record_batch(
                {
                    "component": np.arange(1, n_features + 1, dtype=np.int32).repeat(
                        n_features
                    ),
                    "window_label": labels * n_features,
                    "component_variance": variances.repeat(n_features),
                    "variance_share": pa.array(
                        variance_ratios.repeat(n_features), from_pandas=True
                    ),
                    "loading": axes.ravel(),
                }
            )

    ship_code_with_tasks()
    return covariance_summary(vectors, score_cols).mapInArrow(
        decompose,
        "component int, window_label string, component_variance double, variance_share double,"
        " loading double",
    )


def zscore_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA to find the independent signals in the z-scores and the horizons that drive each."""
    return principal_components(_read_score_vectors(spark, data_dir))


def score_joint_anomalies(
    vectors: DataFrame,
    train_before: str = TRAIN_BEFORE,
    threshold: float = ANOMALY_DISTANCE_SQ,
    univariate_threshold: float = 3.0,
) -> DataFrame:
    """Score each test vector by its squared Mahalanobis distance from the training distribution.

    An anomaly is ``hidden`` if no individual z-score reaches ``univariate_threshold`` in magnitude.
    """
    score_cols = _score_columns(vectors)
    is_training = F.col("event_time") < timestamp_literal(train_before)
    baseline = fit_covariance(vectors.where(is_training), score_cols)
    if baseline is None or not is_invertible(baseline.matrix):
        distance_sq = F.lit(None).cast("double")
    else:
        whitening = np.linalg.inv(np.linalg.cholesky(baseline.matrix))
        distance_sq = sum(
            centred_weighted_sum(score_cols, baseline.means, row) ** 2
            for row in whitening
        )

    is_anomaly = F.col("distance_sq") > threshold
    all_below_threshold = F.greatest(*map(F.abs, score_cols)) < univariate_threshold
    return (
        vectors.where(~is_training)
        .withColumn("distance_sq", distance_sq)
        .select(
            "symbol",
            "event_time",
            "distance_sq",
            is_anomaly.alias("is_anomaly"),
            F.when(is_anomaly.isNotNull(), is_anomaly & all_below_threshold).alias(
                "hidden"
            ),
        )
    )


def joint_anomaly_scores(
    spark: SparkSession, data_dir: str, train_before: str = TRAIN_BEFORE
) -> DataFrame:
    """Fit the covariance across horizons and flag multivariate anomalies after the split."""
    return score_joint_anomalies(_read_score_vectors(spark, data_dir), train_before)
