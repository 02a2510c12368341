"""Principal components and correlations of a ``features`` array. Results refer to the unscaled features."""

import threading
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.ml.feature import PCA, ElementwiseProduct, PCAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.numeric import squared_distance
from shelfwatch.operators.features import VECTOR
from shelfwatch.operators.ingest import N_FEATURES
from shelfwatch.session import run_concurrently, create_small_df

N_COMPONENTS = 16
PROJECTED = "projected"

# Without native LAPACK, concurrent decompositions in the JVM can fail to converge.
_fit_lock = threading.Lock()


@dataclass(frozen=True)
class _SlotSummary:
    """Per-feature mean and sample variance. Constant features have a variance of exactly 0."""

    mean: np.ndarray
    variance: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame) -> "_SlotSummary":
        stats = vectors.select(
            Summarizer.metrics("mean", "variance", "min", "max").summary(F.col(VECTOR))
        ).first()[0]
        is_nonconstant = stats["min"].toArray() < stats["max"].toArray()
        return cls(
            stats["mean"].toArray(), stats["variance"].toArray() * is_nonconstant
        )


def can_compute_covariance(df: DataFrame) -> bool:
    """Return whether ``df`` has at least two rows, the minimum for a sample covariance."""
    return len(df.select().take(2)) == 2


def pca_fit(vectors: DataFrame, k: int = N_COMPONENTS) -> PCAModel:
    """Fit a model that adds ``projected``, the uncentred projection of ``vector`` onto the top ``k`` components."""
    with _fit_lock:
        return PCA(k=k, inputCol=VECTOR, outputCol=PROJECTED).fit(vectors)


def pca_components(sites: DataFrame, k: int = N_COMPONENTS) -> DataFrame:
    """Return the eigenvalue, explained variance ratio and unit eigenvector of each of the top ``k`` components."""
    rows = []
    if can_compute_covariance(sites):
        model, summary = _fit_with_summary(sites, k)
        total_var = float(summary.variance.sum())
        for component, (ratio, loadings) in enumerate(
            zip(model.explainedVariance, model.pc.toArray().T), start=1
        ):
            rows.append(
                (
                    component,
                    ratio * total_var if total_var else 0.0,
                    ratio if total_var else None,
                    loadings,
                )
            )
    schema = (
        "component int, variance double, explained_share double, loadings array<double>"
    )
    return create_small_df(sites.sparkSession, rows, schema)


def pca_project(sites: DataFrame, k: int = N_COMPONENTS) -> DataFrame:
    """Fit PCA on ``sites`` and add their uncentred projections as the array column ``pca_features``."""
    if not can_compute_covariance(sites):
        return sites.withColumn("pca_features", F.col("features")).filter(F.lit(False))
    vectors = _with_vector_column(sites)
    projected = pca_fit(vectors, k).transform(vectors)
    return projected.select(
        *sites.columns, vector_to_array(PROJECTED).alias("pca_features")
    )


def pca_residuals(sites: DataFrame, k: int = N_COMPONENTS) -> DataFrame:
    """Add each site's squared distance from the mean (``total``) and squared reconstruction error (``residual``)."""
    if not can_compute_covariance(sites):
        return sites.withColumns({"total": F.lit(0.0), "residual": F.lit(0.0)}).filter(
            F.lit(False)
        )
    model, summary = _fit_with_summary(sites, k)
    projected = model.transform(_with_vector_column(sites)).withColumn(
        "kept", vector_to_array(PROJECTED)
    )
    residual = F.col("total") - squared_distance(
        "kept", summary.mean @ model.pc.toArray()
    )
    return (
        projected.withColumn("total", squared_distance("features", summary.mean))
        .withColumn("residual", F.greatest(residual, F.lit(0.0)))
        .select(*sites.columns, "total", "residual")
    )


def feature_correlations(sites: DataFrame, width: int = N_FEATURES) -> DataFrame:
    """Return the sample covariance and Pearson correlation of each feature pair, or null where undefined."""
    pair_stats = {pair: (None, None) for pair in combinations(range(width), 2)}
    if can_compute_covariance(sites):
        vectors = _with_vector_column(sites)
        stddev = np.sqrt(_SlotSummary.of(vectors).variance)
        # MLlib treats a variance below 1e-12 as zero, so scale the features to unit variance.
        scale = 1 / np.where(stddev > 0, stddev, 1.0)
        scaled = ElementwiseProduct(
            scalingVec=scale, inputCol=VECTOR, outputCol="scaled"
        ).transform(vectors)
        pearson = Correlation.corr(scaled, "scaled").first()[0].toArray()
        for a, b in pair_stats:
            stddev_product = stddev[a] * stddev[b]
            pair_stats[a, b] = (
                (pearson[a, b] * stddev_product, pearson[a, b])
                if stddev_product
                else (0.0, None)
            )
    rows = [(*pair, *values) for pair, values in pair_stats.items()]
    return create_small_df(
        sites.sparkSession,
        rows,
        "slot_a int, slot_b int, covariance double, correlation double",
    )


def _with_vector_column(sites: DataFrame) -> DataFrame:
    return sites.withColumn(VECTOR, array_to_vector("features"))


def _fit_with_summary(sites: DataFrame, k: int) -> list:
    vectors = _with_vector_column(sites)
    return run_concurrently(
        sites.sparkSession,
        [lambda: pca_fit(vectors, k), lambda: _SlotSummary.of(vectors)],
    )
