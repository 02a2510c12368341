"""Document quality classifier using regularised quadratic discriminant analysis on text statistics.

Each class is modelled as a Gaussian over transformed statistics. Its covariance is shrunk towards the pooled covariance
and a scaled identity matrix (Friedman, 1989), then factored once. Scoring computes two Mahalanobis distances per text.

Training is a single aggregation of moments over all labelled rows, and scoring needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.arrays import flat, lists
from shelfwatch.llm.frames import stored, unpack_row, pack_row
from shelfwatch.llm.moments import Moments, moments_by_group
from shelfwatch.llm.tasks import make_nondeterministic_udf
from shelfwatch.llm.text_statistics import STATISTICS, text_statistics
from shelfwatch.sources.scratch import scratch_scope

# Added to every variance, so that a feature that was constant in training cannot dominate the score.
MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian, stored as its mean, the inverse Cholesky factor of its covariance, and log(peak density * prior)."""

    mean: np.ndarray
    whitening: np.ndarray
    log_peak: float

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> "ClassDensity":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor),
            float(np.log(prior) - np.log(factor.diagonal()).sum()),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        return (
            self.log_peak
            - np.square((features - self.mean) @ self.whitening.T).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    poor: ClassDensity
    good: ClassDensity

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return (1 + np.tanh(log_odds / 2)) / 2


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.75, shrinkage: float = 0.1
) -> QualityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    ``pooling`` and ``shrinkage`` weight the pooled covariance and the identity, respectively. Null ids and other label
    values are ignored. Labels are deduplicated but documents are not, and a document with both labels contributes to
    both classes. If either class has no examples, the model returns a constant score: the smoothed fraction of
    label 1, or 0.5 if there are no examples at all.
    """
    n_features = len(STATISTICS)

    def extract_features(texts: pa.Array) -> pa.Array:
        return lists(
            np.arange(len(texts) + 1) * n_features, text_statistics(texts).ravel()
        )

    doc_features = docs.select(
        "doc_id",
        make_nondeterministic_udf(docs.sparkSession, extract_features, "array<double>")(
            "text"
        ).alias("statistics"),
    )
    with scratch_scope():
        valid_labels = stored(
            labels.filter(F.col("quality").isin(0, 1))
            .select("doc_id", "quality")
            .distinct()
        )
        examples = doc_features.join(valid_labels, "doc_id").select(
            F.col("quality").alias("group"), "statistics"
        )
        class_moments = moments_by_group(
            examples,
            lambda batch: flat(batch["statistics"]).reshape(-1, n_features),
            n_features,
            2,
        )
    return fit_discriminant(*class_moments, pooling, shrinkage)


def fit_discriminant(
    negative: Moments, positive: Moments, pooling: float, shrinkage: float
) -> QualityModel:
    class_moments = (negative, positive)
    n_features = len(negative.mean)
    n_samples = negative.count + positive.count
    priors = [(moments.count + 1) / (n_samples + 2) for moments in class_moments]
    if not (negative.count and positive.count):
        return QualityModel(
            *(
                ClassDensity.of(np.zeros(n_features), np.eye(n_features), prior)
                for prior in priors
            )
        )

    pooled_covariance = (
        sum(moments.count * moments.covariance for moments in class_moments) / n_samples
    )
    # Scale the identity target by each feature's total variance across both classes.
    between_variance = (
        negative.count
        * positive.count
        / n_samples**2
        * np.square(positive.mean - negative.mean)
    )
    total_variance = pooled_covariance.diagonal() + between_variance + MIN_VARIANCE

    def fit_density(moments: Moments, prior: float) -> ClassDensity:
        covariance = (1 - pooling) * moments.covariance + pooling * pooled_covariance
        shrinkage_target = (
            np.diag(total_variance) * (covariance.diagonal() / total_variance).mean()
        )
        covariance = (
            (1 - shrinkage) * covariance
            + shrinkage * shrinkage_target
            + MIN_VARIANCE * np.eye(n_features)
        )
        return ClassDensity.of(moments.mean, covariance, prior)

    return QualityModel(*map(fit_density, class_moments, priors))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= 0.5``, else 0).

    Only ``text`` is read. A null text is scored as an empty string.
    """
    scored = docs.select(pack_row(), _score_column(docs, model))
    return unpack_row(
        scored, score=F.col("score"), predicted=(F.col("score") >= 0.5).cast("int")
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the rows for which ``score_quality`` predicts 1, leaving their columns unchanged."""
    return unpack_row(
        docs.select(pack_row(), _score_column(docs, model)).filter("score >= 0.5")
    )


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    score_udf = make_nondeterministic_udf(
        docs.sparkSession,
        lambda texts: pa.array(model.scores(text_statistics(texts))),
        "double",
    )
    return score_udf("text").alias("score")
