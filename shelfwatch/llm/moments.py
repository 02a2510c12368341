"""Compute means and covariances over all rows using per-batch Gram matrices and one small aggregation."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.tasks import Batches, map_batches


class Moments(NamedTuple):
    """Mean and population covariance of ``count`` samples. Both are zero if there are no samples."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


def moments_by_group(
    df: DataFrame,
    extract_features: Callable[[pa.RecordBatch], np.ndarray],
    width: int,
    n_groups: int,
) -> list[Moments]:
    """Compute moments for each zero-based ``group`` value. ``extract_features`` converts a batch to a matrix."""
    shape = n_groups, width + 1, width + 1

    def accumulate_gram_matrices(batches: Batches) -> Batches:
        sums = np.zeros(shape)
        for batch in batches:
            # Prepend a column of ones so that the Gram matrix also holds the row count and the feature sums.
            features = np.insert(extract_features(batch), 0, 1.0, axis=1)
            groups = batch["group"].to_numpy()
            for group in range(n_groups):
                group_features = features[groups == group]
                sums[group] += group_features.T @ group_features
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "total": sums.ravel()[cells]})

    cell_totals = (
        map_batches(df, accumulate_gram_matrices, "cell bigint, total double")
        .groupBy("cell")
        .agg(F.sum("total"))
        .toArrow()
    )
    gram_matrices = np.zeros(shape)
    gram_matrices.flat[cell_totals[0].to_numpy()] = cell_totals[1].to_numpy()
    return [_moments_from_products(gram) for gram in gram_matrices]


def _moments_from_products(gram: np.ndarray) -> Moments:
    count = round(gram[0, 0])
    mean = gram[0, 1:] / max(count, 1)
    second_moment = gram[1:, 1:] / max(count, 1)
    return Moments(count, mean, second_moment - np.outer(mean, mean))
