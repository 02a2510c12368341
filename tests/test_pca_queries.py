"""Check the PCA queries against NumPy's eigendecomposition."""

from datetime import datetime

import numpy as np
import pytest

from shelfwatch.plans import sites
from shelfwatch.plans.inputs_sql import VALID_SITES_CTE
from tests.support import frame, sorted_tuples, write_tables

PCA_QUERIES = sites.pca_components, sites.pca_project, sites.pca_residuals


@pytest.fixture(scope="module")
def usable(tables):
    return tables.frame(f"WITH {VALID_SITES_CTE} SELECT * FROM sites ORDER BY site_id")


def compute_leading_components(features):
    variances, components = np.linalg.eigh(np.cov(features.T))
    return variances[::-1][:16], components[:, ::-1][:, :16]


def write_site_checks(tmp_path, vectors):
    checks = [
        (site_id, vector, None, datetime(2025, 1, 1))
        for site_id, vector in enumerate(vectors)
    ]
    return write_tables(tmp_path, site_checks=checks)


def test_components_are_the_leading_eigenvectors(spark, tables, usable):
    actual = frame(sites.pca_components(spark, tables.path)).sort_values("component")
    features = np.stack(usable.features)
    loadings = np.stack(actual.loadings)
    covariance, (variances, _) = np.cov(features.T), compute_leading_components(
        features
    )
    assert list(actual.component) == list(range(1, 17))
    np.testing.assert_allclose(actual.variance, variances)
    np.testing.assert_allclose(actual.explained_share, variances / covariance.trace())
    np.testing.assert_allclose(loadings @ loadings.T, np.eye(16), atol=1e-9)
    np.testing.assert_allclose(
        loadings @ covariance, variances[:, None] * loadings, atol=1e-9
    )


def test_projections_are_not_centred(spark, tables, usable):
    actual = frame(sites.pca_project(spark, tables.path)).sort_values("site_id")
    features = np.stack(usable.features)
    projected = np.stack(actual.pca_features)
    expected = features @ compute_leading_components(features)[1]
    assert list(actual.site_id) == list(usable.site_id)
    np.testing.assert_array_equal(actual.label, usable.label)
    np.testing.assert_allclose(
        projected * np.sign((projected * expected).sum(axis=0)), expected, atol=1e-7
    )


def test_residuals_equal_squared_reconstruction_error(spark, tables, usable):
    actual = frame(sites.pca_residuals(spark, tables.path)).sort_values("site_id")
    features = np.stack(usable.features)
    centred = features - features.mean(axis=0)
    components = compute_leading_components(features)[1]
    assert list(actual.site_id) == list(usable.site_id)
    np.testing.assert_allclose(actual.total, np.square(centred).sum(axis=1))
    np.testing.assert_allclose(
        actual.residual,
        np.square(centred - centred @ components @ components.T).sum(axis=1),
    )


@pytest.mark.parametrize("query", PCA_QUERIES, ids=lambda query: query.__name__)
def test_single_valid_site_returns_no_rows(spark, tmp_path, query):
    assert (
        sorted_tuples(
            query(spark, write_site_checks(tmp_path, [[1.0] * 30, [1.0] * 29]))
        )
        == []
    )


def test_identical_sites_have_zero_variance(spark, tmp_path):
    data_dir = write_site_checks(tmp_path, [[0.1] * 30] * 3)
    assert [
        row[1:3] for row in sorted_tuples(sites.pca_components(spark, data_dir))
    ] == [(0.0, None)] * 16
    assert frame(sites.pca_residuals(spark, data_dir)).residual.max() == pytest.approx(
        0, abs=1e-20
    )


def test_two_sites_have_one_component_with_nonzero_variance(spark, tmp_path):
    actual = frame(
        sites.pca_components(
            spark, write_site_checks(tmp_path, [[0.0] * 30, [2.0] + [0.0] * 29])
        )
    )
    np.testing.assert_allclose(
        actual.sort_values("component").variance, [2.0] + [0.0] * 15, atol=1e-12
    )
