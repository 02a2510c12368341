"""Tests for the shuffle, disk and memory usage of factor model training and search."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from shelfwatch.session import releasing_shuffles
from tests.support import frame


@pytest.fixture
def ratings(spark):
    """Generate ratings for 300 users, each rating three popular books and one long-tail book."""
    item_expr = "CASE WHEN id % 4 < 3 THEN id % 4 ELSE 10 + id % 97 END AS item_id"
    return spark.range(1_200, numPartitions=2).selectExpr(
        item_expr, "id div 4 AS user_id", "pmod(hash(id), 11) AS rating"
    )


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    first_context = releasing_shuffles(spark)
    first_context.__enter__()
    with releasing_shuffles(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "true"
    assert spark.conf.get(config_key) == "false"
