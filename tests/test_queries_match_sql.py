"""Check every exact query against its reference SQL implementation."""

import pytest

from tests.exact_queries import EXACT_QUERIES
from tests.support import assert_matches_sql

pytestmark = pytest.mark.parametrize(
    "query", EXACT_QUERIES, ids=lambda query: query.__name__
)


def test_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, EXACT_QUERIES[query])


def test_on_edge_case_tables(spark, awkward_dir, as_if_large, query):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, EXACT_QUERIES[query])


def test_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, EXACT_QUERIES[query])
