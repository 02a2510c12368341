"""Test corpus queries on the sample tables against reference SQL, the tokenizer, and holdout labels."""

import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwatch.llm import queries, queries_sql
from shelfwatch.llm.__main__ import main
from shelfwatch.sources.tables import table_path
from tests.support import assert_same_rows, frame, sorted_tuples

EXACT_QUERIES = {
    queries.embedding_duplicates: queries_sql.EMBEDDING_DUPLICATES,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.repeated_substrings: queries_sql.REPEATED_SUBSTRINGS,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.warc_round_trip: queries_sql.WARC_RECORDS,
    queries.near_duplicate_documents: queries_sql.NEAR_DUPLICATE_DOCUMENTS,
}


@pytest.fixture(scope="module")
def documents(sample_dir):
    return pd.read_parquet(table_path(sample_dir, "documents"))


@pytest.fixture(scope="module")
def token_ids(documents, piece_model):
    return piece_model.processor().encode(
        list(documents.text.fillna("")), add_bos=True, add_eos=True
    )


def crc32_buckets(doc_ids, num_buckets):
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % num_buckets for doc_id in doc_ids]
    )


@pytest.mark.parametrize("query", EXACT_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "pages", "embeddings"):
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(sample_dir, name)}'"
            )
        expected = conn.sql(EXACT_QUERIES[query]).to_arrow_table()
    result_df = query(spark, sample_dir)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result_df, expected)


def test_language_labels_holdout_accuracy(spark, sample_dir, documents):
    result = frame(queries.language_labels(spark, sample_dir)).merge(
        documents, on="doc_id"
    )
    assert len(result) == len(documents) and result.score.between(0, 1).all()
    assert (result.held_out == (crc32_buckets(result.doc_id, 4) == 2)).all()
    holdout = result[result.held_out].dropna(subset=["lang", "text"])
    assert (holdout.lang_pred == holdout.lang).mean() > 0.98


def test_quality_scores_holdout_accuracy(spark, sample_dir, documents):
    result = frame(queries.quality_scores(spark, sample_dir)).merge(
        documents, on="doc_id"
    )
    assert len(result) == len(documents) and result.score.between(0, 1).all()
    assert (result.held_out == (crc32_buckets(result.doc_id, 3) == 1)).all()
    labels = pd.read_parquet(table_path(sample_dir, "labels"))
    holdout = (
        result[result.held_out]
        .merge(labels, on="doc_id")
        .dropna(subset=["quality", "text"])
    )
    assert (holdout.predicted == holdout.quality).mean() > 0.98


def test_round_trip_digests_match_tokenizer(
    spark, sample_dir, documents, token_ids, piece_model
):
    texts = piece_model.processor().decode(token_ids)
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, ids, text in zip(documents.doc_id, token_ids, texts)
    ]
    assert sorted_tuples(queries.piece_round_trip(spark, sample_dir)) == sorted_tuples(
        expected
    )


def test_training_sequence_count_covers_all_tokens(spark, sample_dir, token_ids):
    result = frame(queries.training_shards(spark, sample_dir))
    assert sorted(result.slot) == sorted(result.sequence) == list(range(len(result)))
    assert 0 <= len(result) - sum(map(len, token_ids)) / 2048 < 2


def test_cli_writes_query_result(spark, sample_dir, documents, tmp_path):
    main(["quality_scores", "--data", sample_dir, "--write", f"{tmp_path}/scores"])
    assert spark.read.parquet(f"{tmp_path}/scores").count() == len(documents)
