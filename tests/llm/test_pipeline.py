"""Test the corpus pipeline on synthetic documents, with one case targeting each stage."""

from random import Random

import pytest

import corpus_pipeline
from shelfwatch.session import create_small_df
from shelfwatch.sources.scratch import materialize
from shelfwatch.sources.tables import table_path
from tests.llm.corpus import debris, prose, with_conflicting_columns
from tests.support import sorted_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LEAKED_TEXT = prose(Random(17), 25)


def make_documents_df(spark, texts):
    return create_small_df(
        spark,
        [
            (doc_id, text, "xx", None, text and len(text) or None)
            for doc_id, text in texts
        ],
        DOCUMENTS_SCHEMA,
    )


def write_tables(spark, data_dir, texts, labels):
    tables = {
        "documents": make_documents_df(spark, texts),
        "labels": create_small_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_small_df(
            spark, [(1, LEAKED_TEXT)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(data_dir), name))
    return str(data_dir)


def test_applies_every_stage_and_preserves_clean_documents(
    spark, piece_model, tmp_path
):
    random = Random(18)
    clean_docs = {n: prose(random, random.randint(150, 400)) for n in range(60)}
    duplicate_passage = " ".join(clean_docs[3].split()[20:80])
    unique_text = prose(random, 200)
    dirty_docs = {
        100: clean_docs[1],
        101: clean_docs[2] + " One more.",
        102: f"{duplicate_passage}\n{unique_text}",
        103: f"{prose(random, 200)} {LEAKED_TEXT}",
    }
    dirty_docs |= {104: " ".join(clean_docs[4].split()[:99])} | {
        n: debris(random, 200) for n in range(200, 230)
    }
    labels = [(n, 1) for n in range(40)] + [(n, 0) for n in range(200, 220)]
    encoded_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, (clean_docs | dirty_docs).items(), labels)
    )
    processor = piece_model.processor()
    assert sorted(
        (row.doc_id, processor.decode(row.ids)) for row in encoded_df.collect()
    ) == [*clean_docs.items(), (102, unique_text)]


@pytest.mark.parametrize(
    ("texts", "left"),
    [
        ([], []),
        (
            [
                (1, None),
                (2, ""),
                (None, "no id"),
                (3, "twice"),
                (3, "twice"),
                (4, "x" * 100_000),
            ],
            [None, 1, 2, 3, 4],
        ),
    ],
    ids=["empty", "odd"],
)
def test_edge_case_rows_and_extra_columns_pass_through_every_stage(
    spark, tmp_path, texts, left
):
    data_dir = write_tables(spark, tmp_path, [], [])
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts),
        "score",
        "n_words",
        "n_removed",
        "spans",
        "rest",
        "ids",
    )
    expected_dtypes = docs_df.dtypes
    expected_rows = set(sorted_tuples(docs_df))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert (
            docs_df.dtypes == expected_dtypes
            and set(sorted_tuples(docs_df)) == expected_rows
        )
    assert sorted_tuples(
        corpus_pipeline.encode_pieces(spark, docs_df, data_dir).select("doc_id")
    ) == [(doc_id,) for doc_id in left]
