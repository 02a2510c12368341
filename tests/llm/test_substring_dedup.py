"""Test substring deduplication against a brute-force index of all word windows."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import substring_dedup
from shelfwatch.llm.substring_dedup import (
    ASKERS_PER_HOLDER,
    find_earlier_occurrences,
    remove_repeated_spans,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import sorted_tuples


def brute_force_substring_dedup(rows, width):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - width + 1):
            first_doc_by_window.setdefault(tuple(words[start : start + width]), doc_id)
    for doc_id, words in tokenized:
        starts = [] if doc_id is None else range(len(words) - width + 1)
        duplicate_starts = (
            start
            for start in starts
            if first_doc_by_window[tuple(words[start : start + width])] < doc_id
        )
        removed_positions = {
            pos for start in duplicate_starts for pos in range(start, start + width)
        }
        yield doc_id, len(words), len(removed_positions), sorted(removed_positions), [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]


def assert_matches_brute_force(spark, rows, width, **options):
    actual = []
    for row in remove_repeated_spans(
        make_docs_df(spark, rows), width, **options
    ).collect():
        assert all(
            prev_span.end < next_span.start
            for prev_span, next_span in zip(row.spans, row.spans[1:])
        )
        removed_positions = [pos for span in row.spans for pos in range(*span)]
        actual.append(
            (
                row.doc_id,
                row.n_words,
                row.n_removed,
                removed_positions,
                (row.text or "").encode().split(),
            )
        )
    assert sorted_tuples(actual) == sorted_tuples(
        brute_force_substring_dedup(rows, width)
    )


@pytest.fixture
def many_blocks(monkeypatch, in_small_steps):
    sizes = {
        "BLOCK_BYTES": 9_000,
        "SECTION_WORDS": 8,
        "REFERENCE_BYTES": 700,
        "ASKERS_PER_HOLDER": 2,
    }
    for name, value in (sizes | {"STEP_BYTES": 2_000, "STEP_WORDS": 100}).items():
        monkeypatch.setattr(substring_dedup, name, value)


def test_handles_overlapping_spans_duplicates_and_edge_cases(spark, many_blocks):
    rng = Random(1)
    source = generate_words(rng, 400)
    rows = []
    for doc_id in rng.sample(range(-(2**62), 2**62 - 1), 120):
        spans = (
            (rng.randrange(380), rng.choice([5, 12, 13, 14, 60])) for _ in range(3)
        )
        parts = (
            source[start : start + length] + generate_words(rng, rng.choice([0, 0, 4]))
            for start, length in spans
        )
        rows.append(
            (
                doc_id,
                "".join(
                    word + rng.choice([" ", " ", "\n", " \t"])
                    for part in parts
                    for word in part
                ),
            )
        )
    full_text = " ".join(source)
    long_text = " ".join(generate_words(rng, 30_000))
    rows += [(doc_id, rows[0][1]) for doc_id in range(100, 160)]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, full_text),
        (None, None),
        (4, full_text.upper()),
        (5, long_text),
        (6, long_text[99:]),
    ]
    rows += [
        (7, full_text),
        (7, full_text),
        (7, "short"),
        (8, "la " * 500),
        (9, "la " * 13),
        (-(2**63), full_text[:300]),
    ]
    assert_matches_brute_force(spark, rows, 13)


@pytest.mark.parametrize("width", [1, 7])
def test_finds_matches_across_factor_boundaries(spark, many_blocks, width):
    rng = Random(width)
    assert_matches_brute_force(
        spark,
        [(n, " ".join(rng.choices("abc", k=rng.randrange(90)))) for n in range(150)],
        width,
    )


@pytest.mark.parametrize("crowded_id", [-50, None])
def test_skewed_doc_id_is_spread_across_partitions(spark, many_blocks, crowded_id):
    rng = Random(2)
    source = generate_words(rng, 2_000)

    def generate_text():
        start = rng.randrange(len(source))
        return " ".join(source[start : start + 30] + generate_words(rng, 10))

    rows = [(doc_id, generate_text()) for doc_id in range(-80, 40)] + [
        (crowded_id, generate_text()) for _ in range(200)
    ]
    rows += [(crowded_id, rows[0][1])] * 200 + [
        (crowded_id, None),
        (0, generate_text()),
    ]
    assert_matches_brute_force(spark, rows, 13)
    partition_counts_df = (
        remove_repeated_spans(make_docs_df(spark, rows))
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < len(rows) / 3


@pytest.mark.parametrize("passes", [1, 3])
def test_deduplicates_text_with_each_window_from_a_different_document(
    spark, many_blocks, passes
):
    rng = Random(3)
    target_words = generate_words(rng, 400)
    source_docs = [
        target_words[start : start + 13] + generate_words(rng, 20)
        for start in range(380)
        if not 90 < start < 120
    ]
    rng.shuffle(source_docs)
    assert_matches_brute_force(
        spark,
        [
            (doc_id, " ".join(words))
            for doc_id, words in enumerate([*source_docs, target_words])
        ],
        13,
        passes=passes,
    )


def test_frequent_window_has_bounded_references_per_occurrence():
    doc_ids = np.concatenate([[5, 5, 7, 7, 9], [9, 9], np.arange(9, 100_000)])
    earlier_indices = find_earlier_occurrences(
        doc_ids, np.array([0, 5, 7, len(doc_ids)])
    )
    assert earlier_indices[:9].tolist() == [-1, -1, 0, 0, 0, -1, -1, -1, 7]
    assert (earlier_indices[8:] >= 7).all() and (
        doc_ids[earlier_indices[8:]] < doc_ids[8:]
    ).all()
    assert np.bincount(earlier_indices[8:]).max() == ASKERS_PER_HOLDER


def test_preserves_whitespace_and_other_columns(spark):
    rows = [(1, "a b c"), (2, " x\n\na  b c\ty \n"), (3, None), (4, "z a b c")]
    docs_df = with_conflicting_columns(make_docs_df(spark, rows), "N_Words")
    deduped_df = remove_repeated_spans(docs_df, 3)
    assert sorted_tuples(deduped_df.select("doc_id", "text", "n_words")) == [
        (1, "a b c", 3),
        (2, " x\n\ny \n", 5),
        (3, None, 0),
        (4, "z ", 4),
    ]
    assert_conflicting_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(make_docs_df(spark, [])).collect() == []


@pytest.mark.parametrize("setting", ["min_words", "passes"])
def test_rejects_settings_below_one(spark, setting):
    with pytest.raises(ValueError, match="at least 1"):
        remove_repeated_spans(make_docs_df(spark, []), **{setting: 0})
