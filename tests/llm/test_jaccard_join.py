"""Test the Jaccard join against a brute-force all-pairs comparison."""

import re
from fractions import Fraction
from random import Random

import pytest

from shelfwatch.llm import jaccard_join as join
from shelfwatch.llm import shingle_sets
from shelfwatch.llm.jaccard_join import (
    SizeClass,
    find_min_cost_boundary,
    drop_near_duplicates,
    jaccard_join,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    brute_force_components,
    make_docs_df,
    generate_words,
    get_query_plan,
    with_conflicting_columns,
)
from tests.support import sorted_tuples


def brute_force_jaccard(rows, width, threshold):
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    min_similarity = Fraction(str(threshold))

    def is_linked(a, b):
        overlap = len(sets[a] & sets[b])
        return overlap > 0 and overlap >= min_similarity * (
            len(sets[a]) + len(sets[b]) - overlap
        )

    components = brute_force_components([doc_id for doc_id, _ in rows], is_linked)
    return [
        (doc_id, len(shingles), *component_info)
        for (doc_id, _), shingles, component_info in zip(rows, sets, components)
    ]


def assert_matches_brute_force(spark, rows, width=5, threshold=0.75, boundary=None):
    result_df = jaccard_join(make_docs_df(spark, rows), width, threshold, boundary)
    assert sorted_tuples(
        result_df.select("doc_id", "n_shingles", "n_links", "component_id")
    ) == sorted_tuples(brute_force_jaccard(rows, width, threshold))


@pytest.fixture
def many_blocks(monkeypatch, in_small_steps):
    limits = {
        "BLOCK_SHINGLES": 6_000,
        "STEP_CELLS": 500,
        "DENSE_CELLS": 1_000,
        "VISITORS_PER_TASK": 40,
    }
    for name, value in limits.items():
        monkeypatch.setattr(join, name, value)
    for name, value in {
        "BUCKET_TEXT_BYTES": 60_000,
        "STEP_BYTES": 2_000,
        "VERY_FREQUENT": 30,
    }.items():
        monkeypatch.setattr(shingle_sets, name, value)


def test_matches_brute_force_on_near_duplicates_chains_and_edge_cases(
    spark, many_blocks
):
    random = Random(2)
    base_words = generate_words(random, 70)
    chain_words = generate_words(random, 400)
    long_doc_words = generate_words(random, 20_000)
    texts = [
        " ".join(
            word if random.random() < 0.98 else f"edit{random.randrange(9)}"
            for word in base_words
        )
        for _ in range(130)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 340, 8)]
    texts += [
        " ".join(chain_words[:7]),
        " ".join(chain_words[:8]),
        " ".join(chain_words[:9]),
        " ".join(long_doc_words),
        " ".join(long_doc_words[900:]),
    ]
    texts += [
        "a b",
        "A\nB ",
        "É b",
        "é b",
        "a b c d e",
        "a b c d e f",
        "",
        "",
        " ",
        None,
        None,
        "la " * 90,
        "la " * 5,
    ]
    rows = list(zip(random.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))
    rows += [
        rows[0],
        (rows[0][0], "another text under that id"),
        (None, texts[1]),
        (None, "no id"),
        (None, "no id"),
    ]
    assert_matches_brute_force(spark, rows)


@pytest.mark.parametrize(("boundary", "threshold"), [(0, 0.75), (7, 0.75), (100, 0.5)])
def test_size_boundary_does_not_affect_results(spark, many_blocks, boundary, threshold):
    random = Random(3)
    rows = [
        (n, " ".join(random.sample("abcdefghijklmnopqr", random.randint(1, 14))))
        for n in range(300)
    ]
    assert_matches_brute_force(spark, rows, 1, threshold, boundary)


def test_dense_cluster_is_connected_without_intra_cluster_probes(spark, monkeypatch):
    monkeypatch.setattr(join, "BLOCK_SHINGLES", 4_000)
    probe_counts, original_visits = [], join._visits

    def visits_spy(*args, **kwargs):
        probes_df = original_visits(*args, **kwargs)
        probe_counts.append(probes_df.count())
        return probes_df

    monkeypatch.setattr(join, "_visits", visits_spy)
    words = generate_words(Random(4), 200)
    # The near-duplicate cluster spans about 30 blocks. One member also matches the first document of a chain.
    texts = [" ".join([f"copy{n}", *words[:60]]) for n in range(700)]
    texts += [" ".join(words[start : start + 60]) for start in (6, 13, 20, 27, 100)]
    rows = list(enumerate(reversed(texts)))
    result_df = jaccard_join(make_docs_df(spark, rows), count_links=False).drop("text")
    assert sorted_tuples(result_df) == [
        (doc_id, n_shingles, component_id)
        for doc_id, n_shingles, _, component_id in brute_force_jaccard(rows, 5, 0.75)
    ]
    assert sum(probe_counts) < 3 * len(rows)


def test_subsets_are_enumerated_only_when_cheaper_than_posting_lists():
    def make_size_classes(frequency):
        return [
            SizeClass(size, frequency, size, size // 4, (size // 4) ** 2 / 2)
            for size in (32, 256, 4096)
        ]

    assert find_min_cost_boundary(make_size_classes(frequency=2), n_blocks=1_000) == 0
    assert (
        find_min_cost_boundary(make_size_classes(frequency=500), n_blocks=1_000) == 256
    )
    assert find_min_cost_boundary(make_size_classes(frequency=500), n_blocks=10) == 32


@pytest.fixture
def boundaries(monkeypatch):
    """Simulate the block count of a large corpus and record the size boundary that each join uses."""
    recorded_boundaries = []
    original_visits = join._visits

    def visits_spy(*args, share, boundary):
        recorded_boundaries.append(boundary)
        return original_visits(*args, share, boundary)

    monkeypatch.setattr(join, "group_count", lambda *_: 500)
    monkeypatch.setattr(join, "_visits", visits_spy)
    return recorded_boundaries


def make_long_near_duplicates():
    words = generate_words(Random(5), 200)
    return [(n, " ".join([f"copy{n}", *words])) for n in range(150)]


def test_single_block_deduplication_skips_subset_enumeration(spark, boundaries):
    rows = make_long_near_duplicates()
    assert sorted_tuples(drop_near_duplicates(make_docs_df(spark, rows))) == rows[:1]
    assert boundaries == [0]


def test_single_block_link_counting_skips_subset_enumeration(spark, boundaries):
    assert_matches_brute_force(spark, make_long_near_duplicates())
    assert boundaries == [0]


def test_preserves_extra_columns(spark):
    result_df = jaccard_join(
        with_conflicting_columns(
            make_docs_df(spark, [(2, "a b"), (1, "a b")]), "component_id"
        )
    )
    assert sorted_tuples(result_df.select("doc_id", "component_id", "n_links")) == [
        (1, 1, 1),
        (2, 1, 1),
    ]
    assert_conflicting_columns_preserved(result_df)


def test_keeps_exactly_one_row_per_component(spark):
    rows = [
        (3, "a b"),
        (2, "A b"),
        (2, "A b"),
        (None, "a b"),
        (None, "c"),
        (None, "c"),
        (5, None),
        (6, ""),
        (7, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_docs_df(spark, rows))
    )
    assert sorted_tuples(deduplicated_df.select("doc_id", "text")) == sorted_tuples(
        [(2, "A b"), (None, "c"), (5, None), (6, ""), (7, "")]
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_duplicate_rows_are_dropped_before_shuffle(spark, capsys, in_small_steps):
    deduplicated_df = drop_near_duplicates(make_docs_df(spark, [(1, "a b")] * 100))
    plan = get_query_plan(deduplicated_df, capsys)
    assert re.search(
        r"Exchange hashpartitioning\(key.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert plan.count("Exchange hashpartitioning(key") == 2
    assert sorted_tuples(deduplicated_df) == [(1, "a b")]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_docs_df(spark, [])).collect() == []


def test_near_duplicates_across_blocks_have_one_posting_per_shingle(spark, monkeypatch):
    monkeypatch.setattr(join, "BLOCK_SHINGLES", 4_000)
    max_posting_counts = []
    original_postings = join._postings

    def postings_spy(*args):
        postings_df = original_postings(*args)
        max_posting_counts.append(
            max(
                row["count"]
                for row in postings_df.groupBy("signature").count().collect()
            )
        )
        return postings_df

    monkeypatch.setattr(join, "_postings", postings_spy)
    assert_matches_brute_force(spark, make_long_near_duplicates())
    assert max_posting_counts == [1]
