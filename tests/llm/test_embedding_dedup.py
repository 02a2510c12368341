"""Test the epsilon grid order join against a brute-force all-pairs comparison."""

import math

import numpy as np

from shelfwatch.llm import embedding_dedup
from shelfwatch.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    find_candidate_intervals,
)
from shelfwatch.session import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support import sorted_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_duplicates(rows):
    def normalize(vector):
        is_valid = (
            vector
            and all(value is not None and math.isfinite(value) for value in vector)
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else np.zeros(0)

    unit_vectors = [normalize(vector) for _, vector in rows]
    ids = [vec_id for vec_id, _ in rows]
    components = brute_force_components(
        ids,
        lambda a, b: len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= 0.95,
    )
    return [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, (n_links, component_id) in zip(ids, components)
    ]


def test_two_level_join_matches_brute_force_on_clusters_chains_and_edge_cases(
    spark, monkeypatch, in_small_steps
):
    for name, value in {
        "BLOCK_COMPONENTS": 64 * 40,
        "FAN_OUT": 4,
        "LEAF_ROWS": 8,
    }.items():
        monkeypatch.setattr(embedding_dedup, name, value)
    random = np.random.default_rng(7)
    scattered = random.normal(size=(250, 6)) * [3, 2, 1, 1, 1, 1]
    cluster = scattered[0] + random.normal(0, 0.5, (150, 6))
    arc = [[0, 0, 0, 0, math.cos(step / 4), math.sin(step / 4)] for step in range(12)]
    vectors = [
        *scattered.tolist(),
        *cluster.tolist(),
        *arc,
        *[scattered[1].tolist()] * 100,
    ]
    vectors += [
        None,
        [],
        [0.0] * 6,
        [0.0] * 6,
        [1.0] * 5 + [None],
        [1.0] * 5 + [math.nan],
        [math.inf] * 6,
        [-math.inf] * 6,
    ]
    vectors += [
        [1e300] * 6,
        [1e-300] * 6,
        [1.0] * 5,
        [2.0] * 5,
        [1.0] * 5 + [0.0],
        [1.0] * 9,
        [1.0] * 8 + [1.1],
    ]
    rows = list(zip(random.permutation(len(vectors)).tolist(), vectors))
    rows += [rows[2], (rows[3][0], [7.0]), (None, [3.0]), (None, [-1.0]), (None, None)]
    result_df = find_near_duplicate_vectors(
        create_small_df(spark, rows, VECTORS_SCHEMA).repartition(3), grid_axes=3
    )
    assert sorted_tuples(
        result_df.select("vec_id", "n_links", "component_id", "kept")
    ) == sorted_tuples(brute_force_duplicates(rows))


def test_threshold_is_applied_in_double_precision(spark):
    def make_unit_vector(cosine, sign):
        return [cosine, sign * math.sqrt(1 - cosine**2)]

    rows = [
        (1, [1.0, 0.0]),
        (2, make_unit_vector(0.95 + 1e-12, 1)),
        (3, make_unit_vector(0.95 - 1e-12, -1)),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(
            create_small_df(spark, rows, VECTORS_SCHEMA), "kept", "width"
        )
    )
    assert sorted_tuples(result_df.select("vec_id", "n_links", "kept")) == [
        (1, 1, True),
        (2, 1, False),
        (3, 0, True),
    ]
    assert_conflicting_columns_preserved(result_df)


def test_distant_intervals_are_pruned():
    points = np.linspace(0, 100, 50_000)[None]
    all_indices = range(50_000)
    n_comparisons = sum(
        len(left) * len(right)
        for left, right in find_candidate_intervals(
            points, all_indices, all_indices, 0.3
        )
    )
    assert n_comparisons < 0.02 * 50_000**2


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            create_small_df(spark, [], VECTORS_SCHEMA)
        ).collect()
        == []
    )
