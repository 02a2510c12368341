"""Small test corpora. All texts are generated from random syllables."""

from collections.abc import Callable, Sequence
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.session import create_small_df

DOCS_SCHEMA = "doc_id bigint, text string"
# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = [
    "row",
    "group",
    "key",
    "digest",
    "node",
    "words",
    "position",
    "result",
    "own_id",
    "is_document",
    "copy",
]


def generate_words(
    random: Random, count: int, letters: str = "bdfgklmnprstaeiou"
) -> list[str]:
    return [
        "".join(random.choices(letters, k=random.choice([2, 3, 3, 4, 5, 6, 7, 9, 12])))
        for _ in range(count)
    ]


def prose(random: Random, n_words: int, letters: str = "bdfgklmnprstaeiou") -> str:
    words = generate_words(random, n_words, letters)
    sentences = (
        " ".join(words[start : start + 11]).capitalize()
        for start in range(0, n_words, 11)
    )
    return "".join(
        sentence + random.choice([". ", ". ", ", ", ".\n"]) for sentence in sentences
    ).strip()


def debris(random: Random, n_words: int) -> str:
    """Generate low-quality text: pipe-separated words, uppercase spam or a single repeated word."""
    words = generate_words(random, n_words)
    return random.choice(
        [" | ".join(words), "$$$ ".join(words).upper(), " ".join([words[0]] * n_words)]
    )


def make_docs_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_small_df(spark, rows, DOCS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("own") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert set(result_df.select(*CONFLICTING_COLUMNS).first()) == {"own"}


def brute_force_components(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's degree and the minimum id in its connected component."""
    components = [{node} for node in range(len(ids))]
    degrees = [0] * len(ids)
    for a, b in combinations(range(len(ids)), 2):
        if is_linked(a, b):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                for node in merged:
                    components[node] = merged
    min_ids = (
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    )
    return list(zip(degrees, min_ids))


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
