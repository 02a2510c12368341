"""Tests for parsing raw input lines. All test data, including the malformed lines, is synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from shelfwatch.functions.text import ASCII_SPACE, format_three_decimals
from shelfwatch.operators import ingest
from shelfwatch.session import create_small_df
from tests.support import make_lines_df, sorted_tuples

VALID_FEATURES_CSV = ",".join(["1"] * 30)


def get_item_keys(spark, isbns):
    return dict(
        sorted_tuples(
            ingest.normalize_item_keys(
                create_small_df(spark, zip(isbns), "isbn string"), "isbn"
            )
        )
    )


def get_parse_results(spark, line_format, lines):
    """Map each line to its parsed values, or to its error status if it is invalid."""
    parsed_df = line_format.parse(make_lines_df(spark, lines)).select(
        "line", "status", *line_format.columns
    )
    return {
        line: tuple(values) if status == ingest.OK else status
        for line, status, *values in sorted_tuples(parsed_df)
    }


def test_item_keys_match_known_values(spark):
    expected = {
        "0195153448": 19515344,
        "034545104X": 34545104,
        "0345451040": 34545104,
        "9780345451040": 978034545,
        "B0000X1234": 600008123,
        "0-345-4510": 43454451,
        "12X": 128,
        "12x": 121,
        "1 2": 132,
        "\t'42' ": 42,
        "ISBN": 7867,
        "\N{LATIN SMALL LETTER E WITH ACUTE}1": 111,
        "\N{CYRILLIC CAPITAL LETTER ZHE}1": 211,
        "\N{EURO SIGN}1": 2111,
        "\N{GRINNING FACE}1": 21111,
        '" "': None,
        "": None,
    }
    assert get_item_keys(spark, expected) == expected


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(max_size=12), min_size=40, max_size=60))
def test_item_keys_match_bytewise_reference_for_arbitrary_text(spark, isbns):
    def compute_expected_key(isbn):
        cleaned = isbn.translate({34: None, 39: None}).strip(ASCII_SPACE).encode()
        digits = "".join(
            chr(byte) if byte in b"0123456789" else str(byte)[0] for byte in cleaned
        )
        return int(digits[:9]) if digits else None

    assert get_item_keys(spark, isbns) == {
        isbn: compute_expected_key(isbn) for isbn in isbns
    }


def test_parses_rating_lines(spark):
    expected = {
        '"11";"034545104X";"0"': (34545104, 11, 0),
        '"12";"0195153448";"8",,,': (19515344, 12, 8),
        "13;42;1,0;extra": (42, 13, 10),
        "-9223372036854775808;42;\N{NO-BREAK SPACE}+11\t": (42, -(2**63), 11),
        '"User-ID";"ISBN";"Book-Rating"': "bad_number",
        "14;42;7.0": "bad_number",
        "14;42;2147483648": "bad_number",
        "\x0114;42;7": "bad_number",
        "14;42;": "bad_number",
        "x;'';y": "bad_key",
        "14;42": "too_few_fields",
        '""': "too_few_fields",
        "": "empty",
        None: "empty",
    }
    assert get_parse_results(spark, ingest.RATING_LINE_FORMAT, expected) == expected


def test_parses_book_lines(spark):
    expected = {
        '"0195153448";" Reader\'s Atlas ";"Someone"': (19515344, "Reader's Atlas"),
        '"42";"Salt &amp; Stone"': (42, "Salt &amp"),
        '"ISBN";"Book-Title"': (7867, "Book-Title"),
        "42;": (42, ""),
        ";Title": "bad_key",
        "42": "too_few_fields",
    }
    assert get_parse_results(spark, ingest.BOOK_LINE_FORMAT, expected) == expected


def test_parses_site_lines(spark):
    expected = {
        f"{VALID_FEATURES_CSV},-1": (0.0, [1.0] * 30),
        f"{VALID_FEATURES_CSV},1,extra": (1.0, [1.0] * 30),
        f" -.5e1\t{VALID_FEATURES_CSV[1:]},1": (1.0, [-5.0] + [1.0] * 29),
        **{
            f"{VALID_FEATURES_CSV},{token}": "bad_class"
            for token in ("0", "1.0", " 1", "+1", "")
        },
        **{
            f"{number}{VALID_FEATURES_CSV[1:]},0": "bad_number"
            for number in ("?", "", "NaN", "1e999", "1d", "0x1p0", '"1"')
        },
        **{
            f"{number}{VALID_FEATURES_CSV[1:]},1": "bad_number"
            for number in ("1e", "e1", "+-1", "1 1", ".", "1.2.3", "\x011")
        },
        VALID_FEATURES_CSV: "too_few_fields",
    }
    assert get_parse_results(spark, ingest.SITE_LINE_FORMAT, expected) == expected


def test_ingest_labeled_with_custom_feature_count(spark):
    assert sorted_tuples(
        ingest.ingest_labeled(make_lines_df(spark, ["3,4,-1"]), n_features=2)
    ) == [(1, 0.0, [3.0, 4.0])]


def test_malformed_line_fails_count_unless_on_error_is_drop(spark):
    lines_df = make_lines_df(spark, ["1;2;3", "1;2"])
    with pytest.raises(
        SparkRuntimeException,
        match="line_id 2 in delivery.txt cannot be loaded: too_few_fields",
    ):
        ingest.ingest_ratings(lines_df).count()
    assert ingest.ingest_ratings(lines_df, "drop").count() == 1
    with pytest.raises(ValueError, match="on_error"):
        ingest.ingest_ratings(lines_df, "ignore")


def test_format_three_decimals_matches_python(spark):
    means_df = spark.range(-20_000, 24_001).selectExpr(
        "explode(array(id / 2000, id * 77.0625D)) AS mean"
    )
    for mean, text in sorted_tuples(
        means_df.select("mean", format_three_decimals(F.col("mean")))
    ):
        assert text == f"{mean:.3f}"
