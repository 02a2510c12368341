"""Parse raw input lines ``(line_id, file_name, line)`` into typed rows.

The source formats split on every separator, even inside quotes, and ignore extra fields, so Spark's CSV
reader cannot be used. Headers are parsed like any other line.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.numeric import all_finite
from shelfwatch.functions.text import (
    clean_isbn,
    clean_title,
    item_key,
    parse_integer,
    remove_chars,
)

OnError = Literal["fail", "drop"]

OK = "ok"
N_FEATURES = 30
# Maps a site line's class token to its label: 0.0 is phishing, 1.0 is legitimate.
CLASS_LABELS = {"-1": 0.0, "1": 1.0}

_DECIMAL_CHARS_PATTERN = r"[-+.0-9eE\s]*+"


@dataclass(frozen=True)
class LineFormat:
    """Parsing and validation rules for a delimited line format.

    The ``ignored`` characters are removed before splitting. ``convert`` maps the fields to typed columns.
    ``faults`` returns a mapping from error status to its condition, in evaluation order.
    """

    separator: str
    ignored: str
    n_fields: int
    columns: tuple[str, ...]
    convert: Callable[[Column], dict[str, Column]]
    faults: Callable[[], dict[str, Column]]

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add the typed columns and a ``status`` to every line: ``ok``, or the first validation error."""
        typed_cols = self.convert(F.col("_fields"))
        record = F.struct(
            F.size("_fields").alias("_found"),
            *(col.alias(name) for name, col in typed_cols.items()),
        )
        status = F.when(F.isnull("line") | (F.col("line") == ""), "empty")
        status = status.when(F.col("_found") < self.n_fields, "too_few_fields")
        for error_status, condition in self.faults().items():
            status = status.when(condition, error_status)
        fields = F.split(
            remove_chars(F.col("line"), self.ignored), self.separator, self.n_fields + 1
        )
        return (
            lines.withColumn("_fields", fields)
            # A generator blocks predicate pushdown; with a plain projection, pushed filters would re-parse each line.
            .select(*lines.columns, F.inline(F.array(record))).select(
                *lines.columns, *typed_cols, status.otherwise(OK).alias("status")
            )
        )

    def accepted(self, parsed: DataFrame, on_error: OnError) -> DataFrame:
        """Return the valid parsed rows. Invalid lines fail the job or are dropped, depending on ``on_error``."""
        is_valid = F.col("status") == OK
        if on_error == "fail":
            message = F.format_string(
                "line_id %d in %s cannot be loaded: %s",
                "line_id",
                "file_name",
                "status",
            )
            # Assert inside the filter so that column pruning cannot remove the check.
            is_valid = F.assert_true(is_valid, message).isNull()
        elif on_error != "drop":
            raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
        return parsed.filter(is_valid).select("line_id", *self.columns)

    def ingest(self, lines: DataFrame, on_error: OnError) -> DataFrame:
        return self.accepted(self.parse(lines), on_error)


def map_labels(token: Column, labels: dict[str, float]) -> Column:
    """Map a class token to its label by exact match, returning null for unknown tokens."""
    return F.coalesce(*(F.when(token == name, label) for name, label in labels.items()))


def labeled_format(
    n_features: int = N_FEATURES, labels: dict[str, float] = CLASS_LABELS
) -> LineFormat:
    """Build the format for comma-separated lines of ``n_features`` finite decimals followed by a class token."""

    def convert_fields(fields: Column) -> dict[str, Column]:
        features = F.slice(fields, 1, n_features).try_cast("array<double>")
        return {
            "label": map_labels(F.get(fields, n_features), labels),
            "features": features,
        }

    def get_error_conditions() -> dict[str, Column]:
        # The cast validates number syntax but also accepts literals such as 1d and 0x1p0, so reject those here.
        is_decimal = F.col("line").rlike(
            rf"\A(?:{_DECIMAL_CHARS_PATTERN},){{{n_features}}}+"
        )
        return {
            "bad_number": ~(is_decimal & all_finite("features", n_features)),
            "bad_class": F.isnull("label"),
        }

    return LineFormat(
        ",",
        "",
        n_features + 1,
        ("label", "features"),
        convert_fields,
        get_error_conditions,
    )


RATING_LINE_FORMAT = LineFormat(
    separator=";",
    ignored='"',
    n_fields=3,
    columns=("item_id", "user_id", "rating"),
    convert=lambda fields: {
        "item_id": item_key(F.get(fields, 1)),
        "user_id": parse_integer(F.get(fields, 0), "bigint"),
        "rating": parse_integer(remove_chars(F.get(fields, 2), ","), "int"),
    },
    faults=lambda: {
        "bad_key": F.isnull("item_id"),
        "bad_number": F.isnull("user_id") | F.isnull("rating"),
    },
)
BOOK_LINE_FORMAT = LineFormat(
    separator=";",
    ignored='"',
    n_fields=2,
    columns=("item_id", "title"),
    convert=lambda fields: {
        "item_id": item_key(F.get(fields, 0)),
        "title": clean_title(F.get(fields, 1)),
        "isbn": clean_isbn(F.get(fields, 0)),
    },
    faults=lambda: {"bad_key": F.isnull("item_id")},
)
SITE_LINE_FORMAT = labeled_format()
FORMATS = {
    "rating_lines": RATING_LINE_FORMAT,
    "book_lines": BOOK_LINE_FORMAT,
    "site_lines": SITE_LINE_FORMAT,
}


def ingest_ratings(lines: DataFrame, on_error: OnError = "fail") -> DataFrame:
    """Parse ``"user";"isbn";"rating"`` into ``(line_id, item_id, user_id, rating)``, keeping zeros and duplicates."""
    return RATING_LINE_FORMAT.ingest(lines, on_error)


def ingest_items(lines: DataFrame, on_error: OnError = "fail") -> DataFrame:
    """Parse ``"isbn";"title";...`` into ``(line_id, item_id, title)``. Keys are not deduplicated."""
    return BOOK_LINE_FORMAT.ingest(lines, on_error)


def ingest_labeled(
    lines: DataFrame, on_error: OnError = "fail", n_features: int = N_FEATURES
) -> DataFrame:
    """Parse lines of feature values and a class token into ``(line_id, label, features)``."""
    return labeled_format(n_features).ingest(lines, on_error)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed validation as ``(line_id, file_name, line, reason)``."""
    rejected = parsed.filter(F.col("status") != OK)
    return rejected.select(
        "line_id", "file_name", "line", F.col("status").alias("reason")
    )


def validate_lines(lines_by_source: dict[str, DataFrame]) -> DataFrame:
    """Return the line count and first ``line_id`` for each source, file and status."""
    statuses = (
        FORMATS[source]
        .parse(lines)
        .select(F.lit(source).alias("source"), "file_name", "status", "line_id")
        for source, lines in lines_by_source.items()
    )
    return (
        reduce(DataFrame.union, statuses)
        .groupBy("source", "file_name", "status")
        .agg(F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )


def normalize_item_keys(df: DataFrame, isbn_col: str) -> DataFrame:
    """Add ``item_id``, the integer key derived from ``isbn_col``."""
    return df.withColumn("item_id", item_key(F.col(isbn_col)))


def count_isbn_variants(rating_lines: DataFrame, book_lines: DataFrame) -> DataFrame:
    """Return each distinct raw ISBN value with its item key and line count, including invalid lines."""

    def extract_raw_isbn(lines: DataFrame, index: int) -> DataFrame:
        isbn = F.split("line", ";", index + 2)[index]
        return lines.filter(F.col("line").contains(";")).select(isbn.alias("raw_isbn"))

    raw_isbns = extract_raw_isbn(rating_lines, 1).union(extract_raw_isbn(book_lines, 0))
    isbn_counts = raw_isbns.groupBy("raw_isbn").agg(F.count("*").alias("n_lines"))
    return normalize_item_keys(isbn_counts, "raw_isbn").select(
        "raw_isbn", "item_id", "n_lines"
    )
