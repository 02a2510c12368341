"""Loaders for typed query inputs. Invalid lines and incomplete rows are dropped."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators.features import has_valid_features, filter_binary_labels
from shelfwatch.operators.ingest import ingest_items, ingest_labeled, ingest_ratings
from shelfwatch.operators.ratings import filter_complete_ratings
from shelfwatch.sources.layout import repartition_deterministically, ensure_parallelism
from shelfwatch.sources.scratch import new_scratch_folder
from shelfwatch.sources.tables import read_table


def load_raw_lines(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read a table of raw lines, partitioned for parallel parsing.

    Catalogue lines are too few and too cheap to parse to justify repartitioning.
    """
    lines_df = read_table(spark, data_dir, source)
    return (
        lines_df if source == "book_lines" else ensure_parallelism(lines_df, "line_id")
    )


def load_parsed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_ratings(load_raw_lines(spark, data_dir, "rating_lines"), "drop")


def load_catalogue_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_items(load_raw_lines(spark, data_dir, "book_lines"), "drop")


def load_parsed_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_labeled(
        repartition_deterministically(
            read_table(spark, data_dir, "site_lines"), "line_id"
        ),
        "drop",
    )


def load_feed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_ratings(read_table(spark, data_dir, "rating_events"))


def load_valid_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "site_checks")
        .filter(has_valid_features())
        .select("site_id", "label", "features")
    )


def load_labelled_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_binary_labels(load_valid_sites(spark, data_dir))


def new_output_path(spark: SparkSession) -> str:
    """Return a new scratch output path for a query that runs a job."""
    return new_scratch_folder(spark, "output").path
