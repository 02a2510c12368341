"""Queries that ingest and validate the raw text files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.jobs import load
from shelfwatch.operators import catalogue, ingest
from shelfwatch.plans.inputs import (
    load_catalogue_entries,
    load_raw_lines,
    load_parsed_ratings,
    new_output_path,
)
from shelfwatch.session import run_concurrently
from shelfwatch.sources.layout import ensure_parallelism
from shelfwatch.sources.scratch import new_scratch_folder
from shelfwatch.sources.tables import read_table
from shelfwatch.sources.text import write_lines


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating lines into a typed table with integer book keys, quarantining invalid lines."""
    return load.load_lines(
        "rating_lines",
        read_table(spark, data_dir, "rating_lines"),
        new_output_path(spark),
    )


def ingest_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue lines into a typed table of book keys and titles, quarantining invalid lines."""
    return load.load_lines(
        "book_lines", read_table(spark, data_dir, "book_lines"), new_output_path(spark)
    )


def ingest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the site lines into a typed table of labels and features, quarantining invalid lines."""
    return load.load_lines(
        "site_lines", read_table(spark, data_dir, "site_lines"), new_output_path(spark)
    )


def load_text_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three source tables as text files, ingest those files and return the load counts."""

    def export_source(source: str) -> str:
        path = new_scratch_folder(spark, source).path
        write_lines(
            ensure_parallelism(read_table(spark, data_dir, source), "line_id"), path
        )
        return path

    source_dirs = run_concurrently(
        spark, (partial(export_source, source) for source in load.TABLE_NAMES)
    )
    return load.load_text_folders(spark, *source_dirs, new_output_path(spark))


def validate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and first line ID per file and parse status, showing what would fail a strict load."""
    return ingest.validate_lines(
        {source: load_raw_lines(spark, data_dir, source) for source in ingest.FORMATS}
    )


def normalize_item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ISBN variant in the source data with its normalised book key."""
    return ingest.count_isbn_variants(
        read_table(spark, data_dir, "rating_lines"),
        read_table(spark, data_dir, "book_lines"),
    )


def item_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return book keys shared by multiple distinct ISBNs, with their combined rating counts."""
    parsed_df = ingest.BOOK_LINE_FORMAT.parse(read_table(spark, data_dir, "book_lines"))
    return catalogue.find_key_collisions(
        parsed_df.filter(F.col("status") == ingest.OK),
        load_parsed_ratings(spark, data_dir),
    )


def catalogue_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated books missing from the catalogue and catalogued books with no ratings."""
    return catalogue.find_catalogue_gaps(
        load_catalogue_entries(spark, data_dir), load_parsed_ratings(spark, data_dir)
    )
