"""The input tables and their declared schemas. Timestamps are UTC and stored without a time zone."""

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "rating_lines": LINES_SCHEMA,
    "book_lines": LINES_SCHEMA,
    "site_lines": LINES_SCHEMA,
    "rating_events": (
        "event_id bigint, item_id bigint, user_id bigint, rating int, "
        "rated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "score_requests": "request_id bigint, item_id bigint, user_id bigint, requested_at timestamp_ntz",
    "rating_predictions": (
        "prediction_id bigint, model_name string, item_id bigint, user_id bigint, "
        "prediction double, predicted_at timestamp_ntz"
    ),
    "site_checks": "site_id bigint, features array<double>, label double, checked_at timestamp_ntz",
    "site_verdicts": (
        "verdict_id bigint, model_name string, site_id bigint, actual double, predicted double, "
        "score double, scored_at timestamp_ntz"
    ),
}

# The column that defines the arrival order of each table's rows.
ARRIVAL_ORDER = {
    "rating_lines": "line_id",
    "book_lines": "line_id",
    "site_lines": "line_id",
    "rating_events": "received_at",
    "score_requests": "requested_at",
    "rating_predictions": "predicted_at",
    "site_checks": "checked_at",
    "site_verdicts": "scored_at",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
