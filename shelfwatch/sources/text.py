"""Read and write plain UTF-8 text files. LF, CR and CRLF are all line terminators, and no header is skipped."""

import re
import string
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.ordering import with_running_totals
from shelfwatch.sources.scratch import materialize

_FILE_SPLIT_COLUMNS = ["file_path", "file_block_start"]
_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of a file, folder or glob verbatim into a ``(line_id, file_name, line)`` row.

    IDs are sequential from 1 in file name order, regardless of input splits, at the cost of an extra pass.
    They can therefore be used to locate a line, select holdout examples or determine the latest title.
    """
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("scan_id"),
        "value",
        *(f"_metadata.{name}" for name in ("file_name", *_FILE_SPLIT_COLUMNS)),
    )
    splits = lines.groupBy(*_FILE_SPLIT_COLUMNS).agg(
        F.count("*").alias("n_lines"), F.min("scan_id").alias("first_id")
    )
    splits = with_running_totals(
        splits, _FILE_SPLIT_COLUMNS, {"last_number": F.col("n_lines")}
    )
    has_bom = _starts_with_bom(
        F.when(F.col("file_block_start") == 0, F.col("file_path"))
    )
    offset_in_split = F.col("scan_id") - F.col("first_id")
    bom_prefix = F.when(
        F.col("is_marked") & (offset_in_split == 0), _BYTE_ORDER_MARK
    ).otherwise("")
    return lines.join(
        materialize(splits.withColumn("is_marked", has_bom)), _FILE_SPLIT_COLUMNS
    ).select(
        (F.col("last_number") - F.col("n_lines") + 1 + offset_in_split).alias(
            "line_id"
        ),
        "file_name",
        F.concat(bom_prefix, "value").alias("line"),
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Export the non-null lines of a line table, unchanged, as text files in a new folder."""
    lines.select("line").dropna().write.text(path, lineSep="\n")


def _starts_with_bom(file_uri: Column) -> Column:
    """Check whether a file starts with a byte order mark (BOM), which Spark's line reader silently strips."""
    bom_bytes = _BYTE_ORDER_MARK.encode()

    def read_prefix(uri: str) -> bytes:
        filesystem, path = fs.FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", quote(uri, safe=string.punctuation))
        )
        with filesystem.open_input_stream(path) as stream:
            return stream.read(len(bom_bytes))

    @F.arrow_udf("boolean")
    def has_bom(uris: pa.Array) -> pa.Array:
        return pa.array(
            [
                uri is not None and read_prefix(uri) == bom_bytes
                for uri in uris.to_pylist()
            ],
            pa.bool_(),
        )

    return has_bom(file_uri)
