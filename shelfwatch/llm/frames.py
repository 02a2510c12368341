"""DataFrame helpers that do not run Python on the executors."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.session import releasing_shuffles
from shelfwatch.sources.scratch import materialize, new_scratch_folder, scratch_scope


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table in the shared scratch folder.

    The table survives executor loss and has a known size, which Spark uses to decide whether to broadcast it.
    It is also read as a plain scan, which lets adaptive query execution split skewed partitions in joins with it.
    """
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    folder = new_scratch_folder(spark, "table")
    with scratch_scope(), releasing_shuffles(spark):
        df = build()
        df.write.parquet(folder.path)
        return spark.read.schema(df.schema).parquet(folder.path)


def pack_row() -> Column:
    """Pack all input columns into a struct so that their names cannot collide with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Unpack the ``pack_row`` struct and append ``new_columns``, replacing any columns of the same name."""
    retained_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in retained_names),
        *(c.alias(n) for n, c in new_columns.items())
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing any columns of the same name."""
    packed = rows.select(pack_row(), struct_col.alias("result"))
    return unpack_row(
        packed,
        **{
            name: F.col("result")[name]
            for name in packed.schema["result"].dataType.names
        }
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))
