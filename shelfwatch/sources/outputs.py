"""Output folder management for restartable batch jobs."""

import json
from collections.abc import Callable
from functools import reduce
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.sources.folders import Folder
from shelfwatch.sources.scratch import scratch_scope

_RUN_FILE = "_run.json"


class OutputFolder:
    """A folder of write-once job outputs.

    Each output is written to a hidden staging path and atomically renamed, so partial outputs are never visible.
    A restarted job skips the existing outputs and computes the rest.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)

    @classmethod
    def for_run(
        cls, path: str, inputs: dict[str, DataFrame], settings: Any = None
    ) -> "OutputFolder":
        """Open ``path`` for a run, raising an error if it was already used with different inputs or settings.

        Existing outputs are only safe to reuse if they were computed from the same data and settings.
        """
        output = cls(next(iter(inputs.values())).sparkSession, path)
        output.claim({"inputs": _compute_fingerprints(inputs), "settings": settings})
        return output

    def claim(self, run_metadata: Any) -> None:
        """Record the run metadata, or raise ``ValueError`` if the folder already has different metadata."""
        if not self.has(_RUN_FILE):
            self._folder.write_json(_RUN_FILE, run_metadata)
        elif self._folder.read_json(_RUN_FILE) != json.loads(json.dumps(run_metadata)):
            raise ValueError(
                f"{self._folder.path} belongs to other inputs or settings; choose a new folder"
            )

    def has(self, name: str) -> bool:
        return (self._folder / name).exists()

    def publish(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Atomically write the output ``name`` with ``write_fn`` unless it already exists, and return its path."""
        target = self._folder / name
        if not target.exists():
            staging_folder = self._folder.new_child("_draft")
            try:
                with scratch_scope():
                    write_fn(staging_folder.path)
            except Exception:
                staging_folder.remove()
                raise
            staging_folder.move_to(target)
        return target.path

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the Parquet table ``name``, building it with ``build_fn`` and writing it if it does not exist."""
        if self.has(name):
            return self.spark.read.parquet((self._folder / name).path)
        with scratch_scope():
            return self._published(name, build_fn())

    def tables(
        self,
        df: DataFrame,
        table_name_col: Column,
        columns_by_table: dict[str, list[str]],
    ) -> list[DataFrame]:
        """Write several tables in one pass over ``df``, routing each row to the table named by ``table_name_col``.

        The data files contain all columns of ``df``; each table is read with its columns from ``columns_by_table``.
        """
        missing_tables = [name for name in columns_by_table if not self.has(name)]
        if missing_tables:
            staging_folder = self._folder.new_child("_draft")
            try:
                df.withColumn("table", table_name_col).write.partitionBy(
                    "table"
                ).parquet(staging_folder.path)
                for name in missing_tables:
                    if (partition_folder := staging_folder / f"table={name}").exists():
                        partition_folder.move_to(self._folder / name)
            finally:
                staging_folder.remove()
        # Any table that is still missing received no rows, so it is written as an empty table.
        empty_dfs = {
            name: df.select(*columns).limit(0)
            for name, columns in columns_by_table.items()
        }
        return [self._published(name, empty_df) for name, empty_df in empty_dfs.items()]

    def model(self, name: str, fit_fn: Callable[[], PipelineModel]) -> PipelineModel:
        """Load the MLlib model ``name``, or train it with ``fit_fn`` and save it if it does not exist."""
        if self.has(name):
            return PipelineModel.load((self._folder / name).path)
        model = fit_fn()
        self.publish(name, model.save)
        return model

    def _published(self, name: str, df: DataFrame) -> DataFrame:
        return self.spark.read.schema(df.schema).parquet(
            self.publish(name, df.write.parquet)
        )


def _compute_fingerprints(inputs: dict[str, DataFrame]) -> dict[str, list[int]]:
    """Compute a row count and a checksum for each input, both independent of row order and file layout.

    An ``Observation`` would avoid this extra pass, but in Spark 4.1 it makes the session non-serialisable, which
    breaks scoring for any MLlib model with a training summary.
    """
    hashes = (
        df.select(F.lit(name).alias("name"), F.hash(*df.columns).alias("hash"))
        for name, df in inputs.items()
    )
    fingerprints = (
        reduce(DataFrame.union, hashes)
        .groupBy("name")
        .agg(F.count("*"), F.sum(F.col("hash") % 1_000_003))
    )
    return {name: [count, checksum] for name, count, checksum in fingerprints.collect()}
