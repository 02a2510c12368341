"""Tests for scratch storage, write-once outputs and persisted tables, with a focus on failure recovery."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest
from shelfwatch.sources.folders import Folder
from shelfwatch.sources.outputs import OutputFolder
from shelfwatch.sources.scratch import (
    WorkingTable,
    checkpoint_rows,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from shelfwatch.sources.text import read_lines, write_lines
from tests.support import SimulatedFailure, make_lines_df, stop, sorted_tuples

COUNTERS_SCHEMA = "key int, n bigint"


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=stop
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_working_table_replace_deletes_previous_version(spark):
    table = WorkingTable()
    first_df = table.replace(spark.range(3))
    second_df = table.replace(first_df.filter("id > 0"))
    assert sorted_tuples(second_df) == [(1,), (2,)]
    assert not any(Folder(spark, file).exists() for file in first_df.inputFiles())


def test_text_lines_round_trip(spark, tmp_path):
    write_lines(
        make_lines_df(spark, ['"a;b"', "", None, "one\rtwo\r\nthree"]),
        str(tmp_path / "text"),
    )
    lines_df = read_lines(spark, str(tmp_path / "text"))
    assert sorted_tuples(lines_df.select("line")) == [
        ("",),
        ('"a;b"',),
        ("one",),
        ("three",),
        ("two",),
    ]
    assert lines_df.select("line_id").distinct().count() == 5


def test_line_ids_are_sequential_across_files_and_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = {
        "a.txt": range(1, 4),
        "b.txt": range(4, 900),
        "c.txt": [],
        "d.txt": range(900, 920),
    }
    for name, numbers in files.items():
        (tmp_path / name).write_text("".join(f"{number}\n" for number in numbers))
    expected = [
        (number, name, str(number))
        for name, numbers in files.items()
        for number in numbers
    ]
    assert sorted_tuples(read_lines(spark, str(tmp_path))) == expected


def test_read_lines_preserves_byte_order_mark(spark, tmp_path):
    (tmp_path / "ä b.txt").write_text("\ufeffone\n\ufefftwo\nthree\n", "utf-8")
    (tmp_path / "c.txt.gz").write_bytes(gzip.compress("\ufeff\nfour".encode()))
    lines = [line for _, _, line in sorted_tuples(read_lines(spark, str(tmp_path)))]
    assert sorted(lines) == ["four", "three", "\ufeff", "\ufeffone", "\ufefftwo"]


def test_scratch_scope_removes_checkpoints_on_exit(spark):
    def list_checkpoints():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*"))

    before = list_checkpoints()
    with scratch_scope():
        checkpoint_rows(spark.range(3))
        assert list_checkpoints() > before
    assert list_checkpoints() == before


def test_publish_is_atomic_and_completed_output_is_reused(spark, tmp_path):
    def write_then_fail(path):
        spark.range(1).write.parquet(path)
        stop()

    output = OutputFolder(spark, str(tmp_path))
    with pytest.raises(SimulatedFailure):
        output.publish("numbers", write_then_fail)
    assert not list(tmp_path.rglob("*.parquet"))
    assert sorted_tuples(output.table("numbers", lambda: spark.range(2))) == [
        (0,),
        (1,),
    ]
    assert sorted_tuples(output.table("numbers", stop)) == [(0,), (1,)]


def test_output_folder_rejects_different_inputs_or_settings(spark, tmp_path):
    OutputFolder.for_run(str(tmp_path), {"numbers": spark.range(5)}, {"k": (1, 2)})
    OutputFolder.for_run(
        str(tmp_path), {"numbers": spark.range(4, -1, -1, 2)}, {"k": (1, 2)}
    )
    for numbers_df, run_settings in (
        (spark.range(1, 6), {"k": (1, 2)}),
        (spark.range(5), {"k": (1, 3)}),
    ):
        with pytest.raises(ValueError, match="other inputs or settings"):
            OutputFolder.for_run(str(tmp_path), {"numbers": numbers_df}, run_settings)
