import os
import threading
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from shelfwatch.operators import skew
from shelfwatch.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import Tables, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder of sample tables below TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so the tests use one with daylight saving.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    with pytest.MonkeyPatch.context() as env_patch:
        # This environment variable overrides ``spark.local.dir``, where some tests look for shuffle files.
        env_patch.setenv("SPARK_LOCAL_DIRS", settings["spark.local.dir"])
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(pytestconfig) -> str:
    """Return the path to sample tables with enough signal for training (default: 25,000 ratings, 5,000 sites)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / pytestconfig.getoption("sample"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["awkward", "sample"])
def tables(request) -> Tables:
    return Tables(
        request.getfixturevalue(f"{request.param}_dir"),
        is_sample=request.param == "sample",
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings until the end of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def shuffled_bytes(spark):
    """Yield a function that returns the total size of the shuffle files created since its last call.

    Spark can delete shuffle files at any time, so a background thread polls for them.
    """
    local_dir = Path(spark.conf.get("spark.local.dir"))
    file_sizes = {}
    counted_files = set()
    stop_event = threading.Event()

    def scan_shuffle_files() -> None:
        for file in local_dir.glob("blockmgr-*/*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                file_sizes[file] = file_sizes.get(file) or file.stat().st_size

    def poll() -> None:
        while not stop_event.wait(0.2):
            scan_shuffle_files()

    def get_bytes_since_last_call() -> int:
        scan_shuffle_files()
        new_files = set(file_sizes) - counted_files
        counted_files.update(new_files)
        return sum(file_sizes[file] for file in new_files)

    get_bytes_since_last_call()
    threading.Thread(target=poll, daemon=True).start()
    yield get_bytes_since_last_call
    stop_event.set()


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return a function that reports the number of rows read from Parquet files since its last call."""
    counter = spark.sparkContext.accumulator(0)
    read_parquet = DataFrameReader.parquet

    def count_row() -> bool:
        counter.add(1)
        return True

    def get_and_reset_count() -> int:
        n_rows, counter.value = counter.value, 0
        return n_rows

    count_row_udf = F.udf(count_row, "boolean").asNondeterministic()
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda *args: read_parquet(*args).filter(count_row_udf()),
    )
    return get_and_reset_count


@pytest.fixture
def as_if_large(monkeypatch, settings):
    """Force large-data code paths on small inputs: split hot keys and disable auto-broadcast and AQE coalescing."""
    monkeypatch.setattr(skew, "HOT_ROWS", 20)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 10)
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
