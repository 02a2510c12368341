"""Intermediate tables stored in the cluster's shared folder so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.sources.folders import Folder, OwnFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_scoped_folders: ContextVar[list[OwnFolder]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named in ``spark.checkpoint.dir``, which Spark's own checkpoints then use as well.

    Only a local session may leave it unset; it gets a temporary folder that goes when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_temp_folder(sc.master))
    return Folder(spark, configured_dir or sc.getCheckpointDir())


def new_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Return a unique scratch path in the shared folder."""
    folder = get_shared_folder(spark).new_child(prefix)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. Use for work that writes its results elsewhere.

    Folders created outside a scope are kept, since a DataFrame returned to the caller may still read them.
    """
    token = _scoped_folders.set([])
    try:
        yield
    finally:
        created_folders = _scoped_folders.get()
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage and giving Spark accurate size statistics."""
    return WorkingTable().replace(df)


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` for passes over whole vectors. Unlike ``materialize``, this is row-based and keeps partitions."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    _scoped_folders.get([]).append(OwnFolder(df.sparkSession, checkpoint_path))
    return checkpointed_df


class WorkingTable:
    """Stored state of an iterative algorithm. Each version is fully written before the previous one is deleted."""

    def __init__(self) -> None:
        self._folder: OwnFolder | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        folder = new_scratch_folder(spark, "table")
        df.write.parquet(folder.path)
        if self._folder is not None:
            self._folder.remove()
        self._folder = folder
        return spark.read.schema(df.schema).parquet(folder.path)


def _create_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="shelfwatch-")
    atexit.register(shutil.rmtree, path, ignore_errors=True)
    return path
