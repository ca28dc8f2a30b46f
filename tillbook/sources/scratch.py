"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_DATA_SUBFOLDER = "rows"
_scoped_scratch_folders: ContextVar[list[tuple[Folder, str]]] = ContextVar(
    "scratch folders"
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint folder. Only local sessions fall back to the system temp folder."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the checkpoint root. It is deleted on application exit."""
    name = f"tillbook-{purpose}-{uuid.uuid4().hex}"
    root = Folder(spark, get_checkpoint_root(spark))
    path = root.make_temporary(name)
    _scoped_scratch_folders.get([]).append((root, name))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this block on exit. Required for streaming batches."""
    created_folders: list[tuple[Folder, str]] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for root, name in created_folders:
            root.remove(name)


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{_DATA_SUBFOLDER}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage and, unlike caching, survives executor loss. Downstream reads benefit
    from column pruning, and the planner sees the table's actual size.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, "step"))


def materialize_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, materializing each result.

    Once a step's result is written, its own scratch tables and the previous result are deleted, so
    at most two results are stored at a time regardless of the number of steps.
    """
    spark, previous_folder = df.sparkSession, None
    for step in steps:
        folder = create_scratch_folder(spark, "step")
        with scratch_scope():
            df = _write_and_reload(step(df), folder)
        if previous_folder:
            Folder(spark, previous_folder).remove(_DATA_SUBFOLDER)
        previous_folder = folder
    return df
