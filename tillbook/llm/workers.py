"""Helpers for running vectorized NumPy and Arrow code on executors."""

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tillbook
from tillbook.llm.texts import SLICE_BYTES, Texts
from tillbook.sources.files import Folder
from tillbook.sources.scratch import get_checkpoint_root

_ARCHIVE = "tillbook-workers.zip"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ship_lock = threading.Lock()
_shipped_contexts: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was submitted as an archive."""
    package = Path(tillbook.__file__).parent
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        # Keep the archive for the application's lifetime: executors that start later need it too.
        root = Folder(spark, get_checkpoint_root(spark))
        folder = Folder(
            spark, root.make_temporary(f"tillbook-library-{uuid.uuid4().hex}")
        )
        folder.write_bytes(_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/{_ARCHIVE}")
        _shipped_contexts.add(spark.sparkContext)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up a step's shuffle files once its result is materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def to_utf8_bytes(text_col: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def map_text_batches(
    spark: SparkSession,
    batch_fn: Callable[[Texts], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``batch_fn`` to the ``text`` column as an Arrow UDF, in slices of whole texts."""
    ship_library(spark)

    @F.arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(batch_fn, Texts.of(texts).slices(slice_bytes))
            pa.default_memory_pool().release_unused()

    return process_batches(to_utf8_bytes())


def sum_over_batches(
    df: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_fn`` to every record batch and sum its length-``size`` arrays element-wise."""
    ship_library(df.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(map(count_fn, batches), np.zeros(size, np.int64))
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"place": indices, "total": counts[indices]})

    partial_sums = df.mapInArrow(sum_partition, "place long, total long")
    summed = partial_sums.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[summed["place"].to_numpy()] = summed["total"].to_numpy()
    return totals
