"""Helpers that several text operators share."""

from __future__ import annotations

import tempfile
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text that a task turns into numpy arrays at a time.  A longer text is taken whole.
SLICE_BYTES = 2 << 20


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder.  A local session without one gets a temporary folder;
    on a cluster ``spark.checkpoint.dir`` has to name storage that all machines share."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="roadlake-llm-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that later steps
    neither repeat the work nor depend on the executors that did it."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Queries on DataFrames made inside remove their shuffle files when they end; else these
    stay on the disks until the driver happens to collect its garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def written(df: DataFrame, after: ExitStack | None = None) -> DataFrame:
    """Like :func:`checkpointed` for a large table of narrow rows: kept as compressed Parquet.
    With ``after``, its files are removed when that closes."""
    folder = f"{checkpoint_folder(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    with shuffles_dropped(df.sparkSession):
        df.write.option("compression", "zstd").parquet(folder)
    if after:
        path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
        after.callback(path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete, path, True)
    return df.sparkSession.read.parquet(folder)


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of a few megabytes: long documents make batches of the
    usual number of rows large, and each task holds several copies."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``size`` bytes in each piece."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // size
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def numbered() -> defaultdict:
    """A dictionary that numbers its keys from 0 in the order in which they are first looked up."""
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()


def small_or_shuffled(df: DataFrame, most_rows: int = 2_000_000) -> DataFrame:
    """``df``, a side of narrow rows, marked for broadcast if it is counted to be small; a
    larger one is left to a shuffled join."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
