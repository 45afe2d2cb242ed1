"""Small helpers of the training-data operators: tables, scratch copies, files and names."""

from __future__ import annotations

import gc
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir

#: A word is a run of anything but the six ASCII white-space characters; ``bytes.split()`` cuts at the same ones.
WORD = r"[^\x20\x09-\x0D]+"

SLICE_ROWS = 1000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` below the shared scratch ``folder`` and read it back, which cuts its lineage."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Up to so many numbers of rows are sent to every task; more are shuffled.
SENDABLE_ROWS = 4_000_000


def sendable(ids: DataFrame) -> DataFrame:
    """A stored table of row numbers, to be broadcast if it is small enough, so that texts needn't move to be joined with it."""
    return F.broadcast(ids) if ids.count() <= SENDABLE_ROWS else ids


def free_shuffles(spark: SparkSession) -> None:
    """Have the files of finished shuffles deleted now: Spark does that when the driver collects garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def scratch(df: DataFrame, name: str) -> str:
    return work_dir(df.sparkSession, name)


def fresh(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def word_count(text: F.Column | str) -> F.Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(WORD)), F.lit(0)).cast("long")


def return_memory() -> None:
    """Give freed Arrow buffers back to the system; a reused Python worker would keep them beside the executor's heap."""
    pa.default_memory_pool().release_unused()


def raw_texts(column: pa.Array) -> Iterator[bytes]:
    """Each text as UTF-8 bytes, null as empty, a slice at a time."""
    for at in range(0, len(column), SLICE_ROWS):
        for x in column.slice(at, SLICE_ROWS).cast(pa.binary()).to_pylist():
            yield x or b""
    return_memory()


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough to hold as Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)
        return_memory()


def filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder that all executors share, and the folder's path on it."""
    if "://" not in uri and not uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), uri
    return pyarrow.fs.FileSystem.from_uri(uri)


def tasks(spark: SparkSession) -> int:
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
