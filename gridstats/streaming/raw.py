"""Continuous ingestion of raw provider files landing as line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schema import RAW_LINES, READING_COLUMNS, READINGS_WITH_SOURCE
from ..session import discard, work_dir
from ..sources import raw as W
from .sinks import landed, read_batches, run_to_completion, write_batch


def read_lines_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw lines arriving as Parquet files, each holding whole source files."""
    return landed(spark, RAW_LINES, landing_dir, files_per_batch)


def run_ingest_raw(
    spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Ingest newly landed raw files into ``readings`` and ``quarantine`` and return both.

    Each micro-batch is parsed with the batch rules and written under its
    batch id (readings partitioned by country), replacing any earlier
    attempt of the same batch; the checkpoint records which files were
    consumed, so a restart resumes with the next files.
    """
    readings_root = f"{out_dir}/readings"
    quarantine_root = f"{out_dir}/quarantine"

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        folder = work_dir(batch.sparkSession, "parsed-lines")
        readings, bad = W.split_lines(batch, folder)
        write_batch(readings.hint("rebalance", "country"), readings_root, batch_id, partition_by=["country"])
        write_batch(bad, quarantine_root, batch_id)
        discard(batch.sparkSession, folder)

    run_to_completion(
        read_lines_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(ingest_batch),
        f"{out_dir}/_checkpoint_ingest",
    )
    schema = T.StructType(READINGS_WITH_SOURCE.fields + [T.StructField("batch_id", T.LongType())])
    readings = read_batches(spark, readings_root, schema).select(*READING_COLUMNS)
    return readings, read_batches(spark, quarantine_root).drop("batch_id")
