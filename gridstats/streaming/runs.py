"""Streaming jobs over recorded benchmark runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import points as P
from ..operators.reports import report_specs
from ..schema import TIMINGS
from ..sources.points import send_lines
from .sinks import current_table, landed, read_batches, run_to_completion, update_table, write_batch


def read_runs_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Run records arriving as Parquet files."""
    return landed(spark, TIMINGS, landing_dir, files_per_batch)


def run_timing_reports(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the API comparison report current as runs are recorded, and return it.

    Repeated writes of a run are dropped with streaming deduplication over
    all columns; the per-group running mean, deviation and count live in the
    state store and each batch emits the groups it changed. Every batch puts
    those into the stored group rows, which are few (one per measurement, API
    and year), and ranks them anew.
    """
    stored_groups = f"{out_dir}/report_groups"
    report = f"{out_dir}/report_api"
    spec = report_specs()["report_api"]
    runs = read_runs_stream(spark, landing_dir, files_per_batch)
    kept = runs.where(spec.predicate).dropDuplicates()
    groups = kept.groupBy("measurement", "api", F.year("ts").alias("year")).agg(
        F.avg("query_duration").alias("mean"),
        F.stddev_samp("query_duration").alias("stddev"),
        F.count("query_duration").alias("count"),
    )

    def ranked(current: DataFrame) -> DataFrame:
        w = Window.partitionBy("measurement", "year").orderBy(F.col("mean").asc(), F.col("api").asc_nulls_first())
        return current.withColumn("position", F.row_number().over(w).cast("int"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        current = update_table(batch, stored_groups, batch_id, ["measurement", "api", "year"])
        ranked(current).write.mode("overwrite").parquet(f"{report}/v={batch_id}")

    run_to_completion(groups.writeStream.outputMode("update").foreachBatch(publish), f"{out_dir}/_checkpoint_report")
    return ranked(current_table(spark, stored_groups)).select("measurement", "api", "year", "mean", "stddev", "count", "position")


def run_points_export(
    spark: SparkSession, landing_dir: str, out_dir: str, sender=None, files_per_batch: int | None = None
) -> DataFrame:
    """Export every recorded run as a line-protocol point as it arrives; return the lines delivered.

    Each batch is rendered on the executors and delivered either through
    ``sender`` (batched calls from the workers) or, by default, as text files
    under the batch id. A batch that is replayed after a restart is sent
    again, so delivery is at least once; the checkpoint keeps confirmed
    batches from being resent.
    """
    sink = f"{out_dir}/lines"

    def export(batch: DataFrame, batch_id: int) -> None:
        lines = P.line_protocol(P.timing_points(batch))
        if sender is None:
            write_batch(lines.select("line"), sink, batch_id)
        else:
            send_lines(lines, sender)

    run_to_completion(
        read_runs_stream(spark, landing_dir, files_per_batch).writeStream.foreachBatch(export),
        f"{out_dir}/_checkpoint_export",
    )
    if sender is not None:
        return spark.createDataFrame([], "line string")
    return read_batches(spark, sink).select("line").distinct()
