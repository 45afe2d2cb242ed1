"""Jobs that export runs as time-series points and read stored points back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import points as P
from ..session import stored, work_dir
from ..sources.points import deliver, parse_point_lines
from ._common import output_dir, table

DEDUPED_COLUMNS = ["measurement", "tag_set", "time", "field", "value", "written"]


def timing_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One point per recorded run, repeats kept."""
    return P.timing_points(table(spark, tables_dir, "run_timings"))


def write_line_protocol(spark: SparkSession, tables_dir: str, out_dir: str | None = None, sender=None) -> DataFrame:
    """Render the timing points as line protocol; executors give them to ``sender`` in batches or write text files."""
    out = output_dir(spark, "write_line_protocol", out_dir)
    lines = stored(P.line_protocol(P.timing_points(table(spark, tables_dir, "run_timings"))), work_dir(spark, "sent-lines"))
    deliver(lines, f"{out}/lines", sender)
    return lines


def scan_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored line-protocol points as one row per field value."""
    return parse_point_lines(table(spark, tables_dir, "point_lines"))


def _deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.dedupe_points(parse_point_lines(table(spark, tables_dir, "point_lines")))


def points_dedupe(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the last-write-wins rule and store the result as a table the run reports can read.

    Returns the stored table read back.
    """
    path = f"{output_dir(spark, 'points_dedupe', out_dir)}/points"
    _deduped(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*DEDUPED_COLUMNS)


def points_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.points_series(_deduped(spark, tables_dir))


def points_to_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.points_to_runs(_deduped(spark, tables_dir))


def report_api_from_points(spark: SparkSession, tables_dir: str, start=None, stop=None) -> DataFrame:
    return P.report_api_from_points(_deduped(spark, tables_dir), start, stop)
