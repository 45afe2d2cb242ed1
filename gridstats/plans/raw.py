"""Jobs over the raw provider files (``raw_csv_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import raw as W
from ._common import output_dir, table


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "raw_csv_lines")


def ingest_raw_hourly(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the hourly raw files into ``readings`` (partitioned by country) and ``quarantine``.

    Returns the readings table as written.
    """
    out = output_dir(spark, "ingest_raw_hourly", out_dir)
    readings, _ = W.ingest(raw_lines(spark, tables_dir), f"{out}/readings", f"{out}/quarantine")
    return readings


def quarantine_raw_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the ingestion and return the quarantine table written next to the readings."""
    out = output_dir(spark, "quarantine_raw_lines", out_dir)
    _, quarantined = W.ingest(raw_lines(spark, tables_dir), f"{out}/readings", f"{out}/quarantine")
    return quarantined


def parse_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.parse_line_fields(raw_lines(spark, tables_dir))


def raw_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.file_inventory(raw_lines(spark, tables_dir))
