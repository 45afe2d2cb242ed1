"""The whole run: from raw provider files to saved results and a filled time-series store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import points as P
from ..operators import ranking as R
from ..operators import stats as S
from ..sources import raw as W
from ..sources.linestore import commit_lines, stored_lines
from ..sources.points import parse_point_lines, send_lines
from ..sources.readings import write_csv, write_readings
from ._common import RunClock, computed, output_dir, table


def publish_results(
    spark: SparkSession,
    tables_dir: str,
    country: str = "Italy",
    out_dir: str | None = None,
    sender: Callable[[list[str]], None] | None = None,
    stored: Callable[[SparkSession], DataFrame] | None = None,
) -> DataFrame:
    """Load the raw hourly files, save the yearly and monthly results and send them to the store.

    ``sender`` gets batches of line-protocol text, and ``stored`` returns the
    lines that the store then holds, as a ``line`` column. Without them the
    store is a folder below ``out_dir`` that takes the lines of a run all at
    once, in place of those of the run before.
    Returns the result points in the store, one row per field; the two timing
    points are sent too but not returned.
    """
    if (sender is None) != (stored is None):
        raise ValueError("a store needs both sender and stored")
    out = output_dir(spark, "publish_results", out_dir)
    readings, _ = W.ingest(table(spark, tables_dir, "raw_csv_lines"), f"{out}/readings", f"{out}/quarantine")
    for fmt in ("parquet", "avro"):
        write_readings(readings, f"{out}/readings.{fmt}", fmt)

    first, second = RunClock(), RunClock()
    with first.span("query"):
        yearly = computed(S.yearly_stats(readings))
        write_csv(yearly, f"{out}/query_1", S.YEARLY_HEADER)
    with second.span("query"):
        monthly = computed(S.monthly_means(readings, country, ordered=False))
        for name, result in R.result_tables(monthly).items():
            write_csv(result.orderBy("position").select("date", "carbon_intensity", "cfe"), f"{out}/query_2/{name}", S.MONTHLY_HEADER)

    runs = first.timing_row(spark, "t_q1").unionByName(second.timing_row(spark, "t_q2"))
    points = P.yearly_points(yearly).unionByName(P.monthly_points(monthly)).unionByName(P.timing_points(runs))
    if sender:
        send_lines(P.line_protocol(points), sender)
    else:
        commit_lines(P.line_protocol(points), f"{out}/points", "results")

    lines = stored(spark) if stored else stored_lines(spark, f"{out}/points")
    held = P.dedupe_points(parse_point_lines(lines.select(F.lit(0).alias("batch_id"), F.lit(0).alias("line_no"), "line")))
    results = held.where(F.col("measurement").isin("query_1", "query_2"))
    return results.select("measurement", "time", P.tag("country").alias("country"), "field", "value")
