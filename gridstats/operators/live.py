"""Compares the live feed with the files delivered later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import period_label, snapshot_of


def _live_hours(messages: DataFrame) -> DataFrame:
    last = F.max(F.struct("arrived_at", "message_id", "carbon_direct"))["carbon_direct"]
    return messages.groupBy("zone_id", "ts").agg(last.alias("live"), F.min("arrived_at").alias("first_at"))


def _delivered_hours(readings: DataFrame) -> DataFrame:
    """The mean of each hour's latest snapshot."""
    per_snapshot = readings.groupBy("zone_id", "ts", snapshot_of("source_file").alias("snapshot")).agg(F.avg("carbon_direct").alias("mean"))
    return per_snapshot.groupBy("zone_id", "ts").agg(F.max(F.struct("snapshot", "mean"))["mean"].alias("delivered"))


def live_feed_accuracy(messages: DataFrame, readings: DataFrame) -> DataFrame:
    """Per zone and month: which hours each source has, how far live values are off, and how late they come.

    Covers the hours from the first to the last of the feed, which the scan of
    the readings is limited to.
    """
    first, last = messages.agg(F.min("ts"), F.max("ts")).first()
    delivered = readings.where(F.col("ts").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")))
    live = _live_hours(messages).withColumn("in_live", F.lit(1))
    both = live.join(_delivered_hours(delivered).withColumn("in_files", F.lit(1)), ["zone_id", "ts"], "full")
    error = F.col("live") - F.col("delivered")
    delay = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("first_at")) / 3_600_000_000
    return both.groupBy("zone_id", period_label("ts").alias("date")).agg(
        F.count_if(F.col("in_files").isNull()).alias("live_only"),
        F.count_if(F.col("in_live").isNull()).alias("delivered_only"),
        F.count_if(F.col("in_live").isNotNull() & F.col("in_files").isNotNull()).alias("both"),
        F.count(error).alias("compared"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
        F.avg(delay).alias("mean_delay"),
    )
