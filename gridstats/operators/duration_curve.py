"""Ranks all hours of each country by carbon intensity, without a task that holds a whole country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

#: The row number within a task takes up this many bits of Spark's increasing ids.
ROW_BITS = 33


def measured_hours(readings: DataFrame) -> DataFrame:
    """(country, zone_id, ts, carbon): the mean of all finite values of each zone and hour, with the zone's smallest country name."""
    finite = readings.where(F.abs("carbon_direct") < float("inf"))
    hours = finite.groupBy("zone_id", "ts").agg(F.avg("carbon_direct").alias("carbon"))
    zones = finite.select("zone_id", "country").distinct().groupBy("zone_id").agg(F.min("country").alias("country"))
    return hours.join(zones, "zone_id").select("country", "zone_id", "ts", "carbon")


def ranked_hours(hours: DataFrame, folder: str) -> DataFrame:
    """``hours`` with each one's position in its country, dirtiest first, and the share of hours up to it.

    Rows are sorted over all tasks and stored in ``folder`` with a running
    number. Then each task's part of a country only needs to know how many
    hours come before it, which a small table of counts tells.
    """
    order = [F.col("country"), F.round("carbon", 6).desc(), F.col("ts"), F.col("zone_id")]
    ordered = stored(hours.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id()), folder)
    part = F.shiftright("id", ROW_BITS)
    counts = ordered.groupBy(F.col("country").alias("of"), part.alias("part")).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    country = Window.partitionBy("of")
    before = F.sum("n").over(country.orderBy("part")) - F.col("n")
    starts = counts.select("of", "part", "first", before.alias("before"), F.sum("n").over(country).alias("total"))
    placed = ordered.join(starts, (F.col("country") == F.col("of")) & (part == F.col("part")))
    position = F.col("before") + F.col("id") - F.col("first") + 1
    return placed.select("country", "zone_id", "ts", "carbon", position.alias("position"), (position / F.col("total")).alias("share"))
