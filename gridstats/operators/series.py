"""Hourly series per zone: fill their gaps, and find the cleanest hours to run a job.

Rows are reduced to one per zone and hour before any window runs, so a zone's
window holds at most the hours of its reporting period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import add_hours, epoch_micros, fingerprint, from_epoch_micros, past_hour, snapshot_of
from ..functions.calendar import HOUR_MICROS
from ..schema import READING_COLUMNS


def _hour(ts: str) -> Column:
    """The whole hour that a timestamp falls in."""
    return from_epoch_micros(epoch_micros(ts) - past_hour(ts))


def _filled(measure: str) -> Column:
    """A measured value, or one on the straight line between the nearest ones at the same hour of day."""
    in_order = Window.partitionBy("zone_id", "hour").orderBy("ts")
    # The next value is the last one seen from the other end, so that both windows grow row by row.
    from_end = Window.partitionBy("zone_id", "hour").orderBy(F.desc("ts"))
    known = F.when(F.col(measure).isNotNull(), F.struct(epoch_micros("ts").alias("at"), F.col(measure).alias("value")))
    before = F.last(known, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.last(known, ignorenulls=True).over(from_end.rowsBetween(Window.unboundedPreceding, 0))
    share = (epoch_micros("ts") - before["at"]) / F.nullif(after["at"] - before["at"], F.lit(0))
    return F.coalesce(F.col(measure), before["value"] + (after["value"] - before["value"]) * share, before["value"], after["value"])


def complete_hourly_series(readings: DataFrame) -> DataFrame:
    """One row for every hour between a zone's first and last reading, without gaps.

    An hour's value is the mean of its possible values (carbon intensity from
    0 up, carbon-free share from 0 to 100) in the latest snapshot that has any;
    identical rows count once. Other hours are filled from the days around
    them, and marked. NULL is left only where a zone has no value at that hour
    of any day.
    """
    carbon, cfe = F.col("carbon_direct"), F.col("cfe_pct")
    others = [c for c in READING_COLUMNS if c not in ("zone_id", "ts", "carbon_direct", "cfe_pct")]
    measured = (
        # Rows are told apart without moving their texts.
        readings.select("zone_id", "ts", "carbon_direct", "cfe_pct", F.coalesce(snapshot_of("source_file"), F.lit("")).alias("snapshot"), fingerprint(*others).alias("others"))
        .distinct()
        .select(
            "zone_id",
            F.hour("ts").alias("hour"),
            F.array(_hour("ts")).alias("times"),
            "snapshot",
            F.when((carbon >= 0) & (carbon < float("inf")), carbon).alias("carbon"),
            F.when((cfe >= 0) & (cfe <= 100), cfe).alias("cfe"),
        )
    )
    named = readings.groupBy("zone_id", "country").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    zones = named.groupBy("zone_id").agg(F.min("country").alias("country"), _hour(F.min("first")).alias("first"), _hour(F.max("last")).alias("last"))
    daily = zones.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).withColumn("start", add_hours("first", F.pmod(F.col("hour") - F.hour("first"), F.lit(24))))
    hours = daily.select("zone_id", "country", "hour", F.when(F.col("start") <= F.col("last"), F.sequence("start", "last", F.expr("interval 1 day"))).alias("times"))

    # All rows of a zone and hour of day meet once; every step from here on works within those.
    together = measured.unionByName(hours, allowMissingColumns=True).repartition("zone_id", "hour").withColumn("ts", F.explode("times"))
    per_snapshot = together.groupBy("zone_id", "hour", "ts", "country", "snapshot").agg(F.avg("carbon").alias("carbon"), F.avg("cfe").alias("cfe"))
    latest = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.col("snapshot"))).alias(c)
    hourly = per_snapshot.groupBy("zone_id", "hour", "ts").agg(F.max("country").alias("country"), latest("carbon"), latest("cfe"))
    series = hourly.select("*", _filled("carbon").alias("carbon_direct"), _filled("cfe").alias("cfe_pct"))
    return series.select(
        "zone_id",
        "ts",
        "country",
        "carbon_direct",
        "cfe_pct",
        (F.col("carbon").isNull() & F.col("carbon_direct").isNotNull()).alias("carbon_filled"),
        (F.col("cfe").isNull() & F.col("cfe_pct").isNotNull()).alias("cfe_filled"),
    )


def schedule_flexible_load(readings: DataFrame, hours: int = 4) -> DataFrame:
    """Per zone and day, the start at which a job of ``hours`` hours runs on the cleanest electricity.

    Only starts whose every hour has a value count; a job may run past
    midnight. Means are compared rounded to 6 decimals, and the earliest of
    equal starts wins.
    """
    if hours < 1:
        raise ValueError("a job takes at least one hour")
    hourly = readings.where(F.col("carbon_direct").isNotNull()).groupBy("zone_id", "ts").agg(F.avg("carbon_direct").alias("value"))
    slots = hourly.withColumn("past_hour", past_hour("ts")).withColumn("slot", ((epoch_micros("ts") - F.col("past_hour")) / HOUR_MICROS).cast("long"))
    job = Window.partitionBy("zone_id", "past_hour").orderBy("slot").rangeBetween(0, hours - 1)
    starts = slots.select("zone_id", "ts", F.avg("value").over(job).alias("carbon"), F.count("*").over(job).alias("n")).where(F.col("n") == hours)
    return starts.groupBy("zone_id", F.col("ts").cast("date").alias("day")).agg(
        F.count("*").alias("starts"),
        F.min(F.struct(F.round("carbon", 6), "ts"))["ts"].alias("best_start"),
        F.min("carbon").alias("best_carbon"),
        F.max("carbon").alias("worst_carbon"),
    )
