"""Daily summaries of run times, from which percentiles of any range of days follow.

A summary holds the number, minimum and maximum of a group's runs on a day and a
mergeable KLL sketch of their times. Its size is bounded however many runs there
are, and questions about past days never read the runs again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import period_label
from .reports import distinct_runs

GROUP = ("measurement", "api", "custom")
#: Values that a sketch keeps at least. Its ranks are off by 0.3% at most with this many (99% confidence); fewer values are held exactly.
SKETCH_SIZE = 1000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def summarise(runs: DataFrame) -> DataFrame:
    """One summary per group and day; runs identical in all columns count once."""
    kept = distinct_runs(runs)
    return kept.groupBy(*GROUP, F.to_date("ts").alias("day")).agg(
        F.count("query_duration").alias("runs"),
        F.min("query_duration").alias("min"),
        F.max("query_duration").alias("max"),
        F.kll_sketch_agg_double("query_duration", SKETCH_SIZE).alias("sketch"),
    )


def store_summaries(runs: DataFrame, path: str) -> DataFrame:
    """Put the summaries of ``runs`` in place of those stored for the same months and return all stored ones."""
    parts = summarise(runs).withColumn("month", period_label("day"))
    parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    return stored_summaries(runs.sparkSession, path)


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("month")


def _answers(over=lambda c: c) -> list[Column]:
    """Counts, extremes and percentiles of merged summaries, as an aggregate or over a window."""
    merged = over(F.kll_merge_agg_double("sketch", SKETCH_SIZE))
    at = {name: F.kll_sketch_get_quantile_double(merged, F.lit(q)).alias(name) for name, q in PERCENTILES.items()}
    return [over(F.sum("runs")).alias("runs"), over(F.min("min")).alias("min"), *at.values(), over(F.max("max")).alias("max")]


def percentiles_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Percentiles per group over the days from ``first`` to ``last``."""
    return summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).groupBy(*GROUP).agg(*_answers())


def rolling_percentiles(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Percentiles per group and day over the ``days`` days up to it; a group has one summary per calendar day at most."""
    up_to = Window.partitionBy(*GROUP).orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return summaries.select(*GROUP, "day", *_answers(lambda c: c.over(up_to)))
