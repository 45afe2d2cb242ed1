"""Data-quality checks and deduplication of the readings.

Readings arrive as snapshots (the date in ``source_file``); a later snapshot
may re-deliver zone-hours with changed values, and rows can repeat exactly.
The checks below are aggregations keyed by zone and hour. They first
aggregate over all columns or over (zone, hour, snapshot), so exact copies
collapse inside each task before anything is shuffled; a zone-hour delivered
many times therefore never brings its raw rows to a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import add_hours, fingerprint, hours_between, hours_in_year, past_hour, period_label, snapshot_of
from ..schema import MEASURES, READING_COLUMNS, READINGS_WITH_SOURCE
from ..session import discard, work_dir
from ..session import stored as keep

#: Range and consistency rules, in report order.
RULES = ("carbon_negative", "pct_out_of_range", "missing_measure", "method_missing", "zone_country_mismatch")

#: Countries whose zone ids must start with their code, and that code prefix.
ZONE_PREFIXES = {"Italy": "IT-", "Sweden": "SE-"}


def _pct_out(c: Column) -> Column:
    return (c < 0) | (c > 100)


def rule_checks() -> list[tuple[str, Column]]:
    """Each rule with the condition that breaks it; NULL comparisons do not break a rule."""
    mismatch = F.lit(False)
    for country, prefix in ZONE_PREFIXES.items():
        mismatch = mismatch | ((F.col("country") == country) & ~F.col("zone_id").startswith(prefix))
    return [
        ("carbon_negative", (F.col("carbon_direct") < 0) | (F.col("carbon_lifecycle") < 0)),
        ("pct_out_of_range", _pct_out(F.col("cfe_pct")) | _pct_out(F.col("renewable_pct"))),
        ("missing_measure", F.col("carbon_direct").isNull() | F.col("cfe_pct").isNull()),
        ("method_missing", (F.col("is_estimated") == F.lit(True)) & F.col("estimation_method").isNull()),
        ("zone_country_mismatch", mismatch),
    ]


def _broken_rules() -> Column:
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rule_checks()])
    return F.filter(flags, lambda r: r.isNotNull())


def validate_readings(readings: DataFrame) -> DataFrame:
    """One row per reading occurrence and rule it breaks; passing readings do not appear."""
    return readings.select(
        "zone_id", "ts", "source_file", F.explode(_broken_rules()).alias("rule"), "carbon_direct", "cfe_pct"
    )


def passing_readings(readings: DataFrame) -> DataFrame:
    """The readings that break no rule, unchanged."""
    return readings.where(F.size(_broken_rules()) == 0)


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Zone-hours delivered more than once.

    ``rows`` counts deliveries, ``versions`` distinct rows (NULLs equal),
    ``snapshots`` distinct snapshot dates, and ``conflicting`` whether the
    versions differ in a measure or the estimated flag.
    """
    values = [*MEASURES, "is_estimated"]
    texts = [c for c in READING_COLUMNS if c not in ("zone_id", "ts", *values)]
    # Whole rows only tell versions apart, so numbers that stand for them are moved in their place.
    rows = readings.select("zone_id", "ts", snapshot_of("source_file").alias("snapshot"), fingerprint(*values).alias("values"), fingerprint(*texts).alias("texts"))
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n")).repartition("zone_id", "ts")
    ends = F.min("least").alias("least"), F.max("greatest").alias("greatest")
    per_snapshot = distinct_rows.withColumns({"least": F.col("values"), "greatest": F.col("values")}).groupBy("zone_id", "ts", "snapshot").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions"), *ends
    )
    per_hour = per_snapshot.groupBy("zone_id", "ts").agg(
        F.sum("n").alias("rows"), F.sum("versions").alias("versions"), F.count("snapshot").alias("snapshots"), *ends
    )
    return per_hour.where(F.col("rows") > 1).select(
        "zone_id", "ts", "rows", "versions", "snapshots", (F.col("least") != F.col("greatest")).alias("conflicting")
    )


def zone_hour_coverage(readings: DataFrame) -> DataFrame:
    """Distinct hours present per zone and year against the hours of the year.

    Rows are first reduced to one per zone and day, which marks the hours it
    has as bits. Times off the full hour are marked apart, by how far off they are.
    """
    bit = F.call_function("shiftleft", F.lit(1), F.coalesce(F.hour("ts"), F.lit(0)))
    # The minimum of a text can't be hash-aggregated, so the rows are first reduced with the country as a key.
    named = readings.groupBy("zone_id", "country", F.to_date("ts").alias("day"), past_hour("ts").alias("past_hour")).agg(
        F.bit_or(bit).alias("hours"), F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    days = named.groupBy("zone_id", "day", "past_hour").agg(
        F.bit_or("hours").alias("hours"), F.sum("n").alias("n"), F.min("country").alias("country"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    per_year = days.groupBy("zone_id", F.year("day").alias("year")).agg(
        F.min("country").alias("year_country"),
        F.sum("n").alias("rows"),
        F.sum(F.bit_count("hours")).alias("hours_present"),
        F.min("first").alias("first_ts"),
        F.max("last").alias("last_ts"),
    )
    zone_country = F.min("year_country").over(Window.partitionBy("zone_id"))
    span = hours_between("first_ts", "last_ts") + 1
    return per_year.select(
        "zone_id",
        "year",
        zone_country.alias("country"),
        "rows",
        "hours_present",
        hours_in_year("year").alias("hours_in_year"),
        (F.col("hours_present") / hours_in_year("year")).alias("coverage"),
        "first_ts",
        "last_ts",
        (span - F.col("hours_present")).alias("missing_in_span"),
    )


def missing_hour_gaps(readings: DataFrame) -> DataFrame:
    """Each run of consecutive missing hours inside a zone's reporting span.

    The window runs over distinct zone-hours; because the reporting period is
    fixed, one zone's partition is bounded by the hours of that period.
    """
    hours = readings.select("zone_id", "ts").distinct()
    w = Window.partitionBy("zone_id").orderBy("ts")
    nxt = hours.withColumn("next_ts", F.lead("ts").over(w))
    gaps = nxt.where(F.col("next_ts").isNotNull() & (hours_between("ts", "next_ts") > 1))
    return gaps.select(
        "zone_id",
        add_hours("ts", 1).alias("gap_start"),
        add_hours("next_ts", -1).alias("gap_end"),
        (hours_between("ts", "next_ts") - 1).alias("hours"),
    )


def snapshot_revisions(readings: DataFrame) -> DataFrame:
    """How the latest snapshot of a zone-hour changed the earliest one.

    Per snapshot the measures are averaged over its rows (non-NULL values),
    then the earliest and latest snapshot of each zone-hour are compared.
    """
    per_snapshot = readings.groupBy("zone_id", "ts", snapshot_of("source_file").alias("snapshot")).agg(
        F.avg("carbon_direct").alias("carbon"),
        F.avg("cfe_pct").alias("cfe"),
        F.bool_or(F.coalesce(F.col("is_estimated"), F.lit(False))).alias("estimated"),
    )
    snap = F.struct("snapshot", "carbon", "cfe", "estimated")
    per_hour = per_snapshot.groupBy("zone_id", "ts").agg(
        F.count(F.lit(1)).alias("snapshots"), F.min(snap).alias("old"), F.max(snap).alias("new")
    )
    return per_hour.where(F.col("snapshots") >= 2).select(
        "zone_id",
        "ts",
        F.col("old.snapshot").alias("old_snapshot"),
        F.col("new.snapshot").alias("new_snapshot"),
        F.col("old.carbon").alias("old_carbon"),
        F.col("new.carbon").alias("new_carbon"),
        (F.col("new.carbon") - F.col("old.carbon")).alias("carbon_delta"),
        F.col("old.cfe").alias("old_cfe"),
        F.col("new.cfe").alias("new_cfe"),
        (F.col("new.cfe") - F.col("old.cfe")).alias("cfe_delta"),
        F.col("old.estimated").alias("was_estimated"),
        F.col("new.estimated").alias("now_estimated"),
    )


def estimated_share(readings: DataFrame) -> DataFrame:
    """Share of estimated readings per zone and month, with the most common method.

    Counts per (zone, month, flag, method) are taken first; the second
    aggregation picks the top method with ``min(struct(-count, method))``,
    which breaks ties by the smallest text.
    """
    est = F.coalesce(F.col("is_estimated"), F.lit(False))
    counted = readings.groupBy(
        "zone_id", period_label("ts").alias("month"), est.alias("est"), "estimation_method"
    ).agg(F.count(F.lit(1)).alias("n"))
    eligible = F.col("est") & F.col("estimation_method").isNotNull()
    agg = counted.groupBy("zone_id", "month").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("est"), F.col("n")).otherwise(F.lit(0))).alias("estimated_rows"),
        F.min(F.when(eligible, F.struct((-F.col("n")).alias("neg_n"), F.col("estimation_method").alias("m")))).alias("top"),
        F.count(F.when(eligible, F.lit(1))).alias("methods"),
    )
    return agg.select(
        "zone_id",
        "month",
        "rows",
        "estimated_rows",
        (F.col("estimated_rows") / F.col("rows")).alias("estimated_share"),
        F.col("top.m").alias("top_method"),
        "methods",
    )


# ---------------------------------------------------------------- latest version per zone-hour


def latest_per_zone_hour(readings: DataFrame, keys: Sequence[str] = ("zone_id", "ts")) -> DataFrame:
    """One whole row per zone-hour, or per value of ``keys``, which include it: a row of the latest snapshot.

    ``max(struct(snapshot, ...all columns))`` is a partial aggregate, so the
    choice is made per task before the shuffle and again after it; among
    several rows of the latest snapshot it keeps the greatest, deterministically.
    """
    others = [c for c in READING_COLUMNS if c not in ("zone_id", "ts")]
    best = F.max(F.struct(snapshot_of("source_file").alias("_snapshot"), *others)).alias("best")
    return readings.groupBy(*keys).agg(best).select(*keys, *[f"best.{c}" for c in others])


def stored_months(spark: SparkSession, table_root: str, schema: T.StructType) -> DataFrame | None:
    """The table kept by :func:`merge_months`, with its ``month``; None before the first merge."""
    try:
        return spark.read.schema(T.StructType([*schema.fields, T.StructField("month", T.StringType())])).parquet(table_root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


#: A task that compares rows, which takes sorting them, is dealt about so many.
ROWS_PER_TASK = 1_000_000


def _tasks(rows: DataFrame) -> int:
    """How many tasks to deal ``rows`` out to: as many as run at once, and more for many rows."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))


def merge_months(spark: SparkSession, rows: DataFrame, table_root: str, schema: T.StructType, newest: Callable[..., DataFrame]) -> DataFrame:
    """Merge rows into a stored table from which ``newest`` keeps one row per zone and time.

    The table is partitioned by month. Only months that ``rows`` touch are
    read and replaced. Merging the same rows again changes nothing. What a task
    holds doesn't grow with the rows or the table. Returns the table.

    ``newest(rows, keys)`` keeps one row per value of ``keys``: zone, time and columns more.
    """
    staged, names = work_dir(spark, "merge"), schema.fieldNames()
    # Never null, so that rows sorted by month needn't be sorted again for the write.
    month = F.coalesce(period_label("ts"), F.lit("")).alias("month")
    # Rows are dealt out by their number, as their size in a shuffle, compressed, says little of the memory they take.
    # A zone-hour's rows from different splits don't meet until one of each is left, however many there are.
    dealt = rows.select("*", month, F.spark_partition_id().alias("split")).repartition(_tasks(rows), "month", "zone_id", "split")
    merged = keep(newest(dealt, ("month", "zone_id", "ts", "split")).select(*names), f"{staged}/new")
    held = stored_months(spark, table_root, schema)
    if held is not None:
        months = [r["month"] for r in merged.select(month).distinct().collect()]  # as many as the calendar has
        merged = held.where(F.col("month").isin(months)).select(*names).unionByName(merged)
    # In order of months, a task has few of them to write.
    ordered = merged.select("*", month).repartitionByRange(_tasks(merged), "month", "zone_id")
    merged = newest(ordered, ("month", "zone_id", "ts")).select(*names, "month")
    # Months are replaced one by one after all rows are written, so the table can be read until then.
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(table_root)
    discard(spark, staged)
    return merge_result(spark, table_root, schema)


def merge_result(spark: SparkSession, table_root: str, schema: T.StructType) -> DataFrame:
    """The rows of a merged table; none before the first merge."""
    held = stored_months(spark, table_root, schema)
    return spark.createDataFrame([], schema) if held is None else held.select(*schema.fieldNames())


def merge_snapshots(spark: SparkSession, readings: DataFrame, table_root: str) -> DataFrame:
    """Merge readings of any number of snapshots into a stored table of one row per zone-hour."""
    return merge_months(spark, readings.select(*READING_COLUMNS), table_root, READINGS_WITH_SOURCE, latest_per_zone_hour)
