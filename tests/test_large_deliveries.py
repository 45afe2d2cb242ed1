"""Deliveries of any size: what a task or an executor holds doesn't grow with them."""

from datetime import datetime

from pyspark.sql import functions as F

from gridstats.operators import quality
from gridstats.schema import READING_COLUMNS, READINGS_WITH_SOURCE


def readings(spark, *rows):
    """Made-up readings of one zone: (time, carbon intensity, snapshot)."""
    fixed = dict.fromkeys(READING_COLUMNS) | {"country": "Italy", "zone_name": "North", "zone_id": "IT-1", "is_estimated": False}
    full = [fixed | {"ts": ts, "carbon_direct": carbon, "source_file": f"snapshots/{day}/a.csv"} for ts, carbon, day in rows]
    return spark.createDataFrame([tuple(r[c] for c in READINGS_WITH_SOURCE.fieldNames()) for r in full], READINGS_WITH_SOURCE)


def test_a_large_split_is_dealt_out_before_its_rows_are_compared(spark, tmp_out):
    rows = [(datetime(2024, month, 1, hour), float(day), f"2025-01-0{day}") for month in range(1, 13) for hour in range(24) for day in (2, 1)]
    parts = []

    def newest(found, *keys):
        parts.append(found.rdd.getNumPartitions())
        return quality.latest_per_zone_hour(found, *keys)

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for _ in range(2):
            table = quality.merge_months(spark, readings(spark, *rows).coalesce(1), f"{tmp_out}/t", READINGS_WITH_SOURCE, newest)
            assert sorted((r.ts, r.carbon_direct) for r in table.collect()) == sorted((ts, 2.0) for ts, day, _ in rows if day == 2)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert min(parts) > 1


def test_a_task_compares_a_bounded_number_of_rows(spark, tmp_out, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 100)
    times = [datetime(year, month, 1, hour) for year in (2021, 2022, 2023, 2024) for month in range(1, 13) for hour in range(24)]
    most = []

    def newest(found, *keys):
        most.append(found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return quality.latest_per_zone_hour(found, *keys)

    for day in (2, 1, 3):
        rows = readings(spark, *[(ts, float(day), f"2025-01-0{day}") for ts in times]).coalesce(1)
        table = quality.merge_months(spark, rows, f"{tmp_out}/t", READINGS_WITH_SOURCE, newest)
        assert sorted((r.ts, r.carbon_direct) for r in table.collect()) == [(ts, float(max(day, 2))) for ts in times]
    assert max(most) <= 300
