"""The carbon forecast: its accuracy, and what it may and may not depend on."""

import pytest
from pyspark.sql import functions as F

from gridstats.operators.forecast import carbon_forecast, zone_curves
from gridstats.plans import grid
from compare import assert_same_rows, load_sql

CUTOFF = "2024-12-01 00:00:00"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_measured_values_and_accuracy(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    found = grid.carbon_forecast(spark, tables)
    assert_same_rows(found.drop("predicted"), tables, load_sql("gridstats.operators", "carbon_forecast_measured"))
    error = lambda c: F.avg(F.when(F.col("naive").isNotNull(), F.abs(F.col(c) - F.col("actual"))))
    predicted, naive = found.agg(error("predicted"), error("naive")).first()
    assert predicted <= 0.75 * naive


def _forecast(spark, rows):
    readings = spark.createDataFrame(rows, "zone_id string, ts string, carbon_direct double").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    found = carbon_forecast(readings, zone_curves(readings, CUTOFF), CUTOFF).collect()
    return {(r["zone_id"], r["ts"].hour): r for r in found}


PAST = [("A", f"2024-11-{day:02d} {hour:02d}:00:00", 100.0 + hour) for day in range(1, 31) for hour in range(24)]


def test_later_measures_do_not_change_the_forecast(spark):
    later = [("A", "2024-12-01 05:00:00", 1.0), ("new", "2024-12-01 06:00:00", 2.0), ("A", "2024-12-01 07:00:00", None)]
    one = _forecast(spark, PAST + later)
    two = _forecast(spark, PAST + [(z, t, v and v * 1000) for z, t, v in later])
    assert one.keys() == two.keys() == {("A", 5), ("new", 6)}
    for key, row in one.items():
        assert row["predicted"] == pytest.approx(two[key]["predicted"])
        assert 95 < row["predicted"] < 130
    assert one["A", 5]["naive"] == pytest.approx(105.0)
    assert one["new", 6]["naive"] is None


def test_forecast_without_usable_history(spark):
    rows = [("A", "2024-11-30 01:00:00", float("nan")), ("A", "2024-11-30 02:00:00", None), ("A", "2024-12-01 01:00:00", 5.0)]
    assert _forecast(spark, rows)["A", 1]["predicted"] == 0.0
    assert _forecast(spark, rows[2:])["A", 1]["predicted"] == 0.0
