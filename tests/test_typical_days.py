"""Typical days, against plain k-means runs and profiles worked out by hand."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridstats.operators import typical_days as days
from gridstats.plans import grid
from gridstats.plans._common import readings_table


def _expected_profiles(spark, tables):
    hours = defaultdict(list)
    for r in readings_table(spark, tables).select("zone_id", "ts", "carbon_direct").toPandas().itertuples():
        if r.carbon_direct is not None and np.isfinite(r.carbon_direct):
            hours[r.zone_id, r.ts.date(), r.ts.hour].append(r.carbon_direct)
    whole = defaultdict(dict)
    for (zone, day, hour), values in hours.items():
        whole[zone, day][hour] = np.mean(values)
    found = {key: np.array([v[h] for h in range(24)]) for key, v in whole.items() if len(v) == 24}
    return {key: v - v.mean() for key, v in found.items()}


def _plain_cost(points, k, rng):
    centres = points[rng.choice(len(points), k, replace=False)]
    old = None
    while True:
        apart = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
        group = apart.argmin(axis=1)
        if old is not None and (group == old).all():
            return apart.min(axis=1).sum()
        old = group
        centres = np.array([points[group == g].mean(axis=0) if (group == g).any() else centres[g] for g in range(k)])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_are_stable_and_as_tight_as_plain_runs(spark, data_root, tmp_out, folder):
    tables = f"{data_root}/{folder}"
    expected = _expected_profiles(spark, tables)
    rows = grid.typical_days(spark, tables, out_dir=tmp_out).collect()
    assert len(rows) == len(expected) and {(r["zone_id"], r["day"]) for r in rows} == expected.keys()
    if not rows:
        return
    points = np.array([expected[r["zone_id"], r["day"]] for r in rows])
    group = np.array([r["cluster"] for r in rows]) - 1
    k = min(6, len(np.unique(points.round(6), axis=0)))
    assert set(group) == set(range(k))
    centres = np.array([points[group == g].mean(axis=0) for g in range(k)])
    assert np.allclose([r["distance"] for r in rows], np.sqrt(((points - centres[group]) ** 2).sum(axis=1)))
    saved = {r["cluster"] - 1: r for r in spark.read.parquet(f"{tmp_out}/centres").collect()}
    assert all(np.allclose(saved[g]["profile"], centres[g]) and saved[g]["days"] == (group == g).sum() for g in range(k))
    total = sum(r["distance"] ** 2 for r in rows)
    assert ((points[:, None] - centres[None]) ** 2).sum(axis=2).min(axis=1).sum() >= 0.99 * total
    rng = np.random.default_rng(7)
    assert total <= 1.1 * np.median([_plain_cost(points, k, rng) for _ in range(10)]) + 1e-9


def _profiles(spark, shapes):
    rows = [("Z", dt.date(2024, 1, 1) + dt.timedelta(i), [float(x) for x in shape]) for i, shape in enumerate(shapes)]
    return spark.createDataFrame(rows, "zone_id string, day date, profile array<double>")


def test_few_different_profiles(spark):
    shapes = np.eye(24)[[0] * 40 + [1, 2]] * 0.7
    for k, groups in ((3, 3), (6, 3), (1, 1)):
        profiles = _profiles(spark, shapes)
        centres, found = days.typical_profiles(profiles, k)
        assert len(found) == groups
        assert days.assigned(profiles, centres).select("cluster").distinct().count() == groups


def test_no_complete_day(spark):
    readings = spark.createDataFrame([("Z", "2024-01-01 00:00:00", 1.0)], "zone_id string, ts string, carbon_direct double")
    profiles = days.day_profiles(readings.withColumn("ts", F.col("ts").cast("timestamp_ntz")))
    centres, groups = days.typical_profiles(profiles, 6)
    assert groups == [] and days.assigned(profiles, centres).count() == 0
