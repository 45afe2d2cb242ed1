"""The store of deliveries: each file once, means of touched months only, and stops at any point."""

import pathlib

import pytest
from compare import _close, _norm, _round_key, assert_same_rows, load_sql

from gridstats.operators import deliveries, stats
from gridstats.plans import grid


def rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_round_key)


def same(a, b):
    a, b = rows(a), rows(b)
    assert len(a) == len(b) and all(_close(x, y) for r, s in zip(a, b) for x, y in zip(r, s))


@pytest.fixture(scope="module")
def readings(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/grid_readings.parquet")


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_report_matches_sql(spark, data_root, tables):
    assert_same_rows(grid.load_new_deliveries(spark, f"{data_root}/{tables}"), f"{data_root}/{tables}", load_sql("gridstats.operators", "load_new_deliveries"))


def parts(root):
    return {p.name: p.stat().st_mtime_ns for p in pathlib.Path(root, "means").glob("date=*")}


def test_each_file_counts_once(spark, readings, tmp_out):
    first = readings.where("source_file like '%2024_hourly%' and source_file not like 'snapshots/2024-0%'")
    early = readings.where("ts < '2021-03-01'")
    assert deliveries.load_deliveries(first, tmp_out) == first.select("source_file").distinct().count()
    assert deliveries.load_deliveries(first, tmp_out) == 0
    before = parts(tmp_out)
    # Made up: two months of a new file.
    more = early.selectExpr("* except (source_file)", "'snapshots/2020-01-01/x.csv' source_file")
    assert deliveries.load_deliveries(more.unionByName(first), tmp_out) == 1
    changed = {name for name, at in parts(tmp_out).items() if before.get(name) != at}
    assert changed == {f"date={r.d}" for r in more.selectExpr("date_format(ts, 'yyyy_MM') d").distinct().collect()}
    every = first.unionByName(more.select(first.columns))
    same(deliveries.stored_means(spark, tmp_out), stats.monthly_means_by_country(every))
    assert deliveries.stored_rows(spark, tmp_out).count() == every.count()


@pytest.mark.parametrize("stop", ["_record", "refresh_means"])
def test_new_run_after_a_stop(spark, readings, tmp_out, monkeypatch, stop):
    half = readings.where("hash(source_file) % 2 = 0")
    deliveries.load_deliveries(half, tmp_out)
    with monkeypatch.context() as patched:
        patched.setattr(deliveries, stop, lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            deliveries.load_deliveries(readings, tmp_out)
    deliveries.load_deliveries(readings, tmp_out)
    same(deliveries.stored_means(spark, tmp_out), stats.monthly_means_by_country(readings))
    assert deliveries.stored_rows(spark, tmp_out).count() == readings.count()


def test_altered_file_is_reported(spark, readings, tmp_out):
    deliveries.load_deliveries(readings, tmp_out)
    assert deliveries.altered_files(readings, tmp_out).isEmpty()
    name = readings.first().source_file
    other = readings.where(f"not (source_file = '{name}' and hour(ts) = 5)")
    assert [r.source_file for r in deliveries.altered_files(other, tmp_out).collect()] == [name]
