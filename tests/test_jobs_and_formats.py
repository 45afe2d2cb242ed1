"""Job side effects (files, timing rows, points), format round trips and the checks without SQL."""

import glob
import math
import os

import duckdb
import pytest

from gridstats.operators import points as P
from gridstats.plans import grid
from gridstats.sources.readings import read_readings, write_readings


def _csv_lines(folder):
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(part, encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    return lines


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


@pytest.mark.parametrize("fmt", ["csv", "parquet", "avro"])
def test_readings_round_trip_each_format(spark, data_root, tmp_out, fmt):
    src = read_readings(spark, f"{data_root}/odd/grid_readings.parquet", "parquet")
    eleven = src.drop("source_file")
    path = f"{tmp_out}/readings.{fmt}"
    write_readings(eleven, path, fmt)
    assert _rows(read_readings(spark, path, fmt)) == _rows(eleven)


def test_unknown_format_is_rejected(spark, tmp_out):
    with pytest.raises(ValueError):
        read_readings(spark, f"{tmp_out}/x.json", "json")


def test_yearly_stats_job_writes_csv_and_timing(spark, data_root, tmp_out):
    result = grid.yearly_stats(spark, f"{data_root}/sf0.001", out_dir=tmp_out, single_file=True)
    lines = _csv_lines(f"{tmp_out}/query_1")
    assert lines[0] == "date,country,carbon-mean,carbon-min,carbon-max,cfe-mean,cfe-min,cfe-max"
    assert len(lines) == result.count() + 1
    assert len(glob.glob(f"{tmp_out}/query_1/part-*.csv")) == 1
    timing = spark.read.parquet(f"{tmp_out}/run_timings").collect()
    assert len(timing) == 1 and timing[0].measurement == "t_q1" and timing[0].query_duration >= 0


def test_yearly_stats_same_from_every_format(spark, data_root, tmp_out):
    tables = f"{data_root}/sf0.001"
    src = read_readings(spark, f"{tables}/grid_readings.parquet", "parquet").drop("source_file")
    expected = _rows(grid.yearly_stats(spark, tables, out_dir=f"{tmp_out}/base"))
    for fmt in ("csv", "avro"):
        path = f"{tmp_out}/readings.{fmt}"
        write_readings(src.repartition(5), path, fmt)
        got = _rows(grid.yearly_stats(spark, tables, out_dir=f"{tmp_out}/{fmt}", readings_path=path, fmt=fmt))
        assert len(got) == len(expected)
        for g, e in zip(got, expected):
            assert g[:2] == e[:2] and all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(g[2:], e[2:]) if a is not None)


def test_monthly_result_set_job(spark, data_root, tmp_out):
    tables = f"{data_root}/sf0.01"
    cached = _rows(grid.monthly_result_set(spark, tables, out_dir=f"{tmp_out}/a", cache=True))
    plain = _rows(grid.monthly_result_set(spark, tables, out_dir=f"{tmp_out}/b", cache=False))
    assert cached == plain
    for name in ("by_date", "by_carbon_intensity_top", "by_carbon_intensity_bottom", "by_cfe_top", "by_cfe_bottom"):
        lines = _csv_lines(f"{tmp_out}/a/{name}")
        assert lines[0] == "date,carbon-intensity,cfe"
        assert len(lines) - 1 == sum(1 for r in cached if r[0] == name)
    points = spark.read.text(f"{tmp_out}/a/points").collect()
    assert len(points) == sum(1 for r in cached if r[0] == "by_date")
    assert all(p.value.startswith("query_2 ") for p in points)
    assert spark.read.parquet(f"{tmp_out}/a/run_timings").first().measurement == "t_q2"


def test_yearly_and_monthly_points(spark, data_root, tmp_out):
    tables = f"{data_root}/odd"
    yearly = grid.yearly_stats(spark, tables, out_dir=f"{tmp_out}/y")
    pts = {(p.tags["country"], p.time.year): p for p in grid.yearly_points(spark, tables, out_dir=tmp_out).collect()}
    for r in yearly.collect():
        fields = {k: r[v] for k, v in P.YEARLY_FIELDS.items() if r[v] is not None and math.isfinite(r[v])}
        if not fields:
            assert (r.country, int(r.date)) not in pts
            continue
        p = pts[(r.country, int(r.date))]
        assert p.measurement == "query_1" and (p.time.month, p.time.day, p.time.hour) == (1, 1, 0)
        assert p.fields == pytest.approx(fields)
    monthly = {r.date: r for r in grid.monthly_means(spark, tables, out_dir=f"{tmp_out}/m").collect()}
    mp = grid.monthly_points(spark, tables, out_dir=f"{tmp_out}/mp").collect()
    assert len(mp) == sum(1 for r in monthly.values() if r.carbon_intensity is not None or r.cfe is not None)
    for p in mp:
        r = monthly[f"{p.time.year:04d}_{p.time.month:02d}"]
        assert p.tags == {} and p.time.day == 1
        assert p.fields == {k: v for k, v in (("carbon-intensity", r.carbon_intensity), ("cfe", r.cfe)) if v is not None}


def test_carbon_quantiles_within_rank_error(spark, data_root):
    tables = f"{data_root}/odd"
    con = duckdb.connect()
    groups = {}
    for country, year, v in con.execute(
        f"SELECT country, year(ts), carbon_direct FROM read_parquet('{tables}/grid_readings.parquet') "
        "WHERE carbon_direct IS NOT NULL"
    ).fetchall():
        groups.setdefault((country, year), []).append(v)
    got = grid.carbon_quantiles(spark, tables).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.country, r.year)])
        n = len(values)
        assert r["values"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target, slack = math.ceil(q * n), max(1, 0.01 * n)
            assert any(abs(i + 1 - target) <= slack for i, v in enumerate(values) if v == r[col]), (col, r)


def test_upsert_latest_readings(spark, data_root, tmp_out):
    tables = f"{data_root}/odd"
    got = grid.upsert_latest_readings(spark, tables, out_dir=tmp_out)
    con = duckdb.connect()
    src = f"read_parquet('{tables}/grid_readings.parquet')"
    latest = dict(
        ((z, t), s) for z, t, s in con.execute(
            f"SELECT zone_id, ts, max(regexp_extract(source_file, 'snapshots/([^/]*)/', 1)) FROM {src} GROUP BY ALL"
        ).fetchall()
    )
    all_rows = set(con.execute(f"SELECT * FROM {src}").fetchall())
    rows = got.collect()
    assert len(rows) == len(latest) == len({(r.zone_id, r.ts) for r in rows})
    for r in rows:
        assert tuple(r) in all_rows
        assert r.source_file.split("/")[1] == latest[(r.zone_id, r.ts)]
    again = grid.upsert_latest_readings(spark, tables, out_dir=tmp_out)
    assert _rows(again) == sorted((tuple(r) for r in rows), key=_key)


def test_monthly_means_sql_form_equals_dataframe_form(spark, data_root):
    tables = f"{data_root}/odd"
    assert grid.monthly_means_sql(spark, tables).collect() == grid.monthly_means(spark, tables, out_dir=None).collect()
    assert grid.monthly_means_sql(spark, tables, country="It'aly").count() == 0


def test_read_raw_csv_files_picks_hourly_files(spark, tmp_path):
    from gridstats.sources.readings import read_raw_csv_files, union_all

    # Made-up delivered files: one hourly file with a header and a quoted comma, one daily file to ignore.
    (tmp_path / "IT-1_2021_hourly.csv").write_text(
        "Datetime (UTC),Country\n2021-01-01 00:00:00,Italy,Z,IT-1,1.5,2,3,4,\"a,b\",true,M\n", encoding="utf-8"
    )
    (tmp_path / "IT-1_2021_daily.csv").write_text("h\n2021-01-01 00:00:00,Italy,Z,IT-1,9,9,9,9,s,false,\n", encoding="utf-8")
    rows = read_raw_csv_files(spark, str(tmp_path)).collect()
    assert [(r.country, r.carbon_direct, r.data_source, r.source_file) for r in rows] == [
        ("Italy", 1.5, "a,b", "IT-1_2021_hourly.csv")
    ]
    df = read_raw_csv_files(spark, str(tmp_path))
    assert union_all([df, df, df]).count() == 3
