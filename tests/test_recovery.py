"""Cases that once lost rows or stopped a job: long fields, odd quotes, huge times, constant values and repeated merges."""

import pathlib

from gridstats.operators import quality, ranking, stats
from gridstats.plans import grid
from gridstats.plans import raw as plans_raw
from gridstats.sources import raw, readings
from gridstats.sources.points import parse_point_lines

REST = ",Italy,North,IT-00001,1.5,2,3,4,{source},true,"


def lines(spark, *texts):
    return spark.createDataFrame([("raw/2024-01-01/IT-00001_2024_hourly.csv", i, t) for i, t in enumerate(texts)], "file_name string, line_no bigint, line string")


def test_long_quoted_field_and_bad_lines(spark):
    good = "2024-01-01 00:00:00" + REST
    rows = lines(
        spark,
        good.format(source='"' + "a,b" * 40_000 + '"'),
        good.format(source='"He said ""no"", twice"'),
        good.format(source="odd").replace("North", 'No"rth'),
        ("2024-01-01 00:00:60" + REST).format(source="x"),
    )
    found, bad = raw.split_lines(rows)
    assert sorted(len(r.data_source) for r in found.collect()) == [19, 120_000]
    assert [(r.line_no, r.reason) for r in bad.orderBy("line_no").collect()] == [(2, "field_count"), (3, "bad_time")]


def test_unreadable_point_time_is_skipped(spark):
    rows = spark.createDataFrame([(1, 1, "m a=1 1700000000000000000"), (1, 2, "m a=1 1234567890123456789012345")], "batch_id bigint, line_no int, line string")
    assert [r.line_no for r in parse_point_lines(rows).collect()] == [1]


def test_constant_share_has_no_fit(spark):
    rows = spark.range(3000).selectExpr("'A' country", "cast(id % 97 as double) carbon_direct", "33.3D cfe_pct").repartition(7)
    fit = stats.carbon_cfe_fit(rows).first()
    assert (fit.n, fit.slope, fit.intercept, fit.r2) == (3000, None, None, None)


def test_merge_keeps_the_stored_table(spark, data_root, tmp_out):
    table = spark.read.parquet(f"{data_root}/sf0.001/grid_readings.parquet")
    later = table.where("ts < '2021-02-01'").limit(20).selectExpr("* except (source_file, carbon_direct)", "-5D carbon_direct", "'snapshots/2030-01-01/x.csv' source_file")
    first = quality.merge_snapshots(spark, table, f"{tmp_out}/t").count()
    for _ in range(2):
        merged = quality.merge_snapshots(spark, later, f"{tmp_out}/t")
        assert merged.count() == first == table.select("zone_id", "ts").distinct().count()
        assert merged.where("carbon_direct = -5").count() == later.select("zone_id", "ts").distinct().count()


def test_csv_fields_with_doubled_quotes(spark, tmp_out):
    # A made-up provider text with quotes and a comma.
    said = 'He said "no", twice'
    rows = spark.createDataFrame([(said, 1.5, 2.5, 3.5, 4.5, True, None)], "s string, a double, b double, c double, d double, e boolean, m string")
    table = rows.selectExpr("timestamp_ntz'2024-01-01 00:00:00' ts", "'Italy' country", "s zone_name", "'IT-1' zone_id", "a carbon_direct", "b carbon_lifecycle", "c cfe_pct", "d renewable_pct", "s data_source", "e is_estimated", "m estimation_method")
    readings.write_readings(table, f"{tmp_out}/t", "csv")
    (row,) = readings.read_readings(spark, f"{tmp_out}/t", "csv").collect()
    assert (row.zone_name, row.carbon_direct, row.renewable_pct, row.data_source, row.is_estimated) == (said, 1.5, 4.5, said, True)
    plain = "2024-01-01 00:00:00" + REST.format(source='"' + said.replace('"', '""') + '"')
    (tmp := pathlib.Path(tmp_out) / "raw").mkdir()
    (tmp / "IT-00001_2024_hourly.csv").write_text("header\n" + plain + "\n")
    (row,) = readings.read_raw_csv_files(spark, str(tmp)).collect()
    assert (row.carbon_direct, row.data_source, row.is_estimated) == (1.5, said, True)


def test_quoted_field_with_line_separators(spark):
    text = "a\x85b c\rd"
    rows = lines(spark, "2024-01-01 00:00:00" + REST.format(source=f'"{text}"'))
    assert raw.parse_readings(rows).first().data_source == text


def test_tag_keys_that_differ_only_by_escapes(spark):
    rows = spark.createDataFrame([(1, 1, r"m,a\b=1,a\\b=2 f=1 5"), (1, 2, r"m,a\b=1 f=1 5")], "batch_id bigint, line_no int, line string")
    assert [(r.line_no, r.tags) for r in parse_point_lines(rows).collect()] == [(2, {r"a\b": "1"})]


def test_months_with_nan_are_ranked(spark):
    rows = [("2024_01", 1.0, 5.0), ("2024_02", float("nan"), 4.0), ("2024_03", 3.0, None)]
    months = spark.createDataFrame(rows, "date string, carbon_intensity double, cfe double")
    assert [r.date for r in ranking.top_k(months, "carbon_intensity").collect()] == ["2024_02", "2024_03", "2024_01"]
    by_series = ranking.ranked_by_series(months.selectExpr("'A' country", "*"), ["country"]).where("measure = 'carbon_intensity'").orderBy("end", "position")
    assert [r.date for r in by_series.collect()] == ["2024_01", "2024_03", "2024_02", "2024_02", "2024_03", "2024_01"]


def test_jobs_leave_only_results(spark, data_root, tmp_out):
    def held():
        return {str(p) for p in pathlib.Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet")}

    before = held()
    grid.monthly_result_set(spark, f"{data_root}/sf0.001", out_dir=f"{tmp_out}/a").count()
    plans_raw.ingest_raw_hourly(spark, f"{data_root}/sf0.001", out_dir=f"{tmp_out}/b").count()
    grid.upsert_latest_readings(spark, f"{data_root}/sf0.001", out_dir=f"{tmp_out}/c").count()
    assert held() == before
