"""The clustered copy of the readings: nothing is lost, and a narrow question opens few files."""

import pytest
from pyspark.sql import functions as F
from gridstats.plans._common import readings_table
from gridstats.sources.clustered import read_clustered, write_clustered


def test_zone_and_month_open_few_files(spark, data_root, tmp_out):
    readings = readings_table(spark, f"{data_root}/sf0.01")
    write_clustered(readings, tmp_out, rows_per_file=500)
    files = len(read_clustered(spark, tmp_out).inputFiles())
    assert files > 60
    zones = [r[0] for r in readings.select("zone_id").distinct().collect()]
    for zone in zones:
        found = read_clustered(spark, tmp_out, zone, "2023-05-01", "2023-06-01")
        same = readings.where((F.col("zone_id") == zone) & F.col("ts").between("2023-05-01 00:00:00", "2023-05-31 23:59:59"))
        assert found.count() == same.count() and found.exceptAll(same).isEmpty()
        assert len(found.inputFiles()) <= files / 10
    assert read_clustered(spark, tmp_out, "no such zone").count() == 0


def test_many_rows_of_one_hour_fill_several_files(spark, data_root, tmp_out):
    one = readings_table(spark, f"{data_root}/sf0.001").limit(1)
    copies = one.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(10_000)))).drop("n")
    write_clustered(copies, tmp_out, rows_per_file=1000)
    assert spark.read.parquet(f"{tmp_out}/files").agg(F.max("n")).first()[0] < 4000


def test_empty_table(spark, data_root, tmp_out):
    write_clustered(readings_table(spark, f"{data_root}/sf0.001").where("false"), tmp_out)
    assert read_clustered(spark, tmp_out, stop="2024-01-01").count() == 0
