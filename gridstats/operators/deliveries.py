"""A store of hourly readings that takes each delivered file once and keeps monthly means up to date.

Below its root folder the store has four tables, the first three with a part
``load=<n>`` for each load:

* ``readings``: the rows of all loaded files;
* ``months``: sums and counts of these rows per delivery, country and month;
* ``files``: one row per loaded file. It is written last, in one file, and only
  loads that it lists count, so a load that stopped midway is done again;
* ``means``: the monthly means per country, with a part for each month.

A load reads the new rows only. Means of the months it touches are put
together again from the sums; raw rows of earlier loads are never read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import period_label, snapshot_of
from ..schema import READING_COLUMNS, READINGS_WITH_SOURCE

FILES = "source_file string, delivery string, rows long, checksum decimal(38,0), load int"
MONTHS = "delivery string, country string, date string, rows long, carbon_sum double, carbon_n long, cfe_sum double, cfe_n long, load int"
MEANS = "country string, hours long, carbon_intensity double, cfe double, load int, date string"
SUMS = ("rows", "carbon_sum", "carbon_n", "cfe_sum", "cfe_n")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of the store; without rows before the first load."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """(source_file, delivery, rows, checksum, load) of every file in the store."""
    return _read(spark, f"{root}/files", FILES)


def _last_load(spark: SparkSession, root: str) -> int:
    return loaded_files(spark, root).agg(F.coalesce(F.max("load"), F.lit(-1))).first()[0]


def _months(spark: SparkSession, root: str) -> DataFrame:
    """Sums per delivery, country and month of all complete loads."""
    return _read(spark, f"{root}/months", MONTHS).where(F.col("load") <= _last_load(spark, root))


def _described(rows: DataFrame) -> DataFrame:
    """Row count and checksum of every file; the order of its rows doesn't matter."""
    code = F.xxhash64(*READING_COLUMNS).cast("decimal(38,0)")
    return rows.groupBy("source_file", snapshot_of("source_file").alias("delivery")).agg(F.count("*").alias("rows"), F.sum(code).alias("checksum"))


def load_deliveries(readings: DataFrame, root: str) -> int:
    """Add the rows of all files that the store doesn't have yet and return how many files that were.

    Loading the same files again changes nothing. After a stop at any point, a
    new run neither loses nor doubles rows. Loads must not run side by side.
    """
    spark = readings.sparkSession
    number = _last_load(spark, root) + 1
    known = loaded_files(spark, root).select("source_file")
    # Only the names are read to see what is new.
    names = readings.select("source_file").distinct().join(known, "source_file", "left_anti")
    files = 0
    if not names.isEmpty():
        new = readings.select(*READING_COLUMNS).join(names, "source_file", "left_semi")
        new.select(*READING_COLUMNS).write.mode("overwrite").parquet(f"{root}/readings/load={number}")
        rows = spark.read.schema(READINGS_WITH_SOURCE).parquet(f"{root}/readings/load={number}")
        sums = rows.groupBy(snapshot_of("source_file").alias("delivery"), "country", period_label("ts").alias("date")).agg(
            F.count("*").alias("rows"),
            F.sum("carbon_direct").alias("carbon_sum"),
            F.count("carbon_direct").alias("carbon_n"),
            F.sum("cfe_pct").alias("cfe_sum"),
            F.count("cfe_pct").alias("cfe_n"),
        )
        sums.write.mode("overwrite").parquet(f"{root}/months/load={number}")
        _record(_described(rows), root, number)
        files = loaded_files(spark, root).where(F.col("load") == number).count()
    refresh_means(spark, root)
    return files


def _record(files: DataFrame, root: str, number: int) -> None:
    """Make load ``number`` count. One file appears as a whole or not at all."""
    files.coalesce(1).write.mode("overwrite").parquet(f"{root}/files/load={number}")


def refresh_means(spark: SparkSession, root: str) -> None:
    """Replace the stored means of those months that have newer sums."""
    months, means = _months(spark, root), _read(spark, f"{root}/means", MEANS)
    newest = months.groupBy("date").agg(F.max("load").alias("newest"))
    held = means.groupBy(F.col("date").alias("of")).agg(F.max("load").alias("held"))
    stale = newest.join(held, F.col("date") == F.col("of"), "left").where("held is null or held < newest").select("date")
    dates = [r["date"] for r in stale.collect()]  # as many as the calendar has
    if not dates:
        return
    now = months.where(F.col("date").isin(dates)).groupBy("country", "date").agg(
        F.sum("rows").alias("hours"),
        F.try_divide(F.sum("carbon_sum"), F.sum("carbon_n")).alias("carbon_intensity"),
        F.try_divide(F.sum("cfe_sum"), F.sum("cfe_n")).alias("cfe"),
        F.max("load").alias("load"),
    )
    # The load is that of the month, so that a month is stale for all its countries or for none.
    now = now.withColumn("load", F.max("load").over(Window.partitionBy("date")))
    now.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(f"{root}/means")


def stored_means(spark: SparkSession, root: str) -> DataFrame:
    """The monthly means of every country over all loaded rows."""
    return _read(spark, f"{root}/means", MEANS).select("country", "date", "carbon_intensity", "cfe", "hours")


def stored_rows(spark: SparkSession, root: str) -> DataFrame:
    """All loaded readings."""
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in READINGS_WITH_SOURCE.fields)}, load int"
    return _read(spark, f"{root}/readings", schema).where(F.col("load") <= _last_load(spark, root)).select(*READING_COLUMNS)


def altered_files(readings: DataFrame, root: str) -> DataFrame:
    """(source_file, loaded_rows, rows) of loaded files that now come with other content; they are not loaded again."""
    held = loaded_files(readings.sparkSession, root).select("source_file", F.col("rows").alias("loaded_rows"), F.col("checksum").alias("loaded_checksum"))
    return _described(readings).join(held, "source_file").where("checksum <> loaded_checksum").select("source_file", "loaded_rows", "rows")


def delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """What each delivery brought to the months of each country, and the means over it and all earlier deliveries."""
    months = _months(spark, root).groupBy("delivery", "country", "date").agg(*[F.sum(c).alias(c) for c in SUMS])
    so_far = Window.partitionBy("country", "date").orderBy("delivery")
    total = {c: F.sum(c).over(so_far) for c in SUMS}
    return months.select(
        "delivery",
        "country",
        "date",
        F.col("rows").alias("new_rows"),
        total["rows"].alias("hours"),
        F.try_divide(total["carbon_sum"], total["carbon_n"]).alias("carbon_intensity"),
        F.try_divide(total["cfe_sum"], total["cfe_n"]).alias("cfe"),
    )
