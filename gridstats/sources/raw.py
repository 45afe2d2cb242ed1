"""Ingestion of raw provider CSV files held as text lines.

``raw_csv_lines`` has one row per line of a delivered file. Each line is
classified in a single pass of built-in expressions: skipped (empty or a
header), valid (parsed into a typed reading) or invalid (sent to quarantine
with the first reason it fails). No step shuffles; the readings table is
written partitioned by country straight from the scanning tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import csvline as L
from ..schema import READING_COLUMNS, READINGS_WITH_SOURCE
from ..session import discard, work_dir

#: Reasons a data line is quarantined, in the order they are checked.
REASONS = ("field_count", "bad_time", "bad_number", "bad_flag")

#: File name pattern: raw/<snapshot>/<zone_id>_<year>_<granularity>.csv, with an
#: optional ' (n)' copy number before '.csv'.
FILE_NAME = r"^raw/(\d{4}-\d{2}-\d{2})/([^/_]+)_(\d{4})_([A-Za-z]+)( \(\d+\))?\.csv$"

_MEASURE_POSITIONS = {"carbon_direct": 4, "carbon_lifecycle": 5, "cfe_pct": 6, "renewable_pct": 7}
_TEXT_POSITIONS = {"country": 1, "zone_name": 2, "zone_id": 3, "data_source": 8, "estimation_method": 10}


def hourly_files(lines: DataFrame) -> DataFrame:
    """Lines of files whose name contains 'hourly'; daily and monthly files are ignored."""
    return lines.where(F.col("file_name").contains("hourly"))


def _f(i: int) -> Column:
    return F.col(f"f{i}")


def classify(lines: DataFrame) -> DataFrame:
    """Classify every line.

    Returns the input columns plus ``clean`` (trimmed text), ``skipped``, the
    eleven unquoted fields ``f0`` to ``f10`` (NULL unless the line has exactly
    eleven fields) and ``reason`` (NULL for valid and for skipped lines).

    The work is laid out as successive projections that each compute a value
    once and hand it on as a column, so the optimizer has no reason to repeat
    the splitting for every field that is read.
    """
    step = lines.withColumn("clean", L.trimmed("line"))
    step = step.withColumn("skipped", L.is_skipped("clean")).withColumn("eleven", L.has_eleven_fields("clean"))
    step = step.withColumn("fields", F.when(~F.col("skipped") & F.col("eleven"), L.csv_fields("clean")))
    step = step.select(*lines.columns, "clean", "skipped", *[L.field("fields", i).alias(f"f{i}") for i in range(L.N_FIELDS)])
    step = step.withColumn("ts", L.parse_time(_f(0)))
    measures_ok = F.lit(True)
    for pos in _MEASURE_POSITIONS.values():
        measures_ok = measures_ok & L.measure_ok(_f(pos))
    reason = (
        F.when(F.col("skipped"), F.lit(None).cast("string"))
        .when(_f(0).isNull(), F.lit("field_count"))
        .when(F.col("ts").isNull(), F.lit("bad_time"))
        .when(~measures_ok, F.lit("bad_number"))
        .when(~L.flag_ok(_f(9)), F.lit("bad_flag"))
    )
    return step.withColumn("reason", reason)


def _keep(df: DataFrame, cond: Column, cols: list[Column]) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, projected to ``cols``.

    Written as ``explode(when(cond, array(struct(...))))``, which yields no
    row when the condition fails; unlike a filter, it is not pushed below
    the projections that compute the columns, so those run once per line.
    """
    row = F.struct(*cols)
    return df.select(F.explode(F.when(cond, F.array(row))).alias("_r")).select("_r.*")


def _valid(classified: DataFrame) -> Column:
    return ~F.col("skipped") & F.col("reason").isNull()


def _reading_columns() -> list[Column]:
    cols = {
        "ts": F.col("ts"),
        "is_estimated": L.flag_value(_f(9)),
        "source_file": F.col("file_name"),
    }
    cols.update({name: L.measure_value(_f(pos)) for name, pos in _MEASURE_POSITIONS.items()})
    cols.update({name: L.empty_to_null(_f(pos)) for name, pos in _TEXT_POSITIONS.items()})
    return [cols[name].alias(name) for name in READING_COLUMNS]


_QUARANTINED = ("file_name", "line_no", "reason", "line")


def parse_readings(lines: DataFrame) -> DataFrame:
    """Typed readings of the valid data lines of hourly files, repeats kept.

    Empty text fields become NULL, 'n/a' and empty measures NULL, and
    ``source_file`` is the name of the file the line came from.
    """
    c = classify(hourly_files(lines))
    return _keep(c, _valid(c), _reading_columns())


def quarantine(lines: DataFrame) -> DataFrame:
    """Invalid data lines of hourly files with the first reason they fail and their original text."""
    c = classify(hourly_files(lines))
    bad = ~F.col("skipped") & F.col("reason").isNotNull()
    return _keep(c, bad, [F.col(name) for name in _QUARANTINED])


def split_lines(lines: DataFrame, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The readings and the quarantined lines of hourly files, parsed once.

    Every data line is classified and stored in ``folder``, by default a new
    work folder; both results read that copy.
    """
    c = classify(hourly_files(lines))
    reading = F.when(F.col("reason").isNull(), F.struct(*_reading_columns())).alias("reading")
    bad = F.when(F.col("reason").isNotNull(), F.struct(*_QUARANTINED)).alias("bad")
    path = folder or work_dir(lines.sparkSession, "parsed-lines")
    _keep(c, ~F.col("skipped"), [reading, bad]).write.parquet(path)
    parsed = lines.sparkSession.read.parquet(path)
    return parsed.where("reading is not null").select("reading.*"), parsed.where("bad is not null").select("bad.*")


def parse_line_fields(lines: DataFrame) -> DataFrame:
    """The line-based reading: country, year and month text and the two queried measures.

    Covers the valid data lines of hourly files; fields are taken as written.
    """
    c = classify(hourly_files(lines))
    cols = [
        F.col("file_name"),
        F.col("line_no"),
        _f(1).alias("country"),
        F.substring(_f(0), 1, 4).alias("year"),
        F.substring(_f(0), 6, 2).alias("month"),
        L.measure_value(_f(4)).alias("carbon_direct"),
        L.measure_value(_f(6)).alias("cfe_pct"),
    ]
    return _keep(c, _valid(c), cols)


def file_inventory(lines: DataFrame) -> DataFrame:
    """One row per raw file: name parts, line counts and whether line 1 is a header."""
    c = classify(lines)
    agg = c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~F.col("skipped"), F.lit(1))).alias("data_lines"),
        F.count(F.when(~F.col("skipped") & F.col("reason").isNull(), F.lit(1))).alias("valid_lines"),
        F.max(F.when(F.col("line_no") == 1, F.col("skipped") & (F.length(L.without_bom("clean")) > 0))).alias("header_ok"),
    )
    fits = F.col("file_name").rlike(FILE_NAME)

    def part(i: int) -> Column:
        return F.when(fits, F.regexp_extract("file_name", FILE_NAME, i))

    return agg.select(
        "file_name",
        part(1).alias("snapshot"),
        part(2).alias("zone_id"),
        part(3).cast("int").alias("year"),
        part(4).alias("granularity"),
        "lines",
        "data_lines",
        "valid_lines",
        F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
    )


def ingest(lines: DataFrame, readings_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the readings table partitioned by country and the quarantine table beside it.

    Both are overwritten, so re-running on the same files gives the same
    tables. Returns both tables read back.
    """
    folder = work_dir(lines.sparkSession, "parsed-lines")
    parsed, bad = split_lines(lines, folder)
    # Rows of a country meet before the write, so the number of files doesn't grow with the number of tasks.
    parsed.hint("rebalance", "country").write.mode("overwrite").partitionBy("country").parquet(readings_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    spark = lines.sparkSession
    discard(spark, folder)
    readings = spark.read.schema(READINGS_WITH_SOURCE).parquet(readings_path).select(*READING_COLUMNS)
    return readings, spark.read.parquet(quarantine_path)
