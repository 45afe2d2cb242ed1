"""A copy of the readings whose files each hold a few zones over a short time.

Rows are laid along a curve that alternates between the bits of the zone and
those of the day, so that a file covers a small range of both. An index of the
files says which zones and times each one holds; a reader opens only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import epoch_micros

#: The curve tells so many powers of two of zones and of times apart.
BITS = 12
ROWS_PER_FILE = 5_000_000


def _scaled(place: Column, count: Column) -> Column:
    """A place from 0 to ``count`` - 1 as a number of BITS bits."""
    return F.floor(place / count * (1 << BITS)).cast("long")


def _alternated(a: Column, b: Column) -> Column:
    """The bits of both numbers by turns, the highest first."""
    bits = [F.shiftleft(F.shiftright(n, i).bitwiseAND(F.lit(1)), 2 * i + up) for i in range(BITS) for n, up in ((a, 1), (b, 0))]
    return sum(bits[1:], bits[0])


def _on_curve(readings: DataFrame) -> DataFrame:
    """The readings with their place on the curve as ``curve`` and a running number as ``row``. Zones are numbered by country and id."""
    zones = readings.groupBy(F.col("country").alias("of"), F.col("zone_id").alias("zone")).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    every = Window.partitionBy()
    numbered = zones.select(
        "of", "zone",
        _scaled(F.row_number().over(Window.orderBy("of", "zone")) - 1, F.count(F.lit(1)).over(every)).alias("place"),
        epoch_micros(F.min("first").over(every)).alias("from"),
        epoch_micros(F.max("last").over(every)).alias("to"),
    )
    time = _scaled(epoch_micros("ts") - F.col("from"), F.col("to") - F.col("from") + 1)
    placed = readings.withColumn("row", F.monotonically_increasing_id()).join(numbered, F.col("country").eqNullSafe(F.col("of")) & F.col("zone_id").eqNullSafe(F.col("zone")))
    return placed.withColumn("curve", _alternated(F.col("place"), F.coalesce(time, F.lit(0)))).drop("of", "zone", "place", "from", "to")


def write_clustered(readings: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Overwrite ``path`` with the readings as clustered Parquet files and the index of those files.

    Many rows of one zone and time are dealt over several files, as rows at
    one place on the curve are told apart by a running number.
    """
    files = max(1, -(-readings.count() // rows_per_file))
    laid = _on_curve(readings).repartitionByRange(files, "curve", "row").sortWithinPartitions("country", "zone_id", "ts").drop("curve", "row")
    laid.write.mode("overwrite").parquet(f"{path}/rows")
    written = readings.sparkSession.read.schema(readings.schema).parquet(f"{path}/rows")
    index = written.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("zone_id").alias("zones"), F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    index.write.mode("overwrite").parquet(f"{path}/files")


def read_clustered(spark: SparkSession, path: str, zone: str | None = None, start: str | None = None, stop: str | None = None) -> DataFrame:
    """The stored readings of a zone from ``start`` up to, but not including, ``stop``; only files that may hold some are opened."""
    rows, index = spark.read.parquet(f"{path}/rows"), spark.read.parquet(f"{path}/files")
    wanted, holds = F.lit(True), F.lit(True)
    if zone is not None:
        wanted, holds = wanted & (F.col("zone_id") == zone), holds & F.array_contains("zones", zone)
    if start is not None:
        since = F.lit(start).cast("timestamp_ntz")
        wanted, holds = wanted & (F.col("ts") >= since), holds & (F.col("last") >= since)
    if stop is not None:
        until = F.lit(stop).cast("timestamp_ntz")
        wanted, holds = wanted & (F.col("ts") < until), holds & (F.col("first") < until)
    if zone is start is stop is None:
        return rows
    files = [f"{path}/rows/{r['file']}" for r in index.where(holds).select("file").collect()]
    return spark.read.schema(rows.schema).parquet(*files).where(wanted) if files else rows.where(F.lit(False))
