"""Shared pieces of the jobs: loading tables, timing rows and SQL files."""

from __future__ import annotations

import datetime as _dt
import time
from contextlib import contextmanager
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from ..schema import TIMINGS
from ..session import work_dir
from ..sources.readings import read_readings, read_table, table_path


def readings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``grid_readings`` table of a folder of tables, read by its declared schema."""
    return read_readings(spark, table_path(tables_dir, "grid_readings"), "parquet", with_source=True)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def output_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    """``out_dir`` when given, else a fresh folder in the session's shared work area."""
    return out_dir.rstrip("/") if out_dir else work_dir(spark, name)


def computed(df: DataFrame) -> DataFrame:
    """A published result worked out once, so that writing and returning it share one run, in the same order.

    For tables with a row per country and period or per run configuration
    only: they are held by the session itself and leave no files behind.
    """
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def load_sql(package: str, name: str) -> str:
    """Text of a ``.sql`` file shipped inside a package of the library."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


class RunClock:
    """Wall-clock timer for one job run, turned into a ``run_timings`` row."""

    def __init__(self) -> None:
        self.start = time.perf_counter()
        self.started_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        self.marks: dict[str, float] = {}

    @contextmanager
    def span(self, name: str):
        t0 = time.perf_counter()
        try:
            yield
        finally:
            self.marks[name] = self.marks.get(name, 0.0) + time.perf_counter() - t0

    def timing_row(
        self,
        spark: SparkSession,
        measurement: str,
        api: str = "df",
        fmt: str | None = "parquet",
        cached: bool | None = None,
        coalesced: bool | None = None,
        custom: str | None = None,
        mode: str = "composed",
    ) -> DataFrame:
        """A one-row ``run_timings`` frame describing this run."""
        query = self.marks.get("query", time.perf_counter() - self.start)
        fs = self.marks.get("fs")
        influx = self.marks.get("influx")
        row = (
            self.started_at.replace(microsecond=(self.started_at.microsecond // 1000) * 1000),
            measurement,
            mode,
            api,
            fmt,
            cached,
            coalesced,
            custom,
            round(query, 3),
            None if fs is None else round(fs, 3),
            None if influx is None else round(influx, 3),
        )
        return spark.createDataFrame([row], TIMINGS)


def append_timing(row: DataFrame, path: str) -> None:
    """Append a timing row to a ``run_timings`` table stored as Parquet."""
    row.write.mode("append").parquet(path)
