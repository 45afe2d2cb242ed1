"""Jobs over the hourly readings table.

Each public function takes ``(spark, tables_dir)`` — a folder holding
``grid_readings.parquet`` — plus keyword options, runs one job and returns
its result as a DataFrame. Jobs that publish files (CSV reports,
line-protocol points, timing rows) write them under ``out_dir``, or under a
fresh folder of the session's shared checkpoint area when none is given.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ..operators import deliveries, duration_curve, forecast, live
from ..operators import points as P
from ..operators import quality as Q
from ..operators import ranking as R
from ..operators import series as H
from ..operators import stats as S
from ..operators import typical_days as days
from ..session import stored, work_dir
from ..sources.clustered import ROWS_PER_FILE, read_clustered, write_clustered
from ..sources.points import deliver
from ..sources.readings import read_readings, write_csv, write_readings
from ._common import RunClock, append_timing, computed, load_sql, output_dir, readings_table, table

READINGS_VIEW = "readings"


def _readings(spark: SparkSession, tables_dir: str, readings_path: str | None, fmt: str | None) -> DataFrame:
    if readings_path is None:
        return readings_table(spark, tables_dir)
    return read_readings(spark, readings_path, fmt)


def _save_monthly(df: DataFrame, path: str, single_file: bool = False) -> None:
    ordered = df.orderBy("position") if "position" in df.columns else df.orderBy("date")
    write_csv(ordered.select("date", "carbon_intensity", "cfe"), path, S.MONTHLY_HEADER, single_file)


# ---------------------------------------------------------------- yearly report


def yearly_stats(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    readings_path: str | None = None,
    fmt: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Yearly statistics per country, saved as CSV with a timing row.

    Reads the readings (CSV, Parquet or Avro by their declared schema),
    writes ``query_1`` CSV with hyphenated column names, overwriting it, and
    appends the run's duration to ``run_timings`` in the output folder.
    """
    out = output_dir(spark, "yearly_stats", out_dir)
    clock = RunClock()
    with clock.span("query"):
        result = computed(S.yearly_stats(_readings(spark, tables_dir, readings_path, fmt)))
        write_csv(result, f"{out}/query_1", S.YEARLY_HEADER, single_file)
    append_timing(
        clock.timing_row(spark, "t_q1", fmt=fmt or "parquet", coalesced=single_file, cached=False),
        f"{out}/run_timings",
    )
    return result


def yearly_stats_sql(spark: SparkSession, tables_dir: str, view: str = READINGS_VIEW) -> DataFrame:
    """The yearly statistics as SQL text over a registered readings view.

    Integer ``year`` and the stored country name.
    """
    readings_table(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(load_sql("gridstats.plans", "yearly_stats_view").format(view=view))


def monthly_means_sql(
    spark: SparkSession, tables_dir: str, country: str = "Italy", view: str = READINGS_VIEW, base: str = "monthly_base"
) -> DataFrame:
    """The monthly means of one country in SQL form: a registered view of the aggregate, read in date order."""
    readings_table(spark, tables_dir).createOrReplaceTempView(view)
    literal = "'" + country.replace("\\", "\\\\").replace("'", "\\'") + "'"
    spark.sql(load_sql("gridstats.plans", "monthly_means_view").format(view=view, base=base, country=literal))
    return spark.sql(f"SELECT date, carbon_intensity, cfe FROM {base} ORDER BY date")


#: The rankings that SQL statements can call, with their measure and direction.
RANKING_FUNCTIONS = {
    "carbon_top": ("carbon_intensity", "DESC"),
    "carbon_bottom": ("carbon_intensity", "ASC"),
    "cfe_top": ("cfe", "DESC"),
    "cfe_bottom": ("cfe", "ASC"),
}


def register_rankings(spark: SparkSession, tables_dir: str, view: str = READINGS_VIEW, means: str = "monthly_means") -> None:
    """Offer SQL the monthly means of all countries as a view, and the four rankings as table functions.

    ``SELECT * FROM carbon_top('Sweden', 3)`` then gives Sweden's three months
    of highest carbon intensity; without arguments it is Italy's five.
    """
    readings_table(spark, tables_dir).createOrReplaceTempView(view)
    spark.sql(load_sql("gridstats.plans", "monthly_means_all").format(view=view, means=means))
    for name, (measure, direction) in RANKING_FUNCTIONS.items():
        spark.sql(load_sql("gridstats.plans", "monthly_ranking_function").format(name=name, measure=measure, direction=direction, means=means))


def monthly_rankings_sql(spark: SparkSession, tables_dir: str, country: str = "Italy", k: int = 5) -> DataFrame:
    """The four monthly rankings of one country, called from one SQL statement."""
    register_rankings(spark, tables_dir)
    return spark.sql(load_sql("gridstats.plans", "monthly_rankings"), {"country": country, "k": k})


def yearly_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None, sender=None) -> DataFrame:
    """``query_1`` points of the yearly report, given to ``sender`` in batches or written as line protocol."""
    pts = computed(P.yearly_points(S.yearly_stats(readings_table(spark, tables_dir))))
    deliver(P.line_protocol(pts), f"{output_dir(spark, 'yearly_points', out_dir)}/points", sender)
    return pts


def yearly_stats_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.yearly_stats_by_zone(readings_table(spark, tables_dir))


def yearly_stats_all_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.yearly_stats_all_measures(readings_table(spark, tables_dir))


def yearly_from_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    monthly = S.monthly_aggregate(readings_table(spark, tables_dir), ["country"])
    return S.yearly_from_monthly(monthly)


def yearly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.yearly_change(S.yearly_stats_full_names(readings_table(spark, tables_dir)))


def zone_rankings_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.zone_rankings_by_year(S.yearly_stats_by_zone(readings_table(spark, tables_dir)))


def carbon_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.carbon_quantiles(readings_table(spark, tables_dir))


def carbon_cfe_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.carbon_cfe_fit(readings_table(spark, tables_dir))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.hourly_profile(readings_table(spark, tables_dir))


def greenest_hours(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return S.greenest_hours(readings_table(spark, tables_dir), k)


# ---------------------------------------------------------------- monthly report


def monthly_means(
    spark: SparkSession, tables_dir: str, country: str = "Italy", out_dir: str | None = None
) -> DataFrame:
    """Monthly means of one country, saved as the ``by_date`` CSV table."""
    result = computed(S.monthly_means(readings_table(spark, tables_dir), country))
    _save_monthly(result, f"{output_dir(spark, 'monthly_means', out_dir)}/by_date")
    return result


def monthly_means_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.monthly_means_by_country(readings_table(spark, tables_dir))


def zone_monthly_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.zone_monthly_rankings(S.monthly_means_by_zone(readings_table(spark, tables_dir)))


def monthly_means_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.monthly_means_by_zone(readings_table(spark, tables_dir))


def _ranking(name: str, measure: str, descending: bool):
    def job(
        spark: SparkSession, tables_dir: str, country: str = "Italy", k: int = 5, out_dir: str | None = None
    ) -> DataFrame:
        monthly = S.monthly_means(readings_table(spark, tables_dir), country, ordered=False)
        result = computed(R.top_k(monthly, measure, k, descending))
        _save_monthly(result, f"{output_dir(spark, name, out_dir)}/{name}")
        return result

    job.__name__ = name
    direction = "highest" if descending else "lowest"
    job.__doc__ = f"The k months of {direction} mean {measure} of one country, saved as the {name} CSV table."
    return job


carbon_top = _ranking("by_carbon_intensity_top", "carbon_intensity", True)
carbon_bottom = _ranking("by_carbon_intensity_bottom", "carbon_intensity", False)
cfe_top = _ranking("by_cfe_top", "cfe", True)
cfe_bottom = _ranking("by_cfe_bottom", "cfe", False)


def rank_periods(spark: SparkSession, tables_dir: str, country: str = "Italy", measure: str = "carbon_intensity") -> DataFrame:
    return R.rank_periods(S.monthly_means(readings_table(spark, tables_dir), country, ordered=False), measure)


def rank_position_filter(spark: SparkSession, tables_dir: str, country: str = "Italy", k: int = 5) -> DataFrame:
    return R.rank_position_filter(S.monthly_means(readings_table(spark, tables_dir), country, ordered=False), k)


def monthly_rankings_by_country(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    monthly = S.monthly_means_by_country(readings_table(spark, tables_dir))
    return R.ranked_by_series(monthly, ["country"], k)


def monthly_result_set(
    spark: SparkSession,
    tables_dir: str,
    country: str = "Italy",
    k: int = 5,
    cache: bool = True,
    out_dir: str | None = None,
    readings_path: str | None = None,
    fmt: str | None = None,
    single_file: bool = False,
    sender=None,
) -> DataFrame:
    """All five monthly tables of one country from a single monthly aggregate.

    With ``cache`` the aggregate is computed once and kept; the five CSV
    tables, the ``query_2`` points and the returned rows all read that copy. A
    timing row records the run. Returns the five tables stacked with a ``result`` column.
    """
    out = output_dir(spark, "monthly_result_set", out_dir)
    clock = RunClock()
    with clock.span("query"):
        monthly = S.monthly_means(_readings(spark, tables_dir, readings_path, fmt), country, ordered=False)
        monthly = computed(monthly) if cache else monthly
        tables = R.result_tables(monthly, k)
        for name, t in tables.items():
            _save_monthly(t, f"{out}/{name}", single_file)
    with clock.span("influx"):
        deliver(P.line_protocol(P.monthly_points(monthly)), f"{out}/points", sender)
    append_timing(
        clock.timing_row(spark, "t_q2", fmt=fmt or "parquet", cached=cache, coalesced=single_file), f"{out}/run_timings"
    )
    return R.union_result_tables(tables)


def monthly_points(
    spark: SparkSession, tables_dir: str, country: str = "Italy", out_dir: str | None = None, sender=None
) -> DataFrame:
    """``query_2`` points of one country's monthly means, given to ``sender`` in batches or written as line protocol."""
    pts = computed(P.monthly_points(S.monthly_means(readings_table(spark, tables_dir), country, ordered=False)))
    deliver(P.line_protocol(pts), f"{output_dir(spark, 'monthly_points', out_dir)}/points", sender)
    return pts


# ---------------------------------------------------------------- data quality


def validate_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings that break a range or consistency rule, one row per rule.

    Writes the flagged rows to ``quarantine`` and the readings that pass every
    rule to ``readings_valid`` in the output folder.
    """
    readings = readings_table(spark, tables_dir)
    out = output_dir(spark, "validate_readings", out_dir)
    flagged = Q.validate_readings(readings)
    flagged.write.mode("overwrite").parquet(f"{out}/quarantine")
    Q.passing_readings(readings).write.mode("overwrite").parquet(f"{out}/readings_valid")
    return spark.read.schema(flagged.schema).parquet(f"{out}/quarantine")


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_readings(readings_table(spark, tables_dir))


def zone_hour_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.zone_hour_coverage(readings_table(spark, tables_dir))


def missing_hour_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.missing_hour_gaps(readings_table(spark, tables_dir))


def complete_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.complete_hourly_series(readings_table(spark, tables_dir))


def schedule_flexible_load(spark: SparkSession, tables_dir: str, hours: int = 4) -> DataFrame:
    return H.schedule_flexible_load(readings_table(spark, tables_dir), hours)


def carbon_forecast(spark: SparkSession, tables_dir: str, cutoff: str = "2024-12-01 00:00:00") -> DataFrame:
    """Forecast of every measured zone-hour from ``cutoff`` (UTC) on, learned from the readings before it."""
    readings = readings_table(spark, tables_dir)
    return forecast.carbon_forecast(readings, stored(forecast.zone_curves(readings, cutoff), work_dir(spark, "zone-curves")), cutoff)


def typical_days(spark: SparkSession, tables_dir: str, k: int = 6, out_dir: str | None = None) -> DataFrame:
    """All complete days of all zones in ``k`` groups by the shape of their carbon intensity.

    The groups' mean profiles are saved as ``centres`` in the output folder,
    so that later days can be assigned to them.
    """
    profiles = stored(days.day_profiles(readings_table(spark, tables_dir)), work_dir(spark, "day-profiles"))
    centres, groups = days.typical_profiles(profiles, k)
    days.centre_table(profiles, groups).coalesce(1).write.mode("overwrite").parquet(f"{output_dir(spark, 'typical_days', out_dir)}/centres")
    return days.assigned(profiles, centres, np.array([g["mean"] for g in groups]))


def snapshot_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.snapshot_revisions(readings_table(spark, tables_dir))


def estimated_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.estimated_share(readings_table(spark, tables_dir))


def upsert_latest_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the readings into the stored one-row-per-zone-hour table and return it.

    With ``out_dir`` the table of earlier runs is kept up to date; a later
    snapshot replaces an older one whatever the order of the runs.
    """
    out = output_dir(spark, "upsert_latest_readings", out_dir)
    readings = readings_table(spark, tables_dir)
    return Q.merge_snapshots(spark, readings, f"{out}/latest")


# ---------------------------------------------------------------- conversion


def convert_readings(spark: SparkSession, tables_dir: str, fmt: str, out_dir: str | None = None, single_file: bool = False) -> DataFrame:
    """Rewrite the readings in ``fmt``, overwriting the target, and read the copy back."""
    out = f"{output_dir(spark, f'convert_{fmt}', out_dir)}/grid_readings.{fmt}"
    write_readings(readings_table(spark, tables_dir), out, fmt, single_file)
    return read_readings(spark, out, fmt, with_source=True)


def convert_readings_parquet(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return convert_readings(spark, tables_dir, "parquet", out_dir)


def convert_readings_avro(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return convert_readings(spark, tables_dir, "avro", out_dir)


def cluster_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite the readings so that each file holds few zones over a short time, and read the copy back.

    ``read_clustered`` then answers questions on a zone or a period from a few files.
    """
    out = f"{output_dir(spark, 'cluster_readings', out_dir)}/grid_readings.clustered"
    write_clustered(readings_table(spark, tables_dir), out, rows_per_file)
    return read_clustered(spark, out)

def load_new_deliveries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the files of all deliveries that the store in ``out_dir`` doesn't have yet.

    Returns, per delivery, country and month, the rows it brought and the
    monthly means as they stood after it. Later runs with the same ``out_dir``
    read new files only.
    """
    root = f"{output_dir(spark, 'load_new_deliveries', out_dir)}/store"
    deliveries.load_deliveries(readings_table(spark, tables_dir), root)
    return deliveries.delivery_report(spark, root)


def carbon_duration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All hours of each country from dirtiest to cleanest."""
    hours = duration_curve.measured_hours(readings_table(spark, tables_dir))
    return duration_curve.ranked_hours(hours, work_dir(spark, "duration-curve"))


def live_feed_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return live.live_feed_accuracy(table(spark, tables_dir, "live_readings"), readings_table(spark, tables_dir))
