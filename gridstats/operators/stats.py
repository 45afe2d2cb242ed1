"""Yearly, monthly and hourly statistics of the readings.

Every statistic here is one ``groupBy().agg()``: Spark computes partial
aggregates inside each input task and shuffles only one small row per group
and task, so a country or zone that holds a large share of the rows does not
concentrate raw rows in one task. Means are unweighted over rows, repeats
included, and skip NULL measures; a group without values gets NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import country_code, period_label, year_label
from ..schema import MEASURES

#: Output names of the yearly report, in file order.
YEARLY_HEADER = ["date", "country", "carbon-mean", "carbon-min", "carbon-max", "cfe-mean", "cfe-min", "cfe-max"]
#: Output names of the monthly tables, in file order.
MONTHLY_HEADER = ["date", "carbon-intensity", "cfe"]

_SIX_STATS = [
    ("carbon_mean", F.avg, "carbon_direct"),
    ("carbon_min", F.min, "carbon_direct"),
    ("carbon_max", F.max, "carbon_direct"),
    ("cfe_mean", F.avg, "cfe_pct"),
    ("cfe_min", F.min, "cfe_pct"),
    ("cfe_max", F.max, "cfe_pct"),
]


def _six_stats():
    return [fn(c).alias(name) for name, fn, c in _SIX_STATS]


def yearly_stats(readings: DataFrame) -> DataFrame:
    """Mean, minimum and maximum of carbon intensity and CFE per country and year.

    ``date`` is the four-digit year text and ``country`` is the short code of
    Italy and Sweden, any other stored name unchanged. Sorted by country, then date.
    """
    agg = readings.groupBy("country", F.year("ts").alias("year")).agg(*_six_stats())
    out = agg.select(
        year_label_of_int("year").alias("date"),
        country_code("country").alias("country"),
        *[name for name, _, _ in _SIX_STATS],
    )
    return out.orderBy("country", "date")


def year_label_of_int(year_col: str):
    return F.lpad(F.col(year_col).cast("string"), 4, "0")


def yearly_stats_full_names(readings: DataFrame) -> DataFrame:
    """The yearly statistics with an integer ``year`` and the stored country name."""
    agg = readings.groupBy("country", F.year("ts").alias("year")).agg(*_six_stats())
    return agg.select("country", "year", *[name for name, _, _ in _SIX_STATS]).orderBy("country", "year")


def monthly_aggregate(readings: DataFrame, keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Monthly means with the counts behind them, per ``keys`` and ``'yyyy_MM'`` month.

    Columns: keys, ``date``, ``carbon_intensity``, ``cfe``, ``hours`` (rows),
    ``carbon_n`` and ``cfe_n`` (non-NULL values of each measure).
    """
    return readings.groupBy(*keys, period_label("ts").alias("date")).agg(
        F.avg("carbon_direct").alias("carbon_intensity"),
        F.avg("cfe_pct").alias("cfe"),
        F.count(F.lit(1)).alias("hours"),
        F.count("carbon_direct").alias("carbon_n"),
        F.count("cfe_pct").alias("cfe_n"),
    )


def monthly_means(readings: DataFrame, country: str = "Italy", ordered: bool = True) -> DataFrame:
    """Monthly mean carbon intensity and CFE of one country, ordered by month.

    The country filter compares the stored text exactly and is pushed down to
    the scan, so only that country's row groups are read when the data is
    sorted or partitioned by country. Rankings pass ``ordered=False``: they
    sort by their own keys, and a date sort would only add a shuffle.
    """
    one = readings.where(F.col("country") == F.lit(country))
    monthly = monthly_aggregate(one).select("date", "carbon_intensity", "cfe")
    return monthly.orderBy("date") if ordered else monthly


def monthly_means_by_country(readings: DataFrame) -> DataFrame:
    """Monthly means for every country at once, with the rows per month."""
    return monthly_aggregate(readings, ["country"]).select("country", "date", "carbon_intensity", "cfe", "hours")


def _by_zone(readings: DataFrame, period) -> DataFrame:
    """Counts, sums and extremes per zone and period, with the zone's smallest country name.

    The minimum of a text can't be hash-aggregated. Rows are therefore reduced
    with the country as a further key, and the names compared afterwards.
    """
    measures = ("carbon_direct", "cfe_pct")
    first = [F.count(F.lit(1)).alias("rows")]
    for m in measures:
        first += [F.count(m).alias(f"{m}_n"), F.sum(m).alias(f"{m}_sum"), F.min(m).alias(f"{m}_min"), F.max(m).alias(f"{m}_max")]
    named = readings.groupBy("zone_id", period, "country").agg(*first)
    then = [F.min("country").alias("country"), F.sum("rows").alias("rows")]
    for m, name in zip(measures, ("carbon", "cfe")):
        then += [
            F.try_divide(F.sum(f"{m}_sum"), F.sum(f"{m}_n")).alias(f"{name}_mean"),
            F.min(f"{m}_min").alias(f"{name}_min"),
            F.max(f"{m}_max").alias(f"{name}_max"),
        ]
    return named.groupBy("zone_id", named.columns[1]).agg(*then)


def monthly_means_by_zone(readings: DataFrame) -> DataFrame:
    """Monthly means per zone; ``country`` is the smallest stored name among the zone's rows."""
    monthly = _by_zone(readings, period_label("ts").alias("date"))
    return monthly.select(
        "zone_id", "date", "country", F.col("carbon_mean").alias("carbon_intensity"), F.col("cfe_mean").alias("cfe"), F.col("rows").alias("hours")
    )


def zone_monthly_rankings(monthly_by_zone: DataFrame) -> DataFrame:
    """Rank the zones of each country and month by mean carbon intensity, cleanest first."""
    ranked = monthly_by_zone.where(F.col("carbon_intensity").isNotNull())
    group = Window.partitionBy("country", "date")
    position = F.row_number().over(group.orderBy("carbon_intensity", "zone_id")).cast("int").alias("position")
    zones = F.count(F.lit(1)).over(group).alias("zones")
    return ranked.select("country", "date", "zone_id", position, zones, "carbon_intensity", "cfe")


def yearly_stats_by_zone(readings: DataFrame) -> DataFrame:
    """Yearly statistics per zone, the sub-national grain of the yearly report."""
    yearly = _by_zone(readings, F.year("ts").alias("year"))
    return yearly.select("zone_id", "year", "country", "rows", *[name for name, _, _ in _SIX_STATS])


def yearly_stats_all_measures(readings: DataFrame) -> DataFrame:
    """Yearly mean, minimum, maximum and counts of each of the four measures, one row per measure.

    All sixteen statistics come from one aggregation; the result is unpivoted
    afterwards, so the input is scanned and shuffled once.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in MEASURES:
        aggs += [
            F.count(m).alias(f"{m}__non_null"),
            F.avg(m).alias(f"{m}__mean"),
            F.min(m).alias(f"{m}__min"),
            F.max(m).alias(f"{m}__max"),
        ]
    wide = readings.groupBy("country", F.year("ts").alias("year")).agg(*aggs)
    per_measure = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.col(f"{m}__non_null").alias("non_null"),
                    F.col(f"{m}__mean").alias("mean"),
                    F.col(f"{m}__min").alias("min"),
                    F.col(f"{m}__max").alias("max"),
                )
                for m in MEASURES
            ]
        )
    ).alias("m")
    return wide.select("country", "year", "rows", per_measure).select(
        "country", "year", "m.measure", "rows", "m.non_null", "m.mean", "m.min", "m.max"
    )


def yearly_from_monthly(monthly_by_country: DataFrame) -> DataFrame:
    """Yearly means rebuilt from monthly means weighted by their non-NULL counts.

    ``monthly_by_country`` must carry ``carbon_n`` and ``cfe_n`` as produced
    by :func:`monthly_aggregate` with key ``country``. The weighted result
    equals the yearly mean of the rows; the plain mean of months does not.
    """
    m = monthly_by_country.withColumn("year", F.substring("date", 1, 4).cast("int"))
    carbon_w = F.when(F.col("carbon_intensity").isNotNull(), F.col("carbon_n"))
    cfe_w = F.when(F.col("cfe").isNotNull(), F.col("cfe_n"))
    return m.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("months"),
        F.try_divide(F.sum(F.col("carbon_intensity") * carbon_w), F.sum(carbon_w)).alias("carbon_mean"),
        F.try_divide(F.sum(F.col("cfe") * cfe_w), F.sum(cfe_w)).alias("cfe_mean"),
    )


def yearly_change(yearly: DataFrame) -> DataFrame:
    """Year-over-year change of the mean carbon intensity and CFE per country.

    ``yearly`` has ``country``, integer ``year``, ``carbon_mean`` and
    ``cfe_mean``. Only years whose previous calendar year is present get a
    row.
    """
    earlier = Window.partitionBy("country").orderBy("year")
    before = F.lag(F.struct("year", "carbon_mean", "cfe_mean")).over(earlier)
    both = yearly.select("country", "year", "carbon_mean", "cfe_mean", before.alias("p"))
    change = F.col("carbon_mean") - F.col("p.carbon_mean")
    return both.where(F.col("p.year") == F.col("year") - 1).select(
        "country",
        "year",
        "carbon_mean",
        "cfe_mean",
        change.alias("carbon_change"),
        F.when(F.col("p.carbon_mean") != 0, F.lit(100.0) * change / F.col("p.carbon_mean")).alias("carbon_change_pct"),
        (F.col("cfe_mean") - F.col("p.cfe_mean")).alias("cfe_change"),
    )


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Mean carbon intensity and CFE by UTC hour of day per country and year.

    ``rank_clean`` numbers the hours of each country-year from the cleanest;
    the window runs over the aggregate, at most 24 rows per partition.
    """
    agg = readings.groupBy("country", F.year("ts").alias("year"), F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("carbon_direct").alias("carbon_mean"),
        F.avg("cfe_pct").alias("cfe_mean"),
    )
    w = Window.partitionBy("country", "year", F.col("carbon_mean").isNull()).orderBy("carbon_mean", "hour")
    return agg.withColumn(
        "rank_clean", F.when(F.col("carbon_mean").isNotNull(), F.row_number().over(w)).cast("int")
    ).select("country", "year", F.col("hour").cast("int").alias("hour"), "rows", "carbon_mean", "cfe_mean", "rank_clean")


def carbon_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of carbon intensity per country and year.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across tasks, so no group is ever gathered in one place. Its rank
    error is at most ``1 / accuracy`` of the group size.
    """
    valid = readings.where(F.col("carbon_direct").isNotNull())
    q = F.percentile_approx("carbon_direct", [0.1, 0.5, 0.9], accuracy)
    agg = valid.groupBy("country", F.year("ts").alias("year")).agg(
        F.count(F.lit(1)).alias("values"),
        F.avg("carbon_direct").alias("mean"),
        F.min("carbon_direct").alias("min"),
        F.max("carbon_direct").alias("max"),
        q.alias("q"),
    )
    return agg.select(
        "country",
        "year",
        "values",
        "mean",
        "min",
        "max",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
    )


def carbon_cfe_fit(readings: DataFrame) -> DataFrame:
    """Least-squares line ``carbon_direct = intercept + slope * cfe_pct`` per country.

    Uses Spark's numerically stable co-moment aggregates; ``r2`` is the
    squared correlation, which equals 1 - SSres/SStot for a fitted line.
    """
    pairs = readings.where(F.col("carbon_direct").isNotNull() & F.col("cfe_pct").isNotNull())
    agg = pairs.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("cfe_pct").alias("vx"),
        F.var_pop("carbon_direct").alias("vy"),
        F.covar_pop("carbon_direct", "cfe_pct").alias("cxy"),
        F.avg("cfe_pct").alias("mx"),
        F.avg("carbon_direct").alias("my"),
        (F.min("cfe_pct") != F.max("cfe_pct")).alias("x_varies"),
        (F.min("carbon_direct") != F.max("carbon_direct")).alias("y_varies"),
    )
    # Merged partial variances of equal values needn't be exactly 0.
    fit_ok = F.col("x_varies") & (F.col("vx") > 0)
    slope = F.when(fit_ok, F.col("cxy") / F.col("vx"))
    return agg.select(
        "country",
        "n",
        slope.alias("slope"),
        F.when(fit_ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(fit_ok & F.col("y_varies") & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


def greenest_hours(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` readings of lowest carbon intensity per country and year.

    A ``row_number() <= k`` filter over a partitioned window is planned with
    a per-task group limit before the shuffle, so each task sends at most
    ``k`` rows per group however skewed the groups are.
    """
    valid = readings.where(F.col("carbon_direct").isNotNull()).withColumn("year", F.year("ts"))
    w = Window.partitionBy("country", "year").orderBy("carbon_direct", "ts", "zone_id", "source_file")
    ranked = valid.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return ranked.select(
        "country", "year", F.col("position").cast("int"), "zone_id", "ts", "carbon_direct", "cfe_pct"
    )


def zone_rankings_by_year(by_zone: DataFrame) -> DataFrame:
    """Rank the zones of each country and year by mean carbon intensity, cleanest first.

    Runs on the per-zone yearly aggregate, one row per zone and year.
    """
    ranked = by_zone.where(F.col("carbon_mean").isNotNull())
    w = Window.partitionBy("country", "year").orderBy("carbon_mean", "zone_id")
    wc = Window.partitionBy("country", "year")
    return ranked.select(
        "country",
        "year",
        "zone_id",
        F.row_number().over(w).cast("int").alias("position"),
        F.count(F.lit(1)).over(wc).alias("zones"),
        "carbon_mean",
        "cfe_mean",
    )
