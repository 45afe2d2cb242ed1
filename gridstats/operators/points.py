"""Time-series points: shaping results and runs into points, and line protocol.

A point is ``measurement, time, tags map<string,string>, fields
map<string,double>`` (:data:`gridstats.schema.POINTS`). Points are built with
``create_map`` and ``map_filter`` and rendered to line protocol with array and
string functions, so both steps run in generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import epoch_micros, period_start, year_start

#: Field names of the yearly points, in published order, and their columns.
YEARLY_FIELDS = {
    "carbon-mean": "carbon_mean",
    "carbon-min": "carbon_min",
    "carbon-max": "carbon_max",
    "cfe-mean": "cfe_mean",
    "cfe-min": "cfe_min",
    "cfe-max": "cfe_max",
}
#: Field names of the monthly points and their columns.
MONTHLY_FIELDS = {"carbon-intensity": "carbon_intensity", "cfe": "cfe"}
#: Tags of a timing point and the run columns they come from.
TIMING_TEXT_TAGS = {"mode": "mode", "api": "api", "format": "format", "custom": "custom"}
TIMING_BOOL_TAGS = {"cache": "cached", "coalesce": "coalesced"}
#: Fields of a timing point.
TIMING_FIELDS = ("query_duration", "fs_duration", "influx_duration")


def _finite(v: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def _map_of(entries: dict[str, Column], value_type: str) -> Column:
    if not entries:
        return F.create_map().cast(f"map<string,{value_type}>")
    args = []
    for key, value in entries.items():
        args += [F.lit(key), value.cast(value_type)]
    return F.create_map(*args)


def to_points(
    df: DataFrame,
    measurement: str | Column,
    time: Column,
    tags: dict[str, Column],
    fields: dict[str, Column],
    drop_non_finite: bool = True,
) -> DataFrame:
    """Shape rows into points.

    NULL tag values are left out, as are NULL fields and, with
    ``drop_non_finite``, NaN and infinite ones. Rows left without any
    field give no point.
    """
    m = F.lit(measurement) if isinstance(measurement, str) else measurement
    tag_map = F.map_filter(_map_of(tags, "string"), lambda k, v: v.isNotNull())
    keep = _finite if drop_non_finite else (lambda v: v.isNotNull())
    field_map = F.map_filter(_map_of(fields, "double"), lambda k, v: keep(v))
    pts = df.select(m.alias("measurement"), time.alias("time"), tag_map.alias("tags"), field_map.alias("fields"))
    return pts.where(F.size("fields") > 0)


def yearly_points(yearly: DataFrame) -> DataFrame:
    """``query_1`` points of the yearly report: tag ``country``, six statistics, time 1 January."""
    return to_points(
        yearly,
        "query_1",
        year_start(F.col("date").cast("int")),
        {"country": F.col("country")},
        {name: F.col(c) for name, c in YEARLY_FIELDS.items()},
    )


def monthly_points(monthly: DataFrame) -> DataFrame:
    """``query_2`` points of the monthly means: no tags, two fields, time the first of the month."""
    return to_points(
        monthly,
        "query_2",
        period_start("date"),
        {},
        {name: F.col(c) for name, c in MONTHLY_FIELDS.items()},
    )


def _python_bool_text(c: Column) -> Column:
    return F.when(c, F.lit("True")).when(~c, F.lit("False"))


def timing_points(runs: DataFrame) -> DataFrame:
    """One point per run: the configuration as tags, the durations as fields.

    Tag values are kept exactly as stored; booleans become ``True``/``False``.
    """
    tags = {k: F.col(c) for k, c in TIMING_TEXT_TAGS.items()}
    tags.update({k: _python_bool_text(F.col(c)) for k, c in TIMING_BOOL_TAGS.items()})
    ordered = {k: tags[k] for k in ("mode", "api", "format", "cache", "coalesce", "custom")}
    return to_points(
        runs,
        F.col("measurement"),
        F.col("ts"),
        ordered,
        {f: F.col(f) for f in TIMING_FIELDS},
        drop_non_finite=False,
    )


# ---------------------------------------------------------------- line protocol


def escape_measurement(c: Column) -> Column:
    """Escape commas and spaces in a measurement name."""
    return F.replace(F.replace(c, F.lit(","), F.lit("\\,")), F.lit(" "), F.lit("\\ "))


def escape_key(c: Column) -> Column:
    """Escape commas, equals signs and spaces in a tag key, tag value or field key.

    A backslash is escaped first so that the escaping can be undone.
    """
    out = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    for ch in (",", "=", " "):
        out = F.replace(out, F.lit(ch), F.lit("\\" + ch))
    return out


def number_text(v: Column) -> Column:
    """Decimal text of a double that reads back as the same double."""
    return v.cast("string")


def line_protocol(points: DataFrame) -> DataFrame:
    """Render points as line-protocol text.

    ``measurement[,tag=value...] field=value[,field=value...] time_ns`` with
    tags and fields sorted by key, empty tag values and non-finite fields left
    out. Returns ``measurement``, ``time_ns`` and ``line``.
    """
    tag_entries = F.filter(F.array_sort(F.map_entries("tags")), lambda e: F.length(e["value"]) > 0)
    tag_text = F.array_join(
        F.transform(tag_entries, lambda e: F.concat(F.lit(","), escape_key(e["key"]), F.lit("="), escape_key(e["value"]))),
        "",
    )
    field_entries = F.filter(F.array_sort(F.map_entries("fields")), lambda e: _finite(e["value"]))
    field_text = F.array_join(
        F.transform(field_entries, lambda e: F.concat(escape_key(e["key"]), F.lit("="), number_text(e["value"]))),
        ",",
    )
    time_ns = (epoch_micros("time") * F.lit(1000)).cast("bigint")
    out = points.select(
        "measurement",
        time_ns.alias("time_ns"),
        F.size(field_entries).alias("_n_fields"),
        F.concat(
            escape_measurement(F.col("measurement")), tag_text, F.lit(" "), field_text, F.lit(" "), time_ns.cast("string")
        ).alias("line"),
    )
    return out.where(F.col("_n_fields") > 0).drop("_n_fields")


# ---------------------------------------------------------------- stored points


def tag_set(tags: Column) -> Column:
    """The tags as ``key=value`` pairs sorted by key and joined with ','; empty without tags."""
    entries = F.array_sort(F.map_entries(tags))
    return F.array_join(F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), e["value"])), ",")


def dedupe_points(parsed: DataFrame) -> DataFrame:
    """The store's overwrite rule: per series, time and field the value written last wins.

    ``parsed`` is the output of :func:`gridstats.sources.points.parse_point_lines`.
    Keeps the series' tag map next to ``tag_set``. ``max_by`` is a partial
    aggregate, so rewrites of one point are reduced inside each task first.
    """
    order = F.struct("batch_id", "line_no")
    return parsed.withColumn("tag_set", tag_set(F.col("tags"))).groupBy("measurement", "tag_set", "time", "field").agg(
        F.max_by("value", order).alias("value"),
        F.count(F.lit(1)).alias("written"),
        F.max_by("tags", order).alias("tags"),
    )


def points_series(deduped: DataFrame) -> DataFrame:
    """Per measurement and tag set: points, values, field names and time range.

    Field names are gathered per point first, so the series-level set only
    combines the few distinct field combinations of the series.
    """
    per_point = deduped.groupBy("measurement", "tag_set", "time").agg(
        F.count(F.lit(1)).alias("values"), F.array_sort(F.collect_set("field")).alias("fields")
    )
    return per_point.groupBy("measurement", "tag_set").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("values").alias("values"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("fields")))).alias("fields"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def tag(key: str, tags: str = "tags") -> Column:
    """Value of one tag, NULL when the point lacks it."""
    return F.try_element_at(F.col(tags), F.lit(key))


def _bool_tag(tags: Column, key: str) -> Column:
    v = F.try_element_at(tags, F.lit(key))
    return F.when(v == "True", F.lit(True)).when(v == "False", F.lit(False))


def points_to_runs(deduped: DataFrame, measurements=("t_q1", "t_q2")) -> DataFrame:
    """Timing points back into one row per run with tag and field columns."""
    runs = deduped.where(F.col("measurement").isin(*measurements))
    per_run = runs.groupBy("measurement", "tag_set", "time").agg(
        F.first("tags").alias("tags"),
        *[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f) for f in TIMING_FIELDS],
    )
    return per_run.select(
        "measurement",
        "tag_set",
        "time",
        tag("mode").alias("mode"),
        tag("api").alias("api"),
        tag("format").alias("format"),
        _bool_tag(F.col("tags"), "cache").alias("cached"),
        _bool_tag(F.col("tags"), "coalesce").alias("coalesced"),
        tag("custom").alias("custom"),
        *TIMING_FIELDS,
    )


def report_api_from_points(deduped: DataFrame, start=None, stop=None) -> DataFrame:
    """The API comparison report over stored ``query_duration`` points instead of the run table."""
    d = deduped.where((F.col("field") == "query_duration") & F.col("measurement").isin("t_q1", "t_q2"))
    cond = ((tag("format") == "csv") | (tag("api") == "baseline")) & ~F.coalesce(tag("cache") == "True", F.lit(False))
    cond = F.coalesce(cond & (tag("custom") == "country"), F.lit(False))
    if start is not None:
        cond = cond & (F.col("time") >= F.lit(start).cast("timestamp_ntz"))
    if stop is not None:
        cond = cond & (F.col("time") < F.lit(stop).cast("timestamp_ntz"))
    agg = d.where(cond).groupBy("measurement", tag("api").alias("api"), F.year("time").alias("year")).agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"), F.count(F.lit(1)).alias("count")
    )
    w = Window.partitionBy("measurement", "year").orderBy(F.col("mean").asc(), F.col("api").asc_nulls_first())
    return agg.select(
        "measurement", "api", "year", "mean", "stddev", "count", F.row_number().over(w).cast("int").alias("position")
    )
