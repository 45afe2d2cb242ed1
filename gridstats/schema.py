"""Declared schemas of the tables the jobs read and write.

Readers always apply these schemas instead of inferring types, so a CSV,
Parquet or Avro copy of the same data yields the same DataFrame and no extra
pass over the input is spent on inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven delivered columns of an hourly reading, in file order.
READING_FIELDS = [
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("country", T.StringType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("zone_id", T.StringType()),
    T.StructField("carbon_direct", T.DoubleType()),
    T.StructField("carbon_lifecycle", T.DoubleType()),
    T.StructField("cfe_pct", T.DoubleType()),
    T.StructField("renewable_pct", T.DoubleType()),
    T.StructField("data_source", T.StringType()),
    T.StructField("is_estimated", T.BooleanType()),
    T.StructField("estimation_method", T.StringType()),
]

#: Readings as they appear in a delivered CSV file (no provenance column).
READINGS = T.StructType(READING_FIELDS)

#: Readings with the file each row came from; the stored table layout.
READINGS_WITH_SOURCE = T.StructType(READING_FIELDS + [T.StructField("source_file", T.StringType())])

READING_COLUMNS = [f.name for f in READINGS_WITH_SOURCE.fields]

#: The four measures of a reading.
MEASURES = ["carbon_direct", "carbon_lifecycle", "cfe_pct", "renewable_pct"]

#: Hourly readings as messages of a live feed.
LIVE_READINGS = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("zone_id", T.StringType()),
        T.StructField("carbon_direct", T.DoubleType()),
        T.StructField("cfe_pct", T.DoubleType()),
    ]
)

#: One timed benchmark run.
TIMINGS = T.StructType(
    [
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("measurement", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("api", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("cached", T.BooleanType()),
        T.StructField("coalesced", T.BooleanType()),
        T.StructField("custom", T.StringType()),
        T.StructField("query_duration", T.DoubleType()),
        T.StructField("fs_duration", T.DoubleType()),
        T.StructField("influx_duration", T.DoubleType()),
    ]
)

TIMING_COLUMNS = [f.name for f in TIMINGS.fields]

#: Raw provider files, one row per text line.
RAW_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

#: Stored line-protocol points, one row per text line of a write batch.
POINT_LINES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

#: A time-series point: measurement, time, tag set and numeric fields.
POINTS = T.StructType(
    [
        T.StructField("measurement", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
        T.StructField("fields", T.MapType(T.StringType(), T.DoubleType())),
    ]
)

#: The planned experiment matrix.
RUN_PLAN = T.StructType(
    [
        T.StructField("experiment", T.StringType()),
        T.StructField("measurement", T.StringType()),
        T.StructField("api", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("cached", T.BooleanType()),
        T.StructField("custom", T.StringType()),
        T.StructField("repetitions", T.IntegerType()),
    ]
)
