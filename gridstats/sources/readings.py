"""Readers and writers of the readings table and of result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.csvline import parse_time
from ..schema import READINGS, READINGS_WITH_SOURCE

#: Fully qualified name of Spark's Avro source. The short name 'avro' only
#: resolves when the module is registered under it; the class name always does.
AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"

FORMATS = ("csv", "parquet", "avro")

#: Inside a quoted CSV field a quote is written twice.
CSV_QUOTES = {"quote": '"', "escape": '"'}


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(root, name))


def avro_format(spark: SparkSession | None = None) -> str:
    """The data-source name used for Avro reads and writes."""
    return AVRO_CLASS


def read_readings(
    spark: SparkSession,
    paths: str | list[str],
    fmt: str | None = None,
    with_source: bool | None = None,
) -> DataFrame:
    """Read readings in CSV, Parquet or Avro with the declared schema.

    ``fmt`` defaults to the extension of the first path. CSV files are
    headerless and bound to the eleven reading columns by position; with
    ``with_source`` the twelfth column ``source_file`` is expected too.
    Any other format name is rejected.
    """
    path_list = [paths] if isinstance(paths, str) else list(paths)
    if fmt is None:
        fmt = path_list[0].rstrip("/").rsplit(".", 1)[-1].lower()
    fmt = fmt.lower()
    if fmt not in FORMATS:
        raise ValueError(f"unsupported readings format {fmt!r}; expected one of {FORMATS}")
    if fmt == "csv":
        schema = READINGS_WITH_SOURCE if with_source else READINGS
        return spark.read.schema(schema).option("header", "false").option("mode", "PERMISSIVE").options(**CSV_QUOTES).csv(path_list)
    if fmt == "parquet":
        df = spark.read.parquet(*path_list)
    else:
        df = spark.read.format(avro_format(spark)).load(path_list)
    wanted = READINGS_WITH_SOURCE if (with_source or (with_source is None and "source_file" in df.columns)) else READINGS
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in wanted.fields])


def write_readings(df: DataFrame, path: str, fmt: str, single_file: bool = False, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with the readings in CSV, Parquet or Avro.

    ``single_file`` coalesces to one output file, which funnels the write
    through one task; keep it off for large tables.
    """
    fmt = fmt.lower()
    if fmt not in FORMATS:
        raise ValueError(f"unsupported readings format {fmt!r}; expected one of {FORMATS}")
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", "false").options(**CSV_QUOTES).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        writer.format(avro_format(df.sparkSession)).save(path)


def write_csv(df: DataFrame, path: str, header_names: list[str] | None = None, single_file: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header row.

    ``header_names`` renames the columns by position for the header, e.g. to
    hyphenated report names. Without ``single_file`` every task writes its
    own part file; a frame sorted before writing stays sorted across parts.
    """
    out = df.toDF(*header_names) if header_names else df
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", "true").options(**CSV_QUOTES).csv(path)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack any number of frames by column name, keeping duplicate rows."""
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def read_raw_csv_files(spark: SparkSession, folder: str, name_filter: str = "*hourly*") -> DataFrame:
    """Read delivered CSV files straight from a folder, one typed reading per data line.

    Files are picked by ``name_filter`` (a glob on the file name), each
    file's header line is dropped, and ``source_file`` is the path below ``folder``
    of the file a row came from, with its delivery date. Both time forms are read. Lines Spark's CSV reader cannot type get NULL
    fields; use :func:`gridstats.sources.raw.parse_readings` on a line table
    when invalid lines must be quarantined instead.
    """
    df = (
        spark.read.schema(", ".join(f"`{f.name}` {'string' if f.name == 'ts' else f.dataType.simpleString()}" for f in READINGS.fields))
        .option("header", "true")
        .option("pathGlobFilter", name_filter)
        .option("recursiveFileLookup", "true")
        .options(**CSV_QUOTES)
        .csv(folder)
    )
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    source = F.substring_index(path, f"/{folder.rstrip('/').rsplit('/', 1)[-1]}/", -1)
    columns = [parse_time("ts").alias("ts") if f.name == "ts" else F.col(f.name) for f in READINGS.fields]
    return df.select(*columns, source.alias("source_file"))
