"""Shards of bounded size by extendible hashing.

A directory maps prefixes of a hash to shards. It starts as one shard; only a
shard above the byte limit is split, on one more bit, until every shard fits
or can't be split because it holds rows of a single hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ._common import fresh, scratch, store, table

SHARD_BYTES = 64 << 20
HASH_BITS = 60
#: Bits that one pass over the rows of the oversized shards can add.
STEP_BITS = 10


def _hash(key: str) -> F.Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("shard"), F.col(key)), 64 - HASH_BITS)


def directory(rows: DataFrame, folder: str, limit: int) -> DataFrame:
    """Shards as (depth, prefix, shard_bytes, shard_rows), from rows of (hash, bytes)."""
    fits = (F.col("shard_bytes") <= limit) | (F.col("low") == F.col("high"))
    totals = [F.sum("shard_bytes").alias("shard_bytes"), F.sum("shard_rows").alias("shard_rows"), F.min("low").alias("low"), F.max("high").alias("high")]
    whole = rows.agg(F.sum("bytes").alias("shard_bytes"), F.count("*").alias("shard_rows"), F.min("hash").alias("low"), F.max("hash").alias("high"))
    root = whole.where("shard_rows > 0").select(F.lit(0).alias("depth"), F.lit(0).cast("long").alias("prefix"), *whole.columns)
    found = store(root.withColumn("fits", fits), folder, "directory-0")
    shards, depth = found.where("fits"), 0
    while depth < HASH_BITS and not (large := found.where("not fits").select("prefix")).isEmpty():
        upper = F.shiftright("hash", HASH_BITS - depth)
        depth += STEP_BITS
        cells = (
            rows.withColumn("prefix", upper).join(large, "prefix", "left_semi")
            .groupBy(F.shiftright("hash", HASH_BITS - depth).alias("cell"))
            .agg(F.sum("bytes").alias("shard_bytes"), F.count("*").alias("shard_rows"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        )
        levels = (
            cells.withColumn("up", F.explode(F.sequence(F.lit(0), F.lit(STEP_BITS - 1))))
            .groupBy((F.lit(depth) - F.col("up")).alias("depth"), F.expr("shiftright(cell, up)").alias("prefix"))
            .agg(*totals)
            .withColumn("fits", fits)
        )
        # A shard exists where it fits and the one that it was split from, itself and its sibling, didn't.
        both = Window.partitionBy("depth", F.shiftright("prefix", 1))
        single = F.min("low").over(both) == F.max("high").over(both)
        split = (F.sum("shard_bytes").over(both) > limit) & ~single
        found = store(levels.withColumn("split", split).where(f"split and (fits or depth = {depth})").drop("split"), folder, f"directory-{depth}")
        shards = shards.unionByName(found.where("fits"))
    return shards.select("depth", "prefix", "shard_bytes", "shard_rows")


def with_shards(df: DataFrame, key: str, size: F.Column, into: str = "shard", limit: int = SHARD_BYTES) -> DataFrame:
    """``df`` with a struct of its shard: name (the hash bits), depth, shard_bytes and shard_rows.

    Rows of equal keys share a shard, null keys too. A shard exceeds ``limit``
    only if all its rows have one key.
    """
    rows = df.select(_hash(key).alias("hash"), size.alias("bytes"))
    folder = scratch(df, "shards")
    shards = store(directory(store(rows, folder, "rows"), folder, limit), folder, "directory")
    depths = sorted(r[0] for r in shards.select("depth").distinct().collect())  # at most HASH_BITS + 1 values
    own, entry = fresh(df, "hash"), fresh(df, "entry")
    probes = F.array(*[F.struct(F.lit(d).alias("depth"), F.shiftright(_hash(key), HASH_BITS - d).alias("prefix")) for d in depths])
    name = F.when(F.col("depth") == 0, "").otherwise(F.expr(f"right(lpad(bin(prefix), {HASH_BITS}, '0'), depth)"))
    known = shards.select(F.struct("depth", "prefix").alias(own), F.struct(name.alias("name"), "depth", "shard_bytes", "shard_rows").alias(into))
    if not depths:
        return df.join(known.select(into), F.lit(False))
    return df.withColumn(entry, F.explode(probes)).join(known, F.col(entry) == F.col(own)).drop(entry, own)


def write_shards(df: DataFrame, path: str, key: str, size: F.Column, limit: int = SHARD_BYTES) -> None:
    """Write ``df`` as Parquet with one folder per shard, named by ``s`` and the hash bits.

    The rows of a shard are brought together first, so that it has few files;
    a shard too large for one task is written by several.
    """
    shard = fresh(df, "shard")
    placed = with_shards(df, key, size, shard, limit)
    named = placed.withColumn(shard, F.concat(F.lit("s"), F.col(f"{shard}.name")))
    named.hint("rebalance", shard).write.partitionBy(shard).parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents in shards filled by the UTF-8 size of their texts; what the files hold, per document."""
    docs = table(spark, tables_dir, "documents")
    size, folder = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), scratch(docs, "document-shards")
    write_shards(docs, f"{folder}/files", "doc_id", size)
    files = spark.read.schema(docs.withColumn("shard", F.lit("")).schema).parquet(f"{folder}/files")
    rows = store(files.select("doc_id", size.alias("n_bytes"), F.expr("substr(shard, 2)").alias("shard")), folder, "rows")
    totals = rows.groupBy(F.col("shard").alias("of")).agg(F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_rows"))
    totals = store(totals, folder, "totals")
    return rows.join(totals, F.col("shard") == F.col("of")).select("doc_id", "n_bytes", "shard", F.length("shard").alias("depth"), "shard_bytes", "shard_rows")
