"""Exact duplicates: frequent texts are settled by a broadcast, all others by an ordinary shuffle.

Texts are compared by the SHA-256 digest of their normalised form. A
Misra-Gries summary of each partition finds the digests that hold a large
share of all rows. For these the row that stays is determined first and sent
to all tasks, so a text with very many copies never meets in one place.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ._common import fresh, scratch, store, table

#: Digests that a summary counts, and that are broadcast at most. One with more than 3 / COUNTERS of all rows is surely among them.
COUNTERS = 1000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8 with each run of white space as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary"), 256))


def summary(batches, counters: int) -> dict[bytes, int]:
    """Misra-Gries counts of a column of digests: each is too low by at most rows / counters, and none is too high."""
    held: Counter[bytes] = Counter()
    for batch in batches:
        for found in batch.column(0).value_counts().to_pylist():
            held[found["values"]] += found["counts"]
        if len(held) > counters:
            cut = sorted(held.values(), reverse=True)[counters]
            held = Counter({digest: n - cut for digest, n in held.items() if n > cut})
    return held


def _frequent(digests: DataFrame, counters: int) -> DataFrame:
    """At most ``counters`` digests, with every one that has more than 3 / ``counters`` of the rows."""

    def count(batches):
        held = summary(batches, counters)
        yield pa.record_batch([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())], ["digest", "n"])

    counts = digests.select("digest").mapInArrow(count, "digest binary, n long").where("n > 1")
    return counts.groupBy("digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "digest").limit(counters).select("digest")


def _groups(rows: DataFrame) -> DataFrame:
    """(digest, group_size, first) per text; the first row is that of the smallest id, rows without one last."""
    order = F.struct(F.col("id").isNull().alias("missing"), "id", "row")
    return rows.groupBy("digest").agg(F.count("*").alias("group_size"), F.min(order).alias("first"))


def _placed(rows: DataFrame, folder: str, counters: int) -> DataFrame:
    """Rows (row, id, digest) with the size and first row of their group."""
    frequent = F.broadcast(_frequent(rows, counters))
    # At most `counters` rows: safe to send to every task.
    winners = F.broadcast(store(_groups(rows.join(frequent, "digest")), folder, "winners"))
    others = rows.join(winners, "digest", "left_anti")
    return rows.join(winners, "digest").unionByName(others.join(_groups(others), "digest"))


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", counters: int = COUNTERS) -> DataFrame:
    """(key, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Of rows with equal texts the one with the smallest key stays; exactly one
    row of each group has ``kept``, also where keys repeat or are null. Null
    texts count as empty. An empty table gives no rows.
    """
    folder = scratch(docs, "copies")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), text_digest(F.col(text)).alias("digest"))
    placed = _placed(store(rows, folder, "digests"), folder, counters)
    kept, digest = F.col("row") == F.col("first.row"), F.lower(F.hex("digest"))
    return placed.select(F.col("id").alias(key), F.col("first.id").alias("keep_id"), "group_size", kept.alias("kept"), digest.alias("text_sha256"))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", counters: int = COUNTERS) -> DataFrame:
    """``docs`` without exact copies, columns as they were; which rows stay is as in :func:`mark_copies`."""
    row, digest = fresh(docs, "row"), fresh(docs, "digest")
    folder = scratch(docs, "copies")
    numbered = store(docs.withColumns({row: F.monotonically_increasing_id(), digest: text_digest(F.col(text))}), folder, "rows")
    rows = numbered.select(F.col(row).alias("row"), F.col(key).alias("id"), F.col(digest).alias("digest"))
    extra = _placed(rows, folder, counters).where("row <> first.row").select(F.col("row").alias("extra"))
    return numbered.join(extra, F.col(row) == F.col("extra"), "left_anti").select(*docs.columns)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return mark_copies(table(spark, tables_dir, "documents"))
