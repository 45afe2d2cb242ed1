"""Reading stored line-protocol points and delivering lines to a sink.

Parsing is done with built-in string and array functions: escapes are first
replaced by private placeholder characters, so plain ``split`` can cut the
line at unescaped separators, and the placeholders are turned back into the
characters they stand for at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import from_epoch_micros

# Placeholders for the four escape sequences \\ \, \  \= while a line is split.
_BACKSLASH, _COMMA, _SPACE, _EQUALS = "\u0001", "\u0002", "\u0003", "\u0004"

_FLOAT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_INTEGER = r"^[+-]?\d+i$"


def _protect(c: Column) -> Column:
    out = F.replace(c, F.lit("\\\\"), F.lit(_BACKSLASH))
    out = F.replace(out, F.lit("\\,"), F.lit(_COMMA))
    out = F.replace(out, F.lit("\\ "), F.lit(_SPACE))
    return F.replace(out, F.lit("\\="), F.lit(_EQUALS))


def _restore(c: Column) -> Column:
    out = F.replace(c, F.lit(_COMMA), F.lit(","))
    out = F.replace(out, F.lit(_SPACE), F.lit(" "))
    out = F.replace(out, F.lit(_EQUALS), F.lit("="))
    return F.replace(out, F.lit(_BACKSLASH), F.lit("\\"))


def _number(text: Column) -> Column:
    integer_part = F.regexp_extract(text, r"^([+-]?\d+)i$", 1)
    return F.when(text.rlike(_FLOAT), text.try_cast("double")).when(
        text.rlike(_INTEGER), integer_part.try_cast("double")
    )


def parse_point_lines(lines: DataFrame) -> DataFrame:
    """Parse ``point_lines`` into one row per field value.

    Empty lines, comments and lines that do not parse are skipped. Returns
    ``batch_id, line_no, measurement, time, tags, field, value``; ``time`` is
    the nanosecond timestamp truncated to microseconds.
    """
    p = lines.select(
        "batch_id",
        "line_no",
        F.split(_protect(F.col("line")), " ").alias("parts"),
        F.col("line").alias("_line"),
    ).where((F.length("_line") > 0) & ~F.col("_line").startswith("#"))
    head = F.split(F.get(F.col("parts"), 0), ",")
    p = p.where(F.size("parts") == 3).select(
        "batch_id",
        "line_no",
        F.get(head, 0).alias("m"),
        F.transform(F.slice(head, 2, F.greatest(F.size(head) - 1, F.lit(0))), lambda t: F.split(t, "=")).alias("tag_kv"),
        F.transform(F.split(F.get(F.col("parts"), 1), ","), lambda t: F.split(t, "=")).alias("field_kv"),
        F.get(F.col("parts"), 2).alias("t"),
    )
    p = p.withColumn(
        "field_vals", F.transform("field_kv", lambda kv: F.struct(F.get(kv, 0).alias("k"), _number(F.get(kv, 1)).alias("v")))
    )
    tags_ok = F.forall("tag_kv", lambda kv: (F.size(kv) == 2) & (F.length(F.get(kv, 0)) > 0))
    fields_ok = F.forall("field_kv", lambda kv: (F.size(kv) == 2) & (F.length(F.get(kv, 0)) > 0)) & F.forall(
        "field_vals", lambda s: s["v"].isNotNull()
    )
    keys = F.transform("tag_kv", lambda kv: _restore(F.get(kv, 0)))
    ok = (
        (F.length("m") > 0)
        & tags_ok
        & fields_ok
        & F.col("t").rlike(r"^-?\d+$")
        & F.col("t").try_cast("bigint").isNotNull()
        & (F.size(F.array_distinct(keys)) == F.size(keys))
    )
    good = p.where(ok)
    tag_map = F.map_from_arrays(
        F.transform("tag_kv", lambda kv: _restore(F.get(kv, 0))), F.transform("tag_kv", lambda kv: _restore(F.get(kv, 1)))
    )
    micros = F.floor(F.col("t").try_cast("bigint").cast("decimal(20,0)") / F.lit(1000)).cast("bigint")
    exploded = good.select(
        "batch_id",
        "line_no",
        _restore(F.col("m")).alias("measurement"),
        from_epoch_micros(micros).alias("time"),
        tag_map.alias("tags"),
        F.explode("field_vals").alias("f"),
    )
    return exploded.select(
        "batch_id",
        "line_no",
        "measurement",
        "time",
        "tags",
        _restore(F.col("f.k")).alias("field"),
        F.col("f.v").alias("value"),
    )


# ---------------------------------------------------------------- sinks


def deliver(lines: DataFrame, path: str, sender: Callable[[list[str]], None] | None = None) -> None:
    """Give the lines to ``sender`` in batches from the executors, or write them as text below ``path``."""
    if sender is None:
        write_lines_text(lines, path)
    else:
        send_lines(lines, sender)


def write_lines_text(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as text files, one part per task, overwriting ``path``."""
    lines.select("line").write.mode("overwrite").text(path)


def send_lines(lines: DataFrame, sender: Callable[[list[str]], None], batch_size: int = 5000) -> None:
    """Deliver lines to a sink in batches sent from the executors.

    ``sender`` receives lists of at most ``batch_size`` lines; it runs inside
    tasks, so it must be picklable and must tolerate a batch being sent again
    when a task is retried (delivery is at least once).
    """

    def deliver(rows: Iterable) -> None:
        batch: list[str] = []
        for row in rows:
            batch.append(row[0])
            if len(batch) >= batch_size:
                sender(batch)
                batch = []
        if batch:
            sender(batch)

    lines.select("line").foreachPartition(deliver)


class FolderSink:
    """A line sink that writes each batch to a shared folder, one file per batch.

    Files are named by a hash of their content, so a batch sent again after a
    task retry overwrites its own earlier copy instead of adding a duplicate.
    The folder must be visible to every executor (a shared mount).
    """

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def __call__(self, batch: list[str]) -> None:
        import hashlib
        import os

        body = "\n".join(batch) + "\n"
        name = hashlib.sha1(body.encode("utf-8")).hexdigest() + ".lp"
        tmp = os.path.join(self.folder, f".{name}.tmp")
        with open(tmp, "w", encoding="utf-8") as fh:
            fh.write(body)
        os.replace(tmp, os.path.join(self.folder, name))
