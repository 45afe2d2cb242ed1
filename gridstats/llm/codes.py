"""Compress vectors to short codes with codebooks learned by k-means whose members stay where they are.

A vector is cut into parts of equal length, and each part position has a
codebook of up to 256 entries. While codebooks are learned, parts live in files
by owner (position, entry, salt). Owners add up the parts they hold, and in each
round only the parts that change their entry are shuffled to a new owner.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import discard
from ._common import fresh, scratch, store, table, tasks

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Whole numbers up to this size have squared distances that doubles hold exactly, for up to 2,000 components.
EXACT = 1 << 20
LARGEST = (1 << 63) - 1

Codebooks = list[np.ndarray]


def nearest(values: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the index of the nearest entry, the lower one of equals, and the squared distance to it."""
    if max(np.abs(values).max(initial=0), np.abs(book).max(initial=0)) > EXACT:
        values, book = values.astype(object), book.astype(object)
    else:
        values, book = values.astype(np.float64), book.astype(np.float64)
    # The row's own square is the same for all entries.
    apart = (book**2).sum(axis=1)[None, :] - 2 * (values @ book.T)
    found = np.argmin(apart, axis=1)
    return found, apart[np.arange(len(found)), found] + (values**2).sum(axis=1)


def _vectors(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def whole_vectors(df: DataFrame, vector: str, scale: int = SCALE) -> DataFrame:
    """Rows whose vector has finite components only, with each component x as floor(scale * x)."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return df.where(finite).withColumn(vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _start(vectors: DataFrame, parts: int, entries: int) -> Codebooks:
    first = [r["vector"] for r in vectors.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()]
    if not first or len(first[0]) % parts:
        return []
    width = len(first[0])
    return [np.array(x, np.int64) for x in np.split(np.array([v for v in first if len(v) == width]), parts, axis=1)]


def _assigned(members: DataFrame, books: Codebooks) -> DataFrame:
    """Members (position, entry, part, salt) with their entry by ``books``, and whether it is another one than before."""

    def assign(batches):
        for batch in batches:
            position, before = batch["position"].to_numpy(), batch["entry"].to_numpy()
            parts, entry = _vectors(batch["part"], books[0].shape[1]), before.copy()
            for at in np.unique(position):
                entry[position == at] = nearest(parts[position == at], books[at])[0]
            columns = [batch["position"], pa.array(entry), batch["part"], batch["salt"], pa.array(entry != before)]
            yield pa.record_batch(columns, ["position", "entry", "part", "salt", "moved"])

    return members.mapInArrow(assign, "position int, entry int, part array<long>, salt int, moved boolean")


def _updated(members: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry as the mean of its members, rounded down; entries without members stay."""
    width = books[0].shape[1]
    sums = [F.sum(F.col("part")[i].cast("decimal(20,0)")).alias(f"s{i}") for i in range(width)]
    out = [book.copy() for book in books]
    # One row per position and entry, however many vectors there are.
    for row in members.groupBy("position", "entry").agg(F.count("*").alias("n"), *sums).collect():
        out[row["position"]][row["entry"]] = [int(row[f"s{i}"]) // row["n"] for i in range(width)]
    return out


def learn(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for whole-number vectors (id, vector), one array of entries per part position.

    They start as the parts of the ``entries`` vectors of smallest id. Vectors
    need the length of the first one, a multiple of ``parts``; others take no
    part. Without any usable vector the result is empty.
    """
    books = _start(vectors, parts, entries)
    if not books:
        return books
    spark, folder, width = vectors.sparkSession, scratch(vectors, "codebooks"), books[0].shape[1]
    owners = tasks(spark)
    # An entry's members are dealt to as many owners as there are tasks, so an entry with a third of all parts is spread too.
    cut = F.posexplode(F.array(*[F.slice("vector", 1 + i * width, width) for i in range(parts)])).alias("position", "part")
    salt = F.pmod(F.xxhash64("id"), F.lit(owners)).cast("int").alias("salt")
    members = vectors.where(F.size("vector") == parts * width).select(salt, cut).withColumn("entry", F.lit(-1))
    for number in range(rounds):
        at = f"{folder}/round-{number}"
        assigned = _assigned(members, books)
        assigned.write.partitionBy("moved").parquet(f"{at}/assigned")
        every = spark.read.schema(assigned.schema).parquet(f"{at}/assigned")
        moved = every.where("moved").drop("moved").repartition(owners, "position", "entry", "salt")
        members = every.where("not moved").drop("moved").unionByName(store(moved, at, "moved"))
        books = _updated(members, books)
        if number:
            discard(spark, f"{folder}/round-{number - 1}")
    discard(spark, folder)
    return books


def encode(df: DataFrame, books: Codebooks, vector: str = "vector", code: str = "code", error: str = "error") -> DataFrame:
    """``df`` with the code of each whole-number vector, two hex digits per part, and its squared distance to what the code stands for.

    Null where the vector is null or doesn't have the length of the codebooks.
    """
    length = sum(book.shape[1] for book in books)
    kind = "struct<code: string, error: long>"

    @F.arrow_udf(kind)
    def coded(column: pa.Array) -> pa.Array:
        values = np.split(_vectors(column, length), len(books), axis=1)
        found = [nearest(part, book) for part, book in zip(values, books)]
        digits = np.stack([x for x, _ in found], axis=1).astype(np.uint8)
        apart = sum(np.asarray(x) for _, x in found)
        codes = pa.array([x.tobytes().hex() for x in digits], pa.string())
        return pa.StructArray.from_arrays([codes, pa.array([min(int(x), LARGEST) for x in apart], pa.int64())], ["code", "error"])

    found = fresh(df, "found")
    if not books:
        return df.withColumns({code: F.lit(None).cast("string"), error: F.lit(None).cast("long")})
    fits = F.coalesce(F.size(vector) == length, F.lit(False))
    # Vectors that don't fit are shown to the function as zeros.
    shown = F.when(fits, F.col(vector)).otherwise(F.array_repeat(F.lit(0).cast("long"), length))
    out = df.withColumn(found, F.when(fits, coded(shown)))
    return out.withColumns({code: F.col(f"{found}.code"), error: F.col(f"{found}.error")}).drop(found)


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all finite embeddings, their error, that of all embeddings of the same label, and a digest of the codebooks."""
    rows = table(spark, tables_dir, "embeddings").select("vec_id", "label", F.col("embedding").alias("vector"))
    whole = whole_vectors(rows, "vector")
    books = learn(whole.select(F.col("vec_id").alias("id"), "vector"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    coded = store(encode(whole, books).drop("vector"), scratch(rows, "codes"), "rows")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
