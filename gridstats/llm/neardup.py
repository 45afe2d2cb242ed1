"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of hash groups stand in for one large set of tables:
each pair of a group from the first and one from the second is a table key, so
GROUPS x GROUPS tables need only 2 x GROUPS groups of minima. Documents that
share a key are candidates; every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import discard
from ._common import free_shuffles, fresh, raw_texts, scratch, sendable, slices, store, table
from .graph import components

#: With groups of 3 minima and 12 groups on each side, a pair of similarity 0.8 is missed once in about 2,700 times.
GROUPS = 12
GROUP_MINIMA = 3
PERCENT = 80
#: Bytes kept of each shingle's hash for the confirmation.
SHINGLE_BYTES = 5
REMEMBERED = 200_000

#: Shingles that at most so many of the documents in question have count as rare.
RARE = 256

SKETCHES = "doc_id long, n_shingles long, same long, same2 long, first array<long>, second array<int>"

_rng = np.random.default_rng(7)
FACTORS = _rng.integers(0, 1 << 63, 2 * GROUPS * GROUP_MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(words: list[bytes], size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words, or of all words if they are fewer."""
    codes = np.fromiter((hashes[w] for w in words), np.uint64, len(words))
    length = min(size, len(words))
    out = np.full(len(words) - length + 1 if words else 0, length, np.uint64)
    for i in range(length):
        out = _mix(out * np.uint64(0xD6E8FEB86659FD93) + codes[i : i + len(out)])
    return np.unique(out)


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function, in groups, as one number per group."""
    low = np.full(len(FACTORS), ~np.uint64(0))
    for at in range(0, len(shingles), 4096):
        x = shingles[None, at : at + 4096] * FACTORS[:, None]
        x ^= x >> np.uint64(32)
        x *= FACTORS[:, None]
        np.minimum(low, x.min(axis=1), out=low)
    low = low.reshape(-1, GROUP_MINIMA)
    out = np.zeros(len(low), np.uint64)
    for i in range(GROUP_MINIMA):
        out = _mix(out * np.uint64(0xBF58476D1CE4E5B9) + low[:, i])
    return out


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """Size, digest and minima of the shingle set of each document that has words."""

    def build(batches):
        hashes = WordHashes()
        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), raw_texts(batch["text"])):
                shingles = shingle_set(text.lower().split(), size, hashes)
                if len(shingles):
                    minima = _minima(shingles).view(np.int64)
                    whole = np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), np.int64)
                    rows.append((doc, len(shingles), whole[0], whole[1], minima[:GROUPS], minima[GROUPS:].astype(np.int32)))
            kinds = [pa.int64()] * 4 + [pa.list_(pa.int64()), pa.list_(pa.int32())]
            names = ["doc_id", "n_shingles", "same", "same2", "first", "second"]
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [[]] * 6, kinds)], names)

    return docs.mapInArrow(build, SKETCHES)


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """The shingle sets themselves, as the leading bytes of their hashes."""

    def build(batches):
        hashes = WordHashes()
        for batch in slices(batches):
            packed = []
            for text in raw_texts(batch["text"]):
                shingles = shingle_set(text.lower().split(), size, hashes)
                packed.append((shingles >> np.uint64(64 - 8 * SHINGLE_BYTES)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SHINGLE_BYTES].tobytes())
            yield pa.record_batch([batch["doc_id"], pa.array(packed, pa.binary())], ["doc_id", "shingles"])

    return docs.mapInArrow(build, "doc_id long, shingles binary")


def _numbers(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // SHINGLE_BYTES, 8), np.uint8)
    wide[:, :SHINGLE_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, SHINGLE_BYTES)
    return wide.view("<u8")[:, 0]


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a_id"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("doc_id").alias("b_id"), F.col("shingles").alias("b_set"))
    both = pairs.join(left, F.col("a") == F.col("a_id")).drop("a_id").join(right, F.col("b") == F.col("b_id")).drop("b_id")

    def confirm(batches):
        for batch in slices(batches):
            keep = []
            for a, b in zip(batch["a_set"], batch["b_set"]):
                x, y = _numbers(a.as_py()), _numbers(b.as_py())
                shared = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(confirm, "a long, b long")


def _shared_keys(nodes: DataFrame) -> DataFrame:
    """(key, i, j, node, hub) for each table key that several nodes have; it joins groups i and j.

    Keys are counted by an aggregate and found again by a join, both of which
    Spark can split, so the members of a large group never meet in one task.
    """
    first = nodes.select(F.col("doc_id").alias("node"), F.posexplode("first").alias("i", "u"))
    often = first.groupBy("i", "u").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    shared = first.join(often, ["i", "u"]).join(nodes.select(F.col("doc_id").alias("node"), "second"), "node")
    keyed = shared.select("node", "i", "u", F.posexplode("second").alias("j", "v")).select(F.xxhash64("i", "u", "j", "v").alias("key"), "i", "j", "node")
    hubs = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("i", "node"), "node"))["node"].alias("hub")).where("n > 1")
    return keyed.join(hubs, "key").select("key", "i", "j", "node", "hub")


def _components(docs: DataFrame, row: str, text: str, words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each row with words, by its number ``row``; ``docs`` is read twice.

    Rows of equal sets are one node, named by the smallest. Where a key is
    shared, each node is compared with one member per first group, and
    afterwards with those members in other components that its shingles don't
    rule out, so that groups of near copies don't meet pair by pair.
    """
    spark, folder = docs.sparkSession, scratch(docs, "near-duplicates")
    texts = docs.select(F.col(row).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = store(_sketches(texts, words), folder, "sketches")
    classes = store(sketches.groupBy("same", "same2").agg(F.min("doc_id").alias("node")), folder, "classes")
    nodes = sketches.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    keys = store(_shared_keys(nodes), folder, "keys")
    free_shuffles(spark)

    # Most documents share no key; only the others' shingles are ever stored or moved.
    active = sendable(store(keys.select(F.col("node").alias("doc_id")).distinct(), folder, "active"))
    sets = store(_sets(texts.join(active, "doc_id", "left_semi"), words), folder, "sets")
    near = keys.where("node <> hub").select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).distinct()
    links = store(_confirmed(near, sets, percent), folder, "links")
    free_shuffles(spark)
    roots = components(links, folder, "parts")

    more = store(_confirmed(_across(keys, roots, nodes, sets, percent, folder), sets, percent), folder, "more-links")
    every = components(links.unionByName(more), folder, "components") if not more.isEmpty() else roots

    members = sketches.select("doc_id", "n_shingles", "same", "same2").join(classes, ["same", "same2"])
    placed = members.join(every.withColumnRenamed("node", "of"), F.col("node") == F.col("of"), "left")
    found = store(placed.select("doc_id", "n_shingles", F.coalesce("root", "node").alias("component_id")), scratch(docs, "components"), "rows")
    discard(spark, folder)
    free_shuffles(spark)
    return found


def _across(keys: DataFrame, roots: DataFrame, minima: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Pairs that share a key, are in different components and can be similar enough, each once.

    Shingles that at most RARE of these nodes have are rare. Similar sets share
    one of the first rare shingles of each, rarest first, or else so many
    common ones that both have enough of them. The first kind of pair is found
    by shingle, RARE for each at most. The second is found by key, and there
    are few: members of a group of near copies that were edited in different
    places lack too many of the common shingles.
    """
    placed = keys.drop("hub").join(roots.withColumnRenamed("node", "of"), F.col("node") == F.col("of"), "left").select("key", "i", "j", "node", F.coalesce("root", "node").alias("root"))
    held = placed.groupBy("key", "root").agg(F.count("*").alias("n"))
    mixed = held.groupBy("key").agg(F.count("*").alias("roots"), F.max(F.struct("n", "root"))["root"].alias("main")).where("roots > 1")
    here = store(placed.join(mixed.select("key", "main"), "key"), folder, "mixed-keys")
    nodes = here.select("node", "root").distinct()
    codes = store(_exploded(sets.join(nodes, F.col("doc_id") == F.col("node"), "left_semi")), folder, "codes")

    counts = codes.groupBy("code").agg(F.count("*").alias("n")).where(F.col("n") <= RARE)
    rare = store(codes.join(counts, "code"), folder, "rare")
    # Without `spare` + 1 of its shingles, what is left of a set is too small to be shared.
    spare = F.floor(F.col("size") * (100 - percent) / 100)
    order = Window.partitionBy("node").orderBy("n", "code")
    first = rare.withColumn("at", F.row_number().over(order)).where((F.col("at") <= spare + 1) & (F.col("n") > 1)).join(nodes, "node")
    first = first.select("node", "root", "code", "size", (F.col("size") - F.col("at") + 1).alias("left"))
    x, y = first.alias("x"), first.alias("y")
    # From the first shared shingle on, both sets need enough others.
    left = F.least("x.left", "y.left")
    reach = 100 * left >= percent * (F.col("x.size") + F.col("y.size") - left)
    by_shingle = x.join(y, (F.col("x.code") == F.col("y.code")) & (F.col("x.node") > F.col("y.node")) & (F.col("x.root") != F.col("y.root")) & reach)

    sizes = codes.groupBy("node").agg(F.max("size").alias("size"))
    common = sizes.join(rare.groupBy("node").agg(F.count("*").alias("rare")), "node", "left").select("node", "size", (F.col("size") - F.coalesce("rare", F.lit(0))).alias("common"))
    common = common.where(100 * F.col("common") >= percent * F.col("size"))
    able = here.join(common.join(minima.select(F.col("doc_id").alias("node"), "first", "second"), "node"), "node")
    # Only nodes outside the largest component of a key look for partners there.
    x, y = able.where("root <> main").alias("x"), able.alias("y")
    once = (F.col("y.root") == F.col("y.main")) | (F.col("x.node") > F.col("y.node"))
    most = F.least("x.common", "y.common")
    enough = 100 * most >= percent * (F.col("x.size") + F.col("y.size") - most)
    # A pair may share many keys; it counts in the first of them.
    alike = lambda name: F.array_position(F.zip_with(F.col(f"x.{name}"), F.col(f"y.{name}"), lambda p, q: p == q), F.lit(True)) - 1
    here_first = (alike("first") == F.col("x.i")) & (alike("second") == F.col("x.j"))
    by_key = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.root") != F.col("y.root")) & once & enough & here_first)
    pair = [F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")]
    return by_shingle.select(*pair).unionByName(by_key.select(*pair)).distinct()


def _exploded(sets: DataFrame) -> DataFrame:
    """(node, size, code) for every distinct shingle of each set."""

    def split(batches):
        for batch in slices(batches):
            for node, packed in zip(batch["doc_id"].to_pylist(), batch["shingles"]):
                codes = np.unique(_numbers(packed.as_py())).view(np.int64)
                yield pa.record_batch([pa.array(np.full(len(codes), node)), pa.array(np.full(len(codes), len(codes))), pa.array(codes)], ["node", "size", "code"])

    return sets.mapInArrow(split, "node long, size long, code long")


def _told_apart(docs: DataFrame, key: str) -> tuple[DataFrame, str]:
    """``docs`` and the column that numbers its rows: ``key`` if it does, else a new one."""
    whole = docs.schema[key].dataType.simpleString() in ("int", "bigint")
    if whole and docs.groupBy(key).count().where((F.col("count") > 1) | F.col(key).isNull()).isEmpty():
        return docs, key
    row = fresh(docs, "row")
    # Stored, so that a row has the same number each time it is read.
    return store(docs.withColumn(row, F.monotonically_increasing_id()), scratch(docs, "numbered"), "rows"), row


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) of each document with words, linked at ``percent`` similarity or more.

    Documents without text or words are left out, and so are rows without an
    id. ``component_id`` is the smallest id that links lead to. Of rows with
    one id the largest set and the smallest component count.
    """
    docs, row = _told_apart(docs.select(key, text).where(F.col(key).isNotNull()), key)
    found = _components(docs, row, text, words, percent)
    if row == key:
        return found
    named = found.join(docs.select(F.col(row).alias("of"), F.col(key).alias("id")), F.col("doc_id") == F.col("of"))
    lowest = named.groupBy(F.col("component_id").alias("part")).agg(F.min("id").alias("lowest"))
    placed = named.join(lowest, F.col("component_id") == F.col("part")).groupBy("id")
    return placed.agg(F.max("n_shingles").alias("n_shingles"), F.min("lowest").alias("component_id")).withColumnRenamed("id", "doc_id")


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = PERCENT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents but for near duplicates, of which the row with the smallest id stays; columns as they were.

    Ids may repeat or be missing; a row without an id stays only if no near
    duplicate has one. Rows without text or words all stay.
    """
    docs, row = _told_apart(docs, key)
    found = _components(docs, row, text, words, percent)
    extra = found.where("doc_id <> component_id")
    if row != key:
        ids = docs.select(F.col(row).alias("of"), F.col(key).alias("id"))
        first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "of"))["of"]
        kept = found.join(ids, F.col("doc_id") == F.col("of")).groupBy("component_id").agg(first.alias("kept"))
        extra = found.join(kept.select("kept"), F.col("doc_id") == F.col("kept"), "left_anti")
    gone = fresh(docs, "gone")
    extra = sendable(store(extra.select(F.col("doc_id").alias(gone)), scratch(docs, "near-copies"), "rows"))
    left = docs.join(extra, F.col(row) == F.col(gone), "left_anti")
    return left if row == key else left.drop(row)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are near copies by their two-word shingles, and the one of each group to keep."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = near_duplicates(docs, words=2).withColumnRenamed("doc_id", "of")
    root = F.coalesce("component_id", "doc_id")
    return docs.select("doc_id").join(found, F.col("doc_id") == F.col("of"), "left").select(
        "doc_id", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"), root.alias("component_id"), (F.col("doc_id") == root).alias("kept")
    )
