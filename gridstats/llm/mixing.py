"""Mix sources to target weights by thresholds on a hash of each document's id.

A source gives whole documents, repeated up to three times. How many words lie
below a hash threshold comes from histograms of the hash; only the bucket that
holds the threshold is split further, so no source is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ._common import fresh, scratch, store, table, word_count

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
HASH_BITS = 60
STEP_BITS = 12


def _hash(key: str) -> F.Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(key)), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Target size of each source, from (source, source_size).

    The total is shared by weight. No target exceeds MAX_REPEATS times its
    source; what is cut off goes to the others by weight. That level is found
    by ordering sources by the share at which they reach their cap.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    given = F.array(*map(F.lit, weights))
    ranked = sizes.withColumn("weight", F.element_at(given, (F.row_number().over(by_name) - 1) % len(weights) + 1))
    capped = ranked.withColumn("cap", F.col("source_size") * MAX_REPEATS)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    level = capped.withColumn(
        "level",
        (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
        / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))),
    ).withColumn("open", F.col("level") * F.col("weight") < F.col("cap"))
    # The level falls from the first open source on, also among sources that reach their cap at the same share.
    shared = F.max(F.when(F.col("open"), F.col("level"))).over(every)
    target = F.least(F.col("cap").cast("double"), F.coalesce(shared * F.col("weight"), F.col("cap").cast("double")))
    return level.select("source", "source_size", target.alias("target"))


def thresholds(rows: DataFrame, folder: str, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Per source: repeats that every document gets, and the hash below which it gets one more.

    ``rows`` has source, size and hash. Each round sums the sizes of the
    documents in the boundary bucket of every source by their next hash bits.
    Documents of equal hash are taken or left together, whichever is nearer.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = store(
        source_targets(sizes, weights)
        .withColumn("repeats", full.cast("int"))
        .withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size"))
        .withColumn("below", F.lit(0).cast("long")),
        folder, "bounds-0",
    )
    for depth in range(STEP_BITS, HASH_BITS + 1, STEP_BITS):
        shift = HASH_BITS - depth
        inside = rows.alias("r").join(state.select(F.col("source").alias("of"), F.col("below").alias("lowest")), F.col("source").eqNullSafe(F.col("of")))
        # A boundary bucket spans the values between its lowest hash and the next bucket of the level above.
        inside = inside.where(F.shiftright(F.col("hash"), shift + STEP_BITS) == F.shiftright(F.col("lowest"), shift + STEP_BITS))
        buckets = inside.groupBy("of", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        found = buckets.withColumn("upto", upto).join(state, F.col("of").eqNullSafe(F.col("source")))
        over = found.where(F.col("upto") > F.col("budget")).groupBy("of").agg(F.min(F.struct("bucket", "upto", "words")).alias("b"))
        last = depth == HASH_BITS
        left = F.col("budget") - (F.col("b.upto") - F.col("b.words"))
        take = F.lit(last) & (2 * left >= F.col("b.words"))
        none = F.col("b").isNull()
        state = store(
            state.join(over, F.col("source").eqNullSafe(F.col("of")), "left").select(
                "source", "source_size", "target", "repeats",
                F.when(none, F.col("budget")).otherwise(left).alias("budget"),
                F.when(none, F.col("below")).otherwise(F.shiftleft(F.col("b.bucket") + take.cast("long"), shift)).alias("below"),
            ),
            folder, f"bounds-{depth}",
        )
    return state


def with_copies(df: DataFrame, key: str, source: str, size: F.Column, into: str = "mix", weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``df`` with a struct of size, source_size, target and copies, the number of times the mix takes a document.

    Null is a source of its own. Rows with equal keys get equal copies. An
    empty table stays empty.
    """
    rows = df.select(F.col(source).alias("source"), size.alias("size"), _hash(key).alias("hash"))
    folder = scratch(df, "mix")
    found = thresholds(store(rows, folder, "rows"), folder, weights)
    plan = fresh(df, "plan")
    whole = df.join(found.select(F.struct("*").alias(plan)), F.col(source).eqNullSafe(F.col(f"{plan}.source")))
    copies = F.col(f"{plan}.repeats") + (_hash(key) < F.col(f"{plan}.below")).cast("int")
    parts = [size.alias("size"), F.col(f"{plan}.source_size"), F.col(f"{plan}.target"), copies.alias("copies")]
    return whole.withColumn(into, F.struct(*parts)).drop(plan)


def mix(docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, columns as they were."""
    into, copy = fresh(docs, "mix"), fresh(docs, "copy")
    counted = with_copies(docs, key, source, word_count(text), into)
    return counted.withColumn(copy, F.explode(F.array_repeat(F.lit(1), F.col(f"{into}.copies")))).drop(into, copy)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    sized = store(docs, scratch(docs, "mix-sizes"), "sizes")
    mixed = with_copies(sized, "doc_id", "source", F.col("size"))
    return mixed.select("doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("mix.copies")).alias("taken"))
