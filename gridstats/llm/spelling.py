"""Group spelling variants: words that differ by one inserted, deleted or replaced character.

The rotations of a word marked with a terminator put each character last once.
What stands before it is the same for all words that differ in that character
alone, and is a whole rotation of the word that lacks it. Rotations are
therefore sorted together by that text, and each group is scanned once: it
holds at most one word for each character, and names to each of its words the
best of the others, never all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ._common import scratch, store

#: Maximal runs of Latin letters.
LETTERS = r"[A-Za-zÀ-ÿ]"
MARK = "$"
MIN_LETTERS = 7
MIN_COUNT = 2
#: A form is at least so many times as frequent as its variant.
RATIO = 10
#: Longer rotations are sorted by a digest, so that a run of many letters takes no more room than its length.
PLAIN_LETTERS = 48


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """(key, word) for every run of at least ``min_letters`` letters, with A-Z in lower case; none for null texts."""
    runs = F.explode(F.regexp_extract_all(F.col(text), F.lit(f"{LETTERS}{{{min_letters},}}"), F.lit(0)))
    found = docs.select(key, runs.alias("word"))
    return found.withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _numbered(words: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """(id, word, n) of the words in question; ids are in the order of the words."""
    counts = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    return counts.orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n")


def _rotation(after: Column, before: Column) -> Column:
    """The marked word from after a place on to before it, or its digest if it is long."""
    turned = F.concat(after, F.lit(MARK), before)
    return F.when(F.length(turned) <= PLAIN_LETTERS, turned).otherwise(F.md5(turned.cast("binary")))


def _rotations(words: DataFrame) -> DataFrame:
    """(rotation, whole, first, rank) of every word; ``rank`` puts frequent words first, then the smaller id.

    ``whole`` rotations have all characters. The others lack one, and of equal
    characters in a row only the ``first`` one stands for a deletion.
    """
    word, size = F.col("word"), F.length("word")

    def without(at: Column) -> Column:
        after, before = F.substring(word, at + 1, size), F.substring(word, F.lit(1), at - 1)
        first = (at == 1) | (F.substring(word, at, F.lit(1)) != F.substring(word, at - 1, F.lit(1)))
        return F.struct(_rotation(after, before).alias("rotation"), F.lit(False).alias("whole"), first.alias("first"))

    def entire(at: Column) -> Column:
        after, before = F.substring(word, at + 1, size), F.substring(word, F.lit(1), at)
        return F.struct(_rotation(after, before).alias("rotation"), F.lit(True).alias("whole"), F.lit(False).alias("first"))

    rank = F.struct((-F.col("n")).alias("less"), "id").alias("rank")
    gaps = words.select(rank, F.explode(F.transform(F.sequence(F.lit(1), size), without)).alias("r"))
    full = words.select(rank, F.explode(F.transform(F.sequence(F.lit(0), size), entire)).alias("r"))
    return gaps.unionByName(full).select("r.*", "rank")


def _near(words: DataFrame) -> DataFrame:
    """(of, n_near, best): how many words are near each word that has any, and the most frequent of them."""
    groups = _rotations(words).groupBy("rotation").agg(F.sort_array(F.collect_list(F.struct("rank", "whole", "first"))).alias("all")).where(F.size("all") > 1)
    groups = groups.select(
        F.filter("all", lambda x: ~x["whole"]).alias("gaps"), F.filter("all", lambda x: x["first"]).alias("firsts"), F.filter("all", lambda x: x["whole"]).alias("whole")
    )
    top, second = F.get("gaps", F.lit(0))["rank"], F.get("gaps", F.lit(1))["rank"]
    shorter = F.get("whole", F.lit(0))["rank"]

    def of_gap(x: Column) -> Column:
        other = F.when(x["rank"] == top, second).otherwise(top)
        near = F.size("gaps") - 1 + F.when(x["first"], F.size("whole")).otherwise(0)
        return F.struct(x["rank"]["id"].alias("of"), near.alias("near"), F.array_min(F.array(other, F.when(x["first"], shorter))).alias("best"))

    def of_whole(x: Column) -> Column:
        return F.struct(x["rank"]["id"].alias("of"), F.size("firsts").alias("near"), F.get("firsts", F.lit(0))["rank"].alias("best"))

    named = groups.select(F.explode(F.concat(F.transform("gaps", of_gap), F.transform("whole", of_whole))).alias("x")).select("x.*")
    return named.where("near > 0").groupBy("of").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """(of, root) for (of, form): where the forms lead to. Each round doubles the steps taken."""
    state, step = store(forms.withColumnRenamed("form", "root"), folder, "roots-0"), 0
    while not (further := state.join(state.select(F.col("of").alias("at"), F.col("root").alias("next")), F.col("root") == F.col("at"))).isEmpty():
        step += 1
        there = further.select("of", F.col("next").alias("root"))
        state = store(there.unionByName(state.join(there.select("of"), "of", "left_anti")), folder, f"roots-{step}")
    return state


def variant_groups(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each distinct ``word`` of a table with a row per occurrence.

    Words have ``min_letters`` characters and ``min_count`` occurrences at
    least; nulls take no part. ``form`` is the most frequent word one edit away
    (the smaller one of equals) if it is ``ratio`` times as frequent, and
    ``root`` is where the forms lead to.
    """
    folder = scratch(words, "spelling")
    known = store(_numbered(words, min_letters, min_count), folder, "words")
    near = store(_near(known), folder, "near")
    linked = known.join(near, F.col("id") == F.col("of")).where(-F.col("best.less") >= ratio * F.col("n"))
    roots = _roots(linked.select("of", F.col("best.id").alias("form")), folder)

    named = known.select(F.col("id").alias("named"), F.col("word").alias("name"), F.col("n").alias("count"))
    forms = linked.select("of", F.col("best.id").alias("to")).join(named, F.col("to") == F.col("named"))
    ends = roots.join(named, F.col("root") == F.col("named"))
    out = known.join(near.select(F.col("of").alias("id"), "n_near"), "id", "left")
    out = out.join(forms.select(F.col("of").alias("id"), F.col("name").alias("form"), F.col("count").alias("form_n")), "id", "left")
    out = out.join(ends.select(F.col("of").alias("id"), F.col("name").alias("root")), "id", "left")
    out = out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    return out
