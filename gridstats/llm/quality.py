"""Quality rules learned as an ordered list of threshold conditions on text statistics.

Sequential covering: grow one conjunction of thresholds that singles out bad
documents, prune it on rows held back, set aside what it covers, and repeat.
The list becomes one Spark CASE expression, so applying it needs no model.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ._common import fresh, raw_texts, table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_upper", "n_marks"]
STATS = reduce(lambda kind, name: kind.add(name, "long"), COUNTS, StructType())
SYMBOLS = "#*$%&|<>"

#: What the rules may test: ratios that don't grow with the length of a text.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "upper_share": ("n_upper", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
}

#: At most so many labelled documents are brought to the driver to learn from, the lowest by hash of their id.
TRAINING_ROWS = 20_000


def text_stats(data: bytes) -> list[int]:
    """The counts named in COUNTS for one UTF-8 text."""
    words, text, codes = data.split(), data.decode("utf-8", "replace"), np.frombuffer(data, np.uint8)
    seen: set[str] = set()
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    again = sum(line in seen or seen.add(line) is not None for line in lines)
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    return [
        len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)), again,
        _repeated(ids, len(numbers)), len(lines), len(numbers),
        int(((codes >= 65) & (codes <= 90)).sum()), text.count("!") + text.count("?"),
    ]


def _repeated(ids: np.ndarray, distinct: int) -> int:
    """Words inside three-word windows that occur at least twice."""
    if len(ids) < 4:
        return 0
    pairs = np.unique(ids[:-1] * distinct + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * distinct + ids[2:], return_inverse=True, return_counts=True)
    twice = count[window] > 1
    covered = np.zeros(len(ids), bool)
    for shift in range(3):
        covered[shift : shift + len(twice)] |= twice
    return int(covered.sum())


@F.arrow_udf(STATS)
def stats_of(text: pa.Array) -> pa.Array:
    rows = np.array([text_stats(x) for x in raw_texts(text)], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(COUNTS))], COUNTS)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def mask(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return x[self.feature] >= self.threshold if self.above else x[self.feature] < self.threshold


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, max_rules: int = 12) -> list[list[Condition]]:
    """Ordered conjunctions that cover bad rows; a rule whose precision on held-back rows is lower is not used.

    Two thirds of the rows grow the rules, the rest prune and judge them.
    Returns an empty list if there are no bad rows or no rule is good enough.
    """
    held = np.arange(len(bad)) % 3 == 2
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < max_rules and (bad & left & ~held).any():
        rule = _grow(x, bad, left & ~held)
        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda r: (_worth(x, bad, left & held, r), -len(r)), default=[])
        hit = _covered(x, rule) & left if rule else np.zeros(len(bad), bool)
        if (bad & hit & held).sum() < precision * max(1, (hit & held).sum()):
            break
        rules.append(rule)
        left &= ~hit
    return rules


def _covered(x: dict[str, np.ndarray], rule: list[Condition]) -> np.ndarray:
    return np.logical_and.reduce([c.mask(x) for c in rule])


def _worth(x, bad, rows, rule) -> float:
    hit = _covered(x, rule) & rows
    p, n = (bad & hit).sum(), (~bad & hit).sum()
    return float((p - n) / (p + n)) if p + n else -1.0


def _grow(x: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> list[Condition]:
    """Add the condition of greatest information gain until only bad rows are covered."""
    rule: list[Condition] = []
    while (~bad & rows).any() and len(rule) < 4:
        p, n = (bad & rows).sum(), (~bad & rows).sum()
        best, gain = None, 1e-9
        for name, values in x.items():
            cuts = np.unique(np.quantile(values[rows], np.linspace(0, 1, 65)))
            for above in (True, False):
                for cut in cuts:
                    hit = rows & Condition(name, above, cut).mask(x)
                    q, m = (bad & hit).sum(), (~bad & hit).sum()
                    if q and (g := q * (np.log2(q / (q + m)) - np.log2(p / (p + n)))) > gain:
                        best, gain = Condition(name, above, float(cut)), g
        if best is None:
            break
        rule.append(best)
        rows = rows & best.mask(x)
    return rule


def verdict(rules: list[list[Condition]], stats: str) -> F.Column:
    """CASE expression over a column of statistics: false from the first rule that covers a document, else true."""
    ratio = {k: F.col(f"{stats}.{a}") / F.greatest(F.col(f"{stats}.{b}"), F.lit(1)) for k, (a, b) in FEATURES.items()}
    out = None
    for rule in rules:
        test = reduce(F.Column.__and__, [ratio[c.feature] >= c.threshold if c.above else ratio[c.feature] < c.threshold for c in rule])
        out = F.when(test, False) if out is None else out.when(test, False)
    return F.lit(True) if out is None else out.otherwise(True)


def failed_base(stats: str) -> F.Column:
    """Too short, or mostly made of repeated phrases."""
    words = F.col(f"{stats}.n_words")
    return (words < 50) | (100 * F.col(f"{stats}.n_repeat_words") > 50 * words)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> list[list[Condition]]:
    """Learn from labelled documents: ``labels`` has doc_id and quality, where 0 is bad.

    Labels without an id or a value are left out, as are ids that ``docs``
    lacks. At most ``rows`` labels are used; that bounds the broadcast too.
    """
    known = labels.select("doc_id", "quality").dropna().dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "doc_id", stats_of("text").alias("stats"))
    # Filtered and sorted here: in Spark, either would have the statistics of all documents worked out once more.
    sample = found.select("quality", "doc_id", "stats.*").toPandas().sort_values("doc_id", ignore_index=True)
    sample = sample[(sample.n_words >= 50) & (100 * sample.n_repeat_words <= 50 * sample.n_words)]
    x = {k: (sample[a] / np.maximum(sample[b], 1)).to_numpy(float) for k, (a, b) in FEATURES.items()}
    return learn_rules(x, (sample["quality"] == 0).to_numpy())


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base rules and the learned ones, all columns as they were; null texts go."""
    stats = fresh(docs, "stats")
    rules = train(docs, labels)
    return docs.withColumn(stats, stats_of("text")).where(~failed_base(stats) & verdict(rules, stats)).drop(stats)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of every document, with rules learned from the labelled ones."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = train(docs, table(spark, tables_dir, "labels"))
    rated = docs.select("doc_id", stats_of("text").alias("stats"))
    failed = failed_base("stats")
    return rated.select("doc_id", *[f"stats.{c}" for c in COUNTS[:5]], failed.alias("base_failed"), (~failed & verdict(rules, "stats")).alias("kept"))
