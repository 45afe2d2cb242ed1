"""Exact duplicates against a plain dictionary, on small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from gridstats.llm import copies

SCHEMA = "doc_id long, text string, row string, digest int, first string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    texts = [None, "", "a b", "a  b", "a\t\r\n b", " a b", "a b", "é" * 5000, "\x0b", " "] + [f"text {i}" for i in range(50)]
    # Repeated and missing ids, and one text with a third of all rows.
    ids = [rng.choice([None, *range(40, 400)]) for _ in range(600)]
    return [(i, "the same" if n % 3 == 0 else rng.choice(texts), "x", n, "y") for n, i in enumerate(ids)]


def normalised(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("counters", [3, 1000])
def test_every_row_is_marked(spark, rows, counters):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[normalised(text)].append(i)
    found = copies.mark_copies(spark.createDataFrame(rows, SCHEMA), counters=counters).collect()
    expected = Counter()
    for text, ids in groups.items():
        first = min((i for i in ids if i is not None), default=None)
        expected.update((i, first, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.text_sha256 for r in kept}) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_one_row_of_each_text_stays(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    left = copies.drop_copies(docs, counters=5)
    assert left.schema == docs.schema
    assert Counter(normalised(r.text) for r in left.collect()) == Counter({normalised(text) for _, text, *_ in rows})


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert copies.mark_copies(none).count() == copies.drop_copies(none).count() == 0


def test_summary_keeps_frequent_values():
    rng = random.Random(4)
    values = [b"often"] * 400 + [b"half"] * 200 + [str(i).encode() for i in range(600)]
    rng.shuffle(values)
    batches = [pa.record_batch([pa.array(values[i : i + 50], pa.binary())], ["digest"]) for i in range(0, len(values), 50)]
    held = copies.summary(batches, 9)
    assert len(held) <= 9 and 400 - 120 <= held[b"often"] <= 400 and 200 - 120 <= held[b"half"] <= 200
