"""Codebooks and codes against plain loops, on small vectors made up for the tests."""

import hashlib
import math
import random

import pytest

from gridstats.llm import codes

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)], rng.choice([None, 1, 2])) for i in range(500)]
    # A third of all vectors are equal, some are unusable.
    for i in range(0, 500, 3):
        rows[i] = (i, rows[0][1], 1)
    for i, bad in enumerate([None, [None] * 8, [1.0] * 7 + [math.nan], [math.inf] * 8]):
        rows[40 + i] = (40 + i, bad, 1)
    rng.shuffle(rows)
    return rows


def nearest(part, book):
    return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))


def by_loops(rows, entries):
    """(vec_id -> code, error), and the codebooks' digest."""
    kept = {i: v for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    parts = {i: [[math.floor(1024 * x) for x in v[at : at + 2]] for at in range(0, 8, 2)] for i, v in sorted(kept.items())}
    books = [[parts[i][p] for i in list(parts)[:entries]] for p in range(4)]
    for _ in range(4):
        for p, book in enumerate(books):
            members = {}
            for v in parts.values():
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for entry, held in members.items():
                book[entry] = [sum(x) // len(held) for x in zip(*held)]
    found = {i: [nearest(v[p], books[p]) for p in range(4)] for i, v in parts.items()}
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return {i: ("".join(f"{e:02x}" for _, e in x), sum(d for d, _ in x)) for i, x in found.items()}, hashlib.sha256(text.encode()).hexdigest()


def test_codes_equal_plain_loops(spark, rows, tmp_path):
    table = spark.createDataFrame(rows, SCHEMA)
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    held = {r.vec_id: r for r in table.collect()}  # as floats
    expected, digest = by_loops([tuple(r) for r in held.values()], 256)
    found = codes.embedding_codes(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == expected and len(found) == len(expected)
    assert {r.codebooks_sha256 for r in found} == {digest}
    totals = {}
    for i, (_, error) in expected.items():
        totals[held[i].label] = totals.get(held[i].label, 0) + error
    assert all(r.label_error == totals[held[r.vec_id].label] for r in found)


def test_vectors_that_fit_no_codebook(spark):
    rows = [(1, [1, 2, 3, 4], "x"), (2, [5, 6, 7, 8], "x"), (3, [1], "x"), (4, None, "x"), (5, [10**15] * 4, "x")]
    df = spark.createDataFrame(rows, "id long, vector array<long>, found string")
    books = codes.learn(df, parts=2, entries=2, rounds=3)
    assert [b.shape for b in books] == [(2, 2), (2, 2)]
    coded = {r.id: r for r in codes.encode(df, books).collect()}
    assert coded[3].code is coded[4].code is None and coded[5].code is not None and coded[1].found == "x"
    assert codes.learn(df.limit(0)) == [] and codes.encode(df, []).where("code is null").count() == 5
