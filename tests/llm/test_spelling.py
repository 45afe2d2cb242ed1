"""Spelling variants against a comparison of all words, on words made up for the tests."""

import random
from collections import Counter

from gridstats.llm import spelling


def one_edit(a, b):
    """Whether one character was inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[at + (len(a) == len(b)) :] == b[at + 1 :]


def by_loops(words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 7 and n >= 2}
    near = {w: sorted((-counts[v], v) for v in counts if one_edit(w, v)) for w in counts}
    forms = {w: found[0][1] for w, found in near.items() if found and -found[0][0] >= 10 * counts[w]}
    rows = set()
    for w, n in counts.items():
        root = w
        while root in forms:
            root = forms[root]
        form = forms.get(w)
        rows.add((w, form, root, n, len(near[w]), counts.get(form)))
    return rows


def test_variants_equal_comparison_of_all_words(spark):
    rng = random.Random(8)
    words = [None, "", "short", "only-once"]
    # Few letters and many repeated ones, so that words have many neighbours.
    for stem in ["aaaaaaaa", "abababab", "accommodate", "éèéèéèéè", "\U0001f600bcdefgh", "z" * 60]:
        words += [stem] * rng.choice([300, 2500])
        for _ in range(60):
            w = list(stem)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(w))
                w[at : at + rng.randint(0, 1)] = rng.choice([[], ["a"], ["b"], ["é"]])
            words += ["".join(w)] * rng.choice([1, 2, 3, 30, 200])
    found = spelling.variant_groups(spark.createDataFrame([(w, 1) for w in words], "word string, n int"))
    assert {tuple(r) for r in found.collect()} == by_loops(words)
    assert found.count() == len(by_loops(words)) > 100


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Straßen-LATERNE, ÀÉÎõüñç\nabcdef x" + "Y" * 30), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.letter_runs(docs).collect()] == [(1, "straßen"), (1, "laterne"), (1, "ÀÉÎõüñç"), (1, "x" + "y" * 30)]
    assert spelling.variant_groups(spelling.letter_runs(docs.limit(0))).count() == 0
