"""Groups of near copies, small and crowded, against a comparison of all pairs."""

import itertools
import random

import pytest

from panelkit.llm.forest import near_duplicates
from panelkit.llm.ngram_join import similar_groups


def _sets(text, size):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _expected(rows, size, percent):
    sets = [_sets(t, size) for _, t in rows]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if group[i] != group[j] and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            old, new = group[i], group[j]
            group = [new if g == old else g for g in group]
    smallest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((rows[i][0], len(sets[i]), smallest[g]) for i, g in enumerate(group))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: crowds of copies with words changed, dropped and added, many of them just too far from the rest."""
    rng = random.Random(11)
    word = lambda: rng.choice("abcdefgh") + str(rng.randint(0, 900))
    texts = []
    for crowd, length, most in ((90, 120, 9), (60, 60, 4), (40, 200, 16), (3, 30, 2), (4, 8, 1)):
        base = [word() for _ in range(length)]
        for _ in range(crowd):
            copy = list(base)
            for _ in range(rng.randint(0, most)):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randint(0, 2)] = [word()] * rng.randint(0, 2)
            texts.append(" ".join(copy))
            if rng.random() < 0.1:  # a branch of copies of a copy
                base = copy
    texts += [" ".join(word() for _ in range(rng.randint(1, 50))) for _ in range(40)]
    texts += [None, "", " \n", "one", "One", "one two", "a a a a a a a", "a a a a a", texts[3], texts[3].upper(), " ".join(word() for _ in range(20_000))]
    ids = rng.sample(range(10_000), len(texts))
    return [*zip(ids, texts, strict=True), (ids[0], texts[0]), (ids[1], "another text under an id")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1, True) for i, t in rows], "doc_id long, text string, label string, size int, kept boolean").repartition(4)


def test_exact_join(docs, rows):
    assert sorted(map(tuple, similar_groups(docs).collect())) == _expected(rows, 5, 80)


def test_forest(docs, rows):
    found = near_duplicates(docs).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == _expected(rows, 3, 85)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)
    assert near_duplicates(docs.limit(0)).count() == 0
