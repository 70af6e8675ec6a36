"""Phrases against a plain count over small texts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from panelkit.llm.collocations import find_collocations


def _expected(rows, least, first):
    f, n = {}, Counter()
    for text, lang in rows:
        own = f.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", "".join(c.lower() if c < "\x80" else c for c in text or "")):
            words = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, own in f.items():
        phrases = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in phrases.items():
            if any(p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in phrases.items() if len(p) == 2 and len(q) == 3):
                continue
            score, _, l, r = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, k, p.decode(), -a, l, r, n[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(rows)[:first], 1)]
    return sorted(out)


def test_phrases_equal_a_plain_count(spark):
    rng = random.Random(2)
    words = ["new", "York", "city", "é", "the", "THE", "of", "a-b", "\x00x", "river", "bank", "to", "be"]
    fixed = ["new york city", "river bank", "to be or not to be", "é é é é"]
    rows = []
    for _ in range(400):
        tokens = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randint(0, 30))]
        rows.append(("".join(t + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n", "\x1f"]) for t in tokens), rng.choice(["en", "de", None])))
    rows += [(None, "en"), ("", None), (" . ", "xx"), ("new york " * 20_000, "long"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, "x", 1, "w") for r in rows], "text string, lang string, phrase string, n int, w1 string").repartition(3)
    found = sorted(map(tuple, find_collocations(docs, 10, 60).collect()))
    assert found == _expected(rows, 10, 60)


def test_one_pair_in_a_third_of_all_places(spark):
    docs = spark.range(3000).select(F.concat(F.lit("hot pair "), F.col("id").cast("string")).alias("text"), F.lit("en").alias("lang"))
    assert [tuple(r) for r in find_collocations(docs).collect()] == [("en", 1, "hot pair", 3000, 3000, 3000, 9000, 1_000_000)]
    assert find_collocations(docs.limit(0)).count() == 0
