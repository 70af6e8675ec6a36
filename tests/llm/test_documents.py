"""Operators on documents, over small tables with odd rows."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.llm import decontamination
from panelkit.llm.decontamination import find_passages
from panelkit.llm.html_text import extract_text, render
from panelkit.llm.licenses import find_licenses
from panelkit.llm.mixing import mix_sources
from panelkit.llm.neighbours import nearest
from panelkit.llm.ngram_join import similar_groups
from panelkit.llm.secrets import find_secrets
from panelkit.llm.sharding import assign_shard, shard_tree
from panelkit.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, source string, token string, n int, label string"


def _words(rng, n):
    return [rng.choice("abcdefgh") + str(rng.randint(0, 400)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies with a few words changed, repeats, short and empty ones, and a long one."""
    rng = random.Random(5)
    out = []
    for _ in range(12):
        base = _words(rng, rng.randint(6, 90))
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.randint(0, 5))
            out.append(" ".join(copy))
    out += [None, "", "  \n", "one", "One", "one two three", "a b c d e", "a b c d e", " ".join(_words(rng, 30_000)), "long " * 20]
    ids = [3 * k for k in range(len(out))]
    return [*zip(ids, out, strict=True), (0, out[0]), (3, "one two three")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", 1, "y") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _sets(text):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_those_of_comparing_all_pairs(docs, rows, nothing):
    sets = [_sets(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            old, new = group[i], group[j]
            group = [new if g == old else g for g in group]
    smallest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    expected = sorted((rows[i][0], len(sets[i]), smallest[g]) for i, g in enumerate(group))
    assert sorted(map(tuple, similar_groups(docs).collect())) == expected
    assert similar_groups(nothing).count() == 0


def test_passages_are_found_in_any_case_and_with_a_word_changed(spark, nothing):
    rng = random.Random(8)
    items = [" ".join(_words(rng, n)) for n in (14, 25, 40, 59, 300)]
    filler = lambda: " ".join(_words(rng, 200))
    texts = [f"{filler()} {item.upper()}!! {filler()}" for item in items] + [filler() for _ in range(20)] + [None, "", items[0]]
    edited = items[4].split()
    edited[150] = "other"
    texts.append(" ".join(edited))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_passages(docs, benchmark).collect()}
    assert found == {*((k, k) for k in range(5)), (27, 0), (28, 4)}
    assert find_passages(nothing, benchmark).count() == 0
    assert find_passages(docs, benchmark.limit(0)).count() == 0


def test_passages_are_found_with_any_one_word_changed(spark):
    rng = random.Random(3)
    items = [_words(rng, n) for n in (29, 30, 36, 40, 47, 59, 60)]
    edits = [(k, at) for k, item in enumerate(items) for at in range(len(item))]
    texts = [" ".join(_words(rng, 50) + items[k][:at] + ["other"] + items[k][at + 1 :] + _words(rng, 50)) for k, at in edits]
    # The same words in another order: the second half stands before the first.
    texts += [" ".join(item[len(item) // 2 :] + item[: len(item) // 2]) for item in items]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {r["doc_id"]: (r["item_id"], r["similarity"]) for r in find_passages(docs, benchmark).collect()}
    for row, (k, at) in enumerate(edits):
        n = len(items[k]) - 4
        held = n - sum(at - 4 <= start <= at for start in range(n))
        assert found[row] == (k, pytest.approx(held / n))
    assert {row - len(edits): hit[0] for row, hit in found.items() if row >= len(edits)} == {k: k for k, item in enumerate(items) if len(item) - 8 >= 0.8 * (len(item) - 4)}


def test_similarity_does_not_depend_on_how_a_benchmark_is_split(spark, monkeypatch):
    rng = random.Random(6)
    common = _words(rng, 12)
    items = [" ".join(common + _words(rng, 20)) for _ in range(12)]
    texts = [" ".join(["other"] * 8 + item.split()[8:]) for item in items]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (20, ""), (21, "two words")], "item_id long, text string")
    whole = sorted(map(tuple, find_passages(docs, benchmark).collect()))
    assert len(whole) == 12
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 4)
    assert sorted(map(tuple, find_passages(docs, benchmark).collect())) == whole


def test_mix_follows_the_targets(spark, docs, nothing):
    big = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 7).cast("int")).alias("text"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, "rare").otherwise(F.concat(F.lit("s"), F.col("id") % 4)).alias("source"),
    )
    rows = mix_sources(big).toPandas()
    by_source = rows.groupby("source").agg(size=("size", "sum"), given=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by_source["size"] == by_source["given"]).all()
    assert (abs(by_source["taken"] - by_source["target"]) <= 12).all()
    assert (by_source["target"] <= 3 * by_source["size"] + 1e-6).all()
    assert abs(by_source["target"].sum() - by_source["size"].sum()) < 1e-3
    assert rows["copies"].between(0, 3).all()
    odd = mix_sources(docs)
    assert odd.count() == docs.count() and sorted(odd.collect()) == sorted(mix_sources(docs).collect())
    assert mix_sources(nothing).count() == 0


def test_one_more_shard_only_takes_rows_into_itself(spark):
    rows = spark.range(40_000).select(F.col("id").alias("doc_id")).select(assign_shard(shard_tree(16)).alias("a"), assign_shard(shard_tree(17)).alias("b")).toPandas()
    moved = rows[rows["a"] != rows["b"]]
    assert set(moved["b"]) == {16}
    assert 1900 < len(moved) < 2800
    assert rows["a"].value_counts().between(2200, 2800).all()


def test_neighbours_of_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(40, 16)), 10, axis=0) + 0.2 * rng.normal(size=(400, 16))
    points[100:150] = points[100]  # one vector many times
    rows = [(k, p.tolist(), "x") for k, p in enumerate(points)]
    rows += [(1000, None, "x"), (1001, [], "x"), (1002, [0.0] * 16, "x"), (1003, [float("nan")] * 16, "x"), (1004, [1.0], "x"), (1050, [None] * 16, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = nearest(table, "vec_id % 50 = 0").toPandas()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 400, 50):
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -2
        best = np.lexsort((np.arange(400), -scores))[:5].tolist()
        own = found[found["query_id"] == query].sort_values("rank")
        assert own["score"].is_monotonic_decreasing and len(own) == 5
        hits += len(set(best) & set(own["vec_id"]))
    assert hits >= 36
    assert nearest(table.limit(0), "vec_id % 50 = 0").count() == 0


@pytest.mark.parametrize("count", [1, 4, 20])
def test_neighbours_in_tiny_tables_and_of_any_length(spark, count):
    rng = np.random.default_rng(count)
    points = rng.normal(size=(count, 5))
    scales = np.array([1e-200, 1.0, 1e200, 3.0])[np.arange(count) % 4]
    table = spark.createDataFrame([(k, (p * s).tolist()) for k, (p, s) in enumerate(zip(points, scales, strict=True))], "vec_id long, embedding array<double>")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    expected = []
    for query in range(count):
        scores = unit @ unit[query]
        expected += [(query, rank, int(k), pytest.approx(scores[k])) for rank, k in enumerate([k for k in np.argsort(-scores) if k != query][:5], 1)]
    assert sorted(map(tuple, nearest(table, "true").collect())) == expected


@pytest.mark.parametrize("noise", [0.0, 1e-7])
def test_neighbours_when_a_third_of_all_vectors_are_equal_or_nearly(spark, noise):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(3000, 16))
    points[::3] = points[0] + noise * rng.normal(size=(1000, 16))
    # Queries beside the large group, whose nearest vectors are single ones and then its smallest ids.
    points[1:300:30] = points[0] + 0.3 * rng.normal(size=(10, 16))
    table = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = nearest(table, "vec_id % 30 < 2").toPandas()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = {0: [], 1: []}
    for query in (q for q in range(3000) if q % 30 < 2):
        scores = np.round(unit @ unit[query], 12)
        scores[query] = -2
        own = found[found["query_id"] == query].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and query not in set(own["vec_id"])
        least = np.sort(scores)[-5]
        hits[query % 30].append(np.mean(scores[own["vec_id"]] >= least - 1e-12))
        if not noise and query % 30 == 0:
            assert own["vec_id"].tolist() == [k for k in range(0, 18, 3) if k != query][:5]
    assert min(np.mean(hits[0]), np.mean(hits[1])) > 0.9


def test_toxic_texts_are_told_apart(spark, docs, nothing):
    rng = random.Random(4)
    rows = []
    for k in range(900):
        words = _words(rng, rng.randint(5, 250))
        if toxic := k % 4 == 0:
            for _ in range(1 + len(words) // 40):
                words[rng.randrange(len(words))] = rng.choice(("grolk", "snarfix", "snarfoo", "snarfum"))  # made-up insults
        rows.append((k, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(table, table.select("doc_id", "toxic"))
    scores = score_toxicity(table, model).join(table, "doc_id").where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0).toPandas()
    assert ((scores["score"] >= 0.5) == (scores["toxic"] == 1)).mean() > 0.9
    assert score_toxicity(docs, model).where("score between 0 and 1").count() == docs.count()
    untaught = learn_toxicity(nothing, table.select("doc_id", "toxic").limit(0))
    assert isinstance(untaught, ToxicityModel) and score_toxicity(docs, untaught).count() == docs.count()


def test_licences(spark, docs, nothing):
    texts = ["x Released under the MIT License.", "Licensed under the Apache License, Version 2.0 apache-license", "general public", None, ""]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["n_words"], r["places"], r["phrases"], r["notices"]) for r in found] == [
        (6, [4], ["mit"], []), (10, [3, 8], ["apache"], ["apache-2.0"]), (2, [], [], []), (0, [], [], []), (0, [], [], []),
    ]
    assert find_licenses(docs).count() == docs.count() and find_licenses(nothing).count() == 0


def test_secret_spans_count_characters(spark, docs, nothing):
    text = "é token = abcdefghijklmn é deadbeefdeadbeef"  # made up
    row = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in row["spans"]] == [("assign", "token = abcdefghijklmn"), ("hex", "deadbeefdeadbeef")]
    assert find_secrets(docs).count() == docs.count() and find_secrets(nothing).count() == 0


@pytest.mark.parametrize(("html", "text"), [
    ("<ul><li>a<li>b</ul>", "- a\n- b"),
    ("<ol><li>a</li><li>b</ol>", "1. a\n2. b"),
    ("<table><tr><td>1<td>long<tr><th>2222<td>z</table>", "1    | long\n2222 | z"),
    ("<p>one<p>two <b>b</b><br>three", "one\n\ntwo b\nthree"),
    ("<head><title>t</title></head><body>a<script>x<p></script><div hidden>no</div><i style='display: none'>no</i>&amp;b", "a&b"),
    ("<pre>a  b\n  c</pre>", "a  b\n  c"),
    ("</p></td><td>a</b>", "a"),
    ("", ""),
    ("<div>" * 3000 + "deep", "deep"),
])
def test_rendering(html, text):
    assert render(html) == text


def test_pages_without_html(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (2, "")], "page_id long, html string")
    assert [tuple(r) for r in extract_text(pages).orderBy("page_id").collect()] == [(1, ""), (2, ""), (2, "")]
    assert extract_text(pages.limit(0)).count() == 0
