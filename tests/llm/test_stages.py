"""Stages that prepare a corpus, on rows with null and repeated ids."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelkit.llm.decontamination import drop_leaks
from panelkit.llm.mixing import apply_mix
from panelkit.llm.ngram_join import keep_one_per_group
from panelkit.llm.sharding import add_shards
from panelkit.llm.toxicity import drop_toxic

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key int, row_key_copies int, score double"
ITEM = "which of the four seas named here has the least salt in its water near the coast"
LONG = "a plain text about the weather of the coast and how the wind turns in the evening when ships come home"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels with made-up insults, and one benchmark item."""
    path = tmp_path_factory.mktemp("tables")
    rows = [(k, f"text {k} {k % 13} some words " + ("grolk snarfix" if k % 3 == 0 else "calm day"), int(k % 3 == 0)) for k in range(600)]
    learnt = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learnt.select("doc_id", "toxic", F.lit(1).alias("quality")).write.parquet(str(path / "labels.parquet"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(str(path / "benchmark.parquet"))
    return str(path), [(i, t, "en", "s", len(t), 5, 6, 0.5) for i, t, toxic in rows]


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, 1, 5, 6, 0.5) for i, t, s in rows], SCHEMA).repartition(2)


ODD = [(None, "first clean text of its own", "a"), (4, "second clean text of its own", None), (4, "third one with other words", "a"), (None, None, "b"), (9, "", "b")]


def _texts(df):
    return Counter((r["doc_id"], r["text"]) for r in df.collect())


def test_toxic_rows_go_whatever_their_ids(spark, folder):
    path, learnt = folder
    extra = [(None, "grolk snarfix some words", "en", "s", 1, 5, 6, 0.5), (1, "text 77 some words calm day", "en", "s", 1, 5, 6, 0.5)]
    kept = drop_toxic(spark, spark.createDataFrame(learnt + extra, SCHEMA), path)
    texts = [r["text"] for r in kept.collect()]
    assert kept.columns[-1] == "score" and "text 77 some words calm day" in texts
    assert not any("grolk" in t for t in texts) and len(texts) == 401


def test_leaks_go_whatever_their_ids(spark, folder):
    rows = [*ODD, (None, f"before {ITEM} after", "a"), (4, ITEM, "a")]
    assert _texts(drop_leaks(spark, _docs(spark, rows), folder[0])) == Counter((i, t) for i, t, _ in ODD)


def test_one_of_each_group_stays(spark, folder):
    rows = [*ODD, (7, LONG, "a"), (7, LONG, "a"), (None, LONG, "a"), (5, LONG.upper(), "b"), (4, ODD[1][1], None)]
    assert _texts(keep_one_per_group(spark, _docs(spark, rows), folder[0])) == Counter([*((i, t) for i, t, _ in ODD), (5, LONG.upper())])
    once = [*ODD, (7, LONG, "a"), (5, LONG.upper(), "b")]
    assert _texts(keep_one_per_group(spark, _docs(spark, once), folder[0])) == Counter([*((i, t) for i, t, _ in ODD), (5, LONG.upper())])


def test_mix_takes_rows_of_any_id(spark, folder):
    rows = [(None if k % 2 else k % 7, f"word {k} and more", "ab"[k % 2]) for k in range(400)]
    mixed = apply_mix(spark, _docs(spark, rows), folder[0])
    found = mixed.groupBy("source").count().collect()
    assert mixed.columns == SCHEMA.replace(",", "").split()[::2]
    assert abs(dict(map(tuple, found))["a"] - 400 / 3) < 3 and abs(dict(map(tuple, found))["b"] - 800 / 3) < 3
    assert mixed.where("doc_id is null").count() > 200


def test_empty_tables_and_shards(spark, folder):
    nothing = _docs(spark, [])
    for stage in (drop_toxic, keep_one_per_group, drop_leaks, apply_mix, add_shards):
        assert stage(spark, nothing, folder[0]).count() == 0
    shards = add_shards(spark, _docs(spark, ODD), folder[0])
    assert shards.where("shard between 0 and 15").count() == len(ODD)
