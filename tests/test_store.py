"""Written tables: what a stopped write leaves, appends, and files that stay untouched."""

import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelkit.session import shared_dir
from panelkit.sources.store import Store


@pytest.fixture
def store(spark, request):
    return Store(spark, f"{shared_dir(spark)}/{request.node.name}")


def _ids(df):
    return sorted(r["id"] for r in df.collect())


def _files(store, name):
    found = [os.path.join(d, f) for d, _, names in os.walk(store.path(name)) for f in names if f.endswith(".parquet")]
    return {f: os.stat(f).st_mtime_ns for f in found}


def test_stop_inside_a_write_keeps_the_old_table(spark, store):
    assert not store.complete("t")
    failing = spark.range(100, numPartitions=4).withColumn("id", F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long")))
    with pytest.raises(PySparkException):
        store.replace("t", failing)
    assert not store.complete("t")
    store.replace("t", spark.range(3))
    with pytest.raises(PySparkException):
        store.replace("t", failing)
    assert _ids(store.read("t")) == [0, 1, 2]


def test_stop_before_the_switch_keeps_the_old_table(spark, store, monkeypatch):
    store.replace("t", spark.range(3))

    def stop(*_):
        raise OSError("stop")

    with monkeypatch.context() as patch:
        patch.setattr(store, "_rename", stop)
        with pytest.raises(OSError):
            store.replace("t", spark.range(9))
    assert _ids(store.read("t")) == [0, 1, 2]
    before = store.read("t")
    assert _ids(store.replace("t", before.union(spark.range(7, 8)))) == [0, 1, 2, 7]
    assert _ids(before) == [0, 1, 2]  # a running query keeps its version


def test_append_and_versions_leave_other_files(spark, store):
    store.append_new("t", spark.range(3), ["id"])
    old = _files(store, "t")
    store.append_new("t", spark.range(5), ["id"])
    store.append_new("t", spark.range(5), ["id"])
    assert _ids(store.read("t")) == [0, 1, 2, 3, 4]
    assert old.items() <= _files(store, "t").items()

    rows = spark.range(4).withColumn("part", F.col("id") % 2)
    store.write_versions("p", rows, ["part"])
    old = {f: t for f, t in _files(store, "p").items() if "part=0" in f}
    store.write_versions("p", spark.range(11, 12).withColumn("part", F.col("id") % 2), ["part"])
    assert _ids(store.read("p")) == [0, 2, 11]
    assert old and old.items() <= _files(store, "p").items()


def test_upsert_and_discard(spark, store):
    store.upsert("t", spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"), ["id"])
    store.upsert("t", spark.createDataFrame([(2, "c"), (3, "d")], "id long, v string"), ["id"])
    assert sorted(map(tuple, store.read("t").collect())) == [(1, "a"), (2, "c"), (3, "d")]
    other = Store(spark, store.root)
    other.discard("t")  # written by another store: stays
    assert store.read("t").count() == 3
    store.replace("staged", spark.range(2))
    store.discard("staged")
    assert not _files(store, "staged")


def test_versions_of_a_run_without_rows_become_empty(spark, store):
    rows = spark.createDataFrame([(1, 1, 7), (2, 1, 7), (3, 2, 7), (4, 2, 6)], "id long, league int, as_of int")
    runs = spark.createDataFrame([(1, 7), (2, 7)], "league int, as_of int")
    store.write_versions("t", rows, ["league", "as_of"], runs)
    before = store.read("t")
    left = store.write_versions("t", rows.where("id = 1"), ["league", "as_of"], runs)
    assert sorted(map(tuple, left.collect())) == [(1, 1, 7), (4, 2, 6)]
    assert _ids(before) == [1, 2, 3, 4]  # a running query keeps its version
    assert store.write_versions("t", rows.limit(0), ["league", "as_of"], rows).count() == 0


def test_merges_replace_whole_groups_and_no_file(spark, store, monkeypatch):
    monkeypatch.setattr("panelkit.sources.store.MOST_LAYERS", 3)
    table = lambda rows: spark.createDataFrame(rows, "k long, id long")
    expected = {k: [k, k + 100] for k in range(5)}
    store.replace("t", table([(k, i) for k, ids in expected.items() for i in ids]))
    old = _files(store, "t")
    for step, (group, ids) in enumerate([(1, [7]), (2, []), (1, [8, 9]), (9, [1]), (2, [5]), (1, [])]):
        expected[group] = ids
        merged = store.merge("t", table([(group, i) for i in ids]), table([(group, 0)]), ["k"])
        assert sorted(map(tuple, merged.collect())) == sorted((k, i) for k, ids in expected.items() for i in ids), step
    assert old.items() <= _files(store, "t").items()


def test_a_partition_gets_one_file_from_many_tasks(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    rows = spark.range(400).selectExpr("id", "id % 5 as season").repartition(8)
    written = store.replace("panel", rows, ["season"])
    assert written.count() == 400 and len(written.inputFiles()) == 5
