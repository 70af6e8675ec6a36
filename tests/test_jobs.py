"""Table-writing jobs equal the plain queries over the same tables (odd rows included)."""

import os

import pytest

from panelkit import queries as Q
from panelkit.plans import runs as RUNS
from panelkit.sources import payloads as P


def _same(a, b):
    cols = a.columns
    return sorted(map(repr, map(tuple, a.collect()))) == sorted(map(repr, map(tuple, b.select(*cols).collect())))


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_merge_restart_and_rerun_equal_full_build(spark, odd):
    full = Q.entity_history(spark, odd)
    assert _same(RUNS.history_upsert_merge(spark, odd), full)
    assert _same(RUNS.history_upsert_merge(spark, odd), full)  # idempotent
    assert _same(RUNS.restart_after_stop(spark, odd), full)


def test_snapshot_versions(spark, odd):
    first = RUNS.write_panel_snapshot(spark, odd).count()
    assert RUNS.write_panel_snapshot(spark, odd).count() == first  # rerun replaces its version
    read = RUNS.read_panel_snapshot(spark, odd)
    assert "as_of" not in read.columns and read.count() == first


def test_lineup_keys_unique(spark, odd):
    lineups = Q.pick_lineups(spark, odd)
    assert lineups.count() == lineups.select("scenario_id").distinct().count()
    report = Q.lineup_report(spark, odd)
    assert report.count() == report.select("scenario_id", "entity_id").distinct().count()
    for r in lineups.where("feasible").collect():
        assert len(r.starters) == len(set(r.starters)) and r.starters == sorted(r.starters)


def test_rerun_keeps_other_versions(spark, odd):
    from pyspark.sql import functions as F

    written = RUNS.write_panel_snapshot(spark, odd)
    current_rows = written.where(F.col("as_of") > 1).count()
    store = RUNS._store(spark, odd)
    older = written.where(F.col("as_of") > 1).limit(5).withColumn("as_of", F.lit(1))
    store.write_versions("panel_snapshots", spark.createDataFrame(older.collect(), written.schema),
                         ["league_id", "season", "as_of"])
    again = RUNS.write_panel_snapshot(spark, odd)
    assert again.where(F.col("as_of") == 1).count() == 5
    assert again.where(F.col("as_of") > 1).count() == current_rows


def test_stored_panel_has_no_file_per_league_season(spark, odd):
    RUNS.history_upsert_merge(spark, odd)
    store = RUNS._store(spark, odd, "merge")
    assert not [f for f in store.read("panel").inputFiles() if "league_id=" in f]


def test_restartable_ingest_selects_the_newest_histories_once(spark, tiny, monkeypatch):
    calls, select = [], P.latest_history_docs
    monkeypatch.setattr(P, "latest_history_docs", lambda *a, **k: calls.append(a) or select(*a, **k))
    RUNS.restart_after_stop(spark, tiny)
    assert len(calls) == 1
