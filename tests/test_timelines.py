"""Panel rows and trailing means taken straight from history documents (values made up)."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelkit.operators import timelines
from panelkit.plans import features as FT
from panelkit.plans.context import Job
from panelkit.sources import payloads as P
from tests.helpers import T0, landing

LOOKUPS = {"clubes": {"7": {"id": 7, "nome_fantasia": "Sete"}}, "posicoes": {"5": {"id": 5, "nome": "Atacante"}},
           "status": {"7": {"id": 7, "nome": "Provável"}}}


def _round(n, athlete):
    scouts = {"G": n} if n % 3 else ""
    return {"rodada": n, "status_pre": "Provável", "entrou_em_campo": n % 3 > 0, "mpv": f"{n}.5",
            "preco": {"open": athlete + n / 10}, "pontos": {"num": n * 1.1} if n % 3 else None, "scouts": scouts}


@pytest.mark.parametrize("batch", [2, 10000])
def test_one_pass_equals_windows_over_the_panel(spark, batch):
    market = [{"atleta_id": a, "apelido": str(a), "rodada_id": 2, "clube_id": 7, "posicao_id": 5, "status_id": 7}
              for a in (1, 2, 3)]
    # Rounds out of order, an athlete without rounds, and batches that end within an athlete's rows.
    rounds = {1: [4, 1, 2], 2: [], 3: [2, 5]}
    tables = landing(spark, market=[(1, 200, {**LOOKUPS, "atletas": market})], histories=[
        (a, 200, {"preco": 9.5, "mpv": "3", "rodadas": [_round(n, a) for n in listed]}) for a, listed in rounds.items()])
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(key)
    spark.conf.set(key, str(batch))
    try:
        job = Job(spark, tables)
        expected = FT.feature_table(tables, job.codes, job.history, job.dimension, job.schedule)
        found = FT.features_from_documents(tables, job.codes, job.latest_histories, job.dimension, job.schedule)
        assert "Window" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.columns == expected.columns
        rows = found.orderBy("entity_id", "period").collect()
        assert rows == expected.orderBy("entity_id", "period").collect()
    finally:
        spark.conf.set(key, usual)
    first = [r for r in rows if r.entity_id == 1]
    assert [(r.period, r.points_prev, r.price) for r in first] == [(1, None, 1.2), (2, 1.1, 9.5), (3, 2.2, 1.4), (4, None, None)]


def test_only_json_numbers_are_read_as_numbers(spark):
    bodies = ['{"preco": 2, "rodadas": [{"rodada": 1, "scouts": {"G": %s}, "preco": {"open": %s}}]}' % pair
              for pair in (("1", "2.5"), ('"1"', '"2.5"'), ('"NaN"', '"Infinity"'), ("null", '""'), ("true", "[1]"))]
    table = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "id int, http_status int, body string")
    rows = P.parse_histories(table, numbers=True).where("reason is null").select(
        "id", F.col("doc.rodadas")[0]["scouts"]["G"], F.col("doc.rodadas")[0]["preco"]["open"]).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(0, 1.0, 2.5), (1, 1.0, 2.5), (2, None, None), (3, None, None), (4, None, None)]


def test_a_missing_count_is_no_negative_zero(spark):
    played = {"rodada": 1, "entrou_em_campo": True, "scouts": {"FC": None, "DS": 2}}
    tables = landing(spark, histories=[(1, 200, {"rodadas": [played]})])
    row = Job(spark, tables).history.where("played = 1").first()
    assert str(row.scout_FC) == "0.0" and row.scout_DS == 3.0


def test_the_last_count_of_a_repeated_code_stands():
    scouts = pa.array([[("G", 2.0), ("DS", 1.0), ("G", 3.0)], [("G", 2.0), ("G", None)]], pa.map_(pa.string(), pa.float64()))
    lines = timelines._counters(scouts, np.array([0, 0]), np.array([[8.0, 1.5]]), ["G", "DS"])
    assert lines.tolist() == [[24.0, 0.0], [1.5, 0.0]]


def test_finished_seasons_have_no_part_in_forecasts(spark):
    market = [{"atleta_id": 1, "apelido": "1", "rodada_id": 2, "clube_id": 7, "posicao_id": 5, "status_id": 7}]
    tables = landing(spark, market=[(1, 200, {**LOOKUPS, "atletas": market})], seasons=[
        (1, season, "Liga", 1, 38, current, "4-3-3", 137.0, T0) for season, current in ((2025, None), (2026, 6))],
        histories=[(1, 200, {"preco": 9.5, "mpv": "3", "rodadas": [_round(n, 1) for n in range(1, 6)]})])
    earlier = {name: getattr(tables, name).withColumn("season", F.lit(2025)) for name in ("market_pages", "history_payloads")}
    both = Job(spark, tables.replace(**{name: getattr(tables, name).union(df) for name, df in earlier.items()}))
    current = both.in_play()
    assert {r.season for r in both.features.collect()} == {2025, 2026}
    assert {r.season for r in current.latest_histories.collect()} == {2026}
    assert current.points.collect() == both.points.collect() != []
    assert current.features.orderBy("period").collect() == both.features.where("season = 2026").orderBy("period").collect()
