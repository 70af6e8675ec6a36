"""What landed payloads are accepted, and how odd values and requests are treated."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelkit.functions.columns import clean_number
from panelkit.operators import selection as S
from panelkit.plans import ingest as I
from panelkit.sources import payloads as P
from tests.helpers import landing

NOW = dt.datetime(2026, 5, 1)
ROUND = '{"rodada": 1, "scouts": {"G": 1}, "preco": {"open": 5}, "pontos": {"num": 8}}'
#: Made-up history bodies, some deliberately corrupted.
HISTORIES = {
    f'{{"rodadas": [{ROUND}]}}': None,
    f'{{"rodadas": [{ROUND}]}} trailing': "malformed",
    f'{{"rodadas": [{ROUND}]}}{{"rodadas": []}}': "malformed",
    f'{{"rodadas": [{ROUND}': "malformed",
    '{"rodadas": [{"rodada": 1, "scouts": [], "preco": 5, "pontos": 3}]}': None,
    '{"rodadas": [{"scouts": {}}]}': "malformed",
}


def test_history_bodies(spark):
    rows = [(1, 2026, k, NOW, NOW, 200, body) for k, body in enumerate(HISTORIES)]
    table = spark.createDataFrame(rows, "league_id long, season int, entity_id long, fetched_at timestamp, landed_at timestamp, http_status int, body string")
    parsed = P.parse_histories(table).orderBy("entity_id").collect()
    assert [r["reason"] for r in parsed] == list(HISTORIES.values())
    first, odd = parsed[0]["doc"]["rodadas"][0], parsed[4]["doc"]["rodadas"][0]
    assert (first["scouts"], first["preco"]["open"], first["pontos"]["num"]) == ({"G": "1"}, "5", "8")
    assert not odd["scouts"] and not (odd["preco"] and odd["preco"]["open"])


@pytest.mark.parametrize(("athlete", "reason"), [('{"atleta_id": 7}', None), ('{"atleta_id": null}', "malformed"), ("{}", "malformed")])
def test_market_pages_need_athlete_ids(spark, athlete, reason):
    body = f'{{"clubes": {{}}, "posicoes": {{}}, "status": {{}}, "atletas": [{athlete}]}}'
    page = spark.createDataFrame([(1, 2026, NOW, 1, NOW, 200, body)],
                                 "league_id long, season int, snapshot_at timestamp, page int, fetched_at timestamp, http_status int, body string")
    assert P.parse_market(page).first()["reason"] == reason


def test_only_plain_numbers_count(spark):
    texts = {"3.5": 3.5, "-2": -2.0, "1e2": 100.0, "-": 0.0, "3,5": None, "NaN": None, "5d": None, "": None, None: None}
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    assert [r[0] for r in rows.orderBy("k").select(clean_number(F.col("t"))).collect()] == list(texts.values())


def test_negative_prices_and_impossible_quotas():
    pool = pd.DataFrame([(1, e, "Meia", c, v) for e, c, v in ((1, -100, 500), (2, 300, 400), (3, 250, 100))],
                        columns=["pool", "entity_id", "role", "cost_cents", "value_units"])
    requests = pd.DataFrame([(1, 0, 0, 0, 2, 0, 200), (1, 0, 0, 0, 600, 0, 10**9), (1, 0, 0, 0, 1, 0, -50), (1, 0, 0, 0, 1, 0, -200)],
                            columns=["pool", *S.QUOTA_COLS, "budget_cents"])
    found = S.solve_pool(pool, requests, ["pool"]).set_index(["q_meia", "budget_cents"])
    assert found.loc[(2, 200), "starters"] == [1, 2] and found.loc[(2, 200), "total_cost_cents"] == 200
    assert found.loc[(1, -50), "starters"] == [1]
    assert not found.loc[(600, 10**9), "feasible"] and not found.loc[(1, -200), "feasible"]


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_nested_objects_of_a_history(spark):
    # Made-up bodies: a repeated code, and objects given as text or in a list.
    bodies = ['{"rodadas": [{"rodada": 1, "scouts": {"G": 1, "A": 2, "G": 3}, "preco": {"open": 5.5}, "pontos": {"num": 8}}]}',
              '{"rodadas": [{"rodada": 1, "scouts": "{\\"G\\": 1}", "preco": [{"open": 5.5}], "pontos": "8"}]}']
    table = spark.createDataFrame([(1, 2026, k, NOW, NOW, 200, b) for k, b in enumerate(bodies)],
                                  "league_id long, season int, entity_id long, fetched_at timestamp, landed_at timestamp, http_status int, body string")
    typed, loose = [r["doc"]["rodadas"][0] for r in P.parse_histories(table).orderBy("entity_id").collect()]
    assert (typed["scouts"], typed["preco"]["open"], typed["pontos"]["num"]) == ({"G": "3", "A": "2"}, "5.5", "8")
    assert loose["scouts"] == {"G": "1"} and not any(loose[c] and loose[c][0] for c in ("preco", "pontos"))
    # Whether a payload is accepted is decided before its counters are put in order.
    assert "map_from_entries" not in _plan(P.history_rejects(table))


def test_panel_expressions_do_not_grow_with_the_counter_codes(spark):
    tables = landing(spark, histories=[(7, 200, {"rodadas": [{"rodada": 1, "scouts": {"G": 2, "X9": 4}}]})])
    few, many = (I.entity_history(tables, ["G", *[f"X{k}" for k in range(n)]]) for n in (1, 30))
    assert _plan(few).count("RLIKE") == _plan(many).count("RLIKE") > 0
    assert many.where("period = 1").select("scout_G", "scout_X9", "scout_X1").first()[:] == (16.0, 4.0, 0.0)
