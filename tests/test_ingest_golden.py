"""Hand-written payloads with known results. All names and values are made up for the tests."""

import pytest

from panelkit.plans import ingest as I
from panelkit.sources import payloads as P
from tests.helpers import landing, rows

MARKET = {
    "clubes": {"10": {"id": 10, "nome_fantasia": "Norte"}},
    "posicoes": {"4": {"id": 4, "nome": "Meia"}, "6": {"id": 6, "nome": "Técnico"}},
    "status": {"7": {"id": 7, "nome": "Provável"}},
    "atletas": [
        {"atleta_id": 1, "apelido": "P1", "rodada_id": 2, "clube_id": 10, "posicao_id": 4, "status_id": 7},
        {"atleta_id": 2, "apelido": "P2", "rodada_id": 2, "clube_id": 99, "posicao_id": 4, "status_id": 7},
        {"atleta_id": 3, "apelido": "P3", "rodada_id": 2, "clube_id": 10, "posicao_id": 6, "status_id": 7},
    ],
}

HISTORY = {
    "preco": 11.5, "mpv": 4.0, "rodadas": [
        {"rodada": 1, "status_pre": "Provável", "entrou_em_campo": True, "mpv": "-",
         "scouts": {"G": 1, "DS": 2, "FC": 3, "XX": 2}, "preco": {"open": 10.0}, "pontos": {"num": 10.1}},
        {"rodada": 2, "status_pre": "Dúvida", "entrou_em_campo": False, "mpv": 3.0,
         "scouts": {}, "preco": {"open": 12.0}, "pontos": {}},
    ]}


def test_dimension_drops_unknown_team_and_keeps_coach(spark):
    L = landing(spark, market=[(1, 200, MARKET)])
    dim = I.entity_dimension(L.market_pages)
    assert rows(dim, "entity_id", "team", "role") == [(1, "Norte", "Meia"), (3, "Norte", "Técnico")]
    assert rows(I.dimension_drops(L.market_pages), "entity_id", "reason") == [(2, "team")]


def test_string_id_rejects_whole_page(spark):
    bad = {**MARKET, "atletas": [{**MARKET["atletas"][0], "atleta_id": "1"}]}
    L = landing(spark, market=[(1, 200, bad), (2, 502, "<html><body>error</body></html>")])
    reasons = rows(P.market_rejects(L.market_pages), "page", "reason")
    assert reasons == [(1, "malformed"), (2, "http_error")]
    assert I.entity_dimension(L.market_pages).count() == 0


@pytest.mark.parametrize("payload", [
    {"partidas": [{"clube_casa_id": 30, "clube_visitante_id": 10}, {"clube_casa_id": 10, "clube_visitante_id": 20}]},
])
def test_team_schedule_golden(spark, payload):
    L = landing(spark, matches=[(5, payload)])
    got = rows(I.team_schedule(L.match_payloads), "team_id", "opponent_id", "is_home")
    assert got == [(10, 20, True), (20, 10, False), (30, 10, True)]


def test_latest_fetch_wins_and_null_side_skipped(spark):
    old = {"partidas": [{"clube_casa_id": 1, "clube_visitante_id": 2}]}
    new = {"partidas": [{"clube_casa_id": 3, "clube_visitante_id": None}, {"clube_casa_id": 2, "clube_visitante_id": 1}]}
    L = landing(spark, matches=[(4, old), (4, new), (4, "{\"partidas\": [")])
    assert rows(I.team_schedule(L.match_payloads), "team_id", "opponent_id", "is_home") == [(1, 2, False), (2, 1, True)]
    assert rows(P.match_rejects(L.match_payloads), "period", "reason") == [(4, "malformed")]


def test_entity_history_golden(spark):
    L = landing(spark, market=[(1, 200, MARKET)], histories=[(1, 200, HISTORY), (1, 500, "<html>")])
    h = I.entity_history(L, codes=["G", "DS", "FC", "XX"]).orderBy("period").collect()
    assert [r["period"] for r in h] == [1, 2, 3]
    r1, r2, r3 = h
    assert (r1.played, r1.points, r1.points_prev, r1.price_prev, r1.price, r1.mpv_prev, r1.mpv) == \
        (1, 10.1, None, 10.0, 12.0, 0.0, 3.0)
    assert r1.scout_G == 8.0 and r1.scout_DS == 3.0 and abs(r1.scout_FC + 0.9) < 1e-9 and r1.scout_XX == 2.0
    assert (r2.played, r2.points, r2.points_prev, r2.price_prev, r2.price, r2.mpv_prev, r2.mpv) == \
        (0, None, 10.1, 12.0, 11.5, 3.0, 4.0)
    assert r2.scout_G == 0.0
    assert (r3.played, r3.points, r3.points_prev, r3.price_prev, r3.price, r3.mpv_prev, r3.mpv, r3.status) == \
        (None, None, None, 11.5, None, 4.0, None, "Provável")
    assert r3.scout_G is None


def test_empty_history_still_gets_forecast_row(spark):
    L = landing(spark, histories=[(5, 200, {"preco": 3.0, "mpv": "3,5", "rodadas": []})])
    h = I.entity_history(L, codes=["G"]).collect()
    assert [(r.period, r.price_prev, r.mpv_prev) for r in h] == [(3, 3.0, None)]


def test_mpv_and_flag_variants(spark):
    hist = {"preco": 1.0, "mpv": "-", "rodadas": [
        {"rodada": 1, "entrou_em_campo": 1, "mpv": "2.5", "preco": {"open": 1.0}, "pontos": {"num": 1.0}},
        {"rodada": 2, "entrou_em_campo": "0", "mpv": "3,5", "preco": {}, "pontos": None},
        {"rodada": 1, "entrou_em_campo": 0, "mpv": 9, "preco": {"open": 9.0}, "pontos": {"num": 9.0}},
    ]}
    L = landing(spark, histories=[(7, 200, hist)])
    h = I.entity_history(L, codes=["G"]).orderBy("period").collect()
    assert [(r.period, r.played, r.mpv_prev, r.price_prev) for r in h] == [(1, 1, 2.5, 1.0), (2, 0, None, None),
                                                                          (3, None, 0.0, 1.0)]


def test_history_without_integer_round_is_rejected(spark):
    L = landing(spark, histories=[(8, 200, {"preco": 1.0, "mpv": 1, "rodadas": [{"rodada": "1"}]}),
                                  (9, 200, None)])
    assert rows(P.history_rejects(L.history_payloads), "entity_id", "reason") == [(8, "malformed"), (9, "null_body")]


def test_repeated_code_in_one_counter_map_counts_once_with_last_value(spark):
    # made-up payload whose counter object names FC twice
    body = ('{"preco": 1.0, "mpv": 1, "rodadas": [{"rodada": 1, "entrou_em_campo": true, "mpv": 1,'
            ' "scouts": {"FC": 1, "G": 1, "FC": 2}, "preco": {"open": 1.0}, "pontos": {"num": 1.0}}]}')
    L = landing(spark, histories=[(4, 200, body)])
    codes = {r.code: (r.n_rounds, r.total) for r in I.counter_codes(L).collect()}
    assert codes["FC"] == (1, 2.0) and codes["G"] == (1, 1.0)
    h = I.entity_history(L, codes=["G", "FC"]).where("period = 1").collect()[0]
    assert abs(h.scout_FC - 2 * -0.3) < 1e-12
