"""Outlooks, corrections and replays on small made-up leagues, and on stored ones by their own rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelkit.operators import selection as S
from panelkit.plans import features as FT
from panelkit.plans import forecast as FC
from panelkit.plans import ingest as I
from panelkit.plans import lineups as LU
from panelkit.plans.context import Job
from panelkit.sources.rules import weight_maps, weighted_count
from tests.helpers import T0, landing

SEASONS = "league_id bigint, season int, current_period int, rule_set_id bigint"


@pytest.fixture(scope="module")
def job(spark, tiny):
    return Job.from_folder(spark, tiny)


def _page(status, athletes):
    return {"clubes": {"a": {"id": 5, "nome_fantasia": "Alfa"}}, "posicoes": {"b": {"id": 1, "nome": "Meia"}},
            "status": {"c": {"id": 7, "nome": status}},
            "atletas": [{"atleta_id": a, "apelido": f"N{a}", "clube_id": club, "posicao_id": 1, "status_id": 7}
                        for a, club in athletes]}


def test_dimension_history_joins_equal_neighbours(spark):
    states = [("Provável", [(1, 5), (2, 5)]), ("Provável", [(1, 5)]), ("Dúvida", [(1, 5), (2, 99)]), ("Provável", [(1, 5), (2, 5)])]
    pages = None
    for day, (status, athletes) in enumerate(states):
        page = landing(spark, market=[(1, 200, _page(status, athletes))]).market_pages.withColumn(
            "snapshot_at", F.lit(T0 + dt.timedelta(days=day)))
        pages = page if pages is None else pages.unionByName(page).unionByName(page)
    rows = I.entity_dimension_history(pages).orderBy("entity_id", "valid_from").select(
        "entity_id", "status", *[F.datediff(c, F.lit(T0)) for c in ("valid_from", "valid_to", "last_seen")]).collect()
    assert [tuple(r) for r in rows] == [
        (1, "Provável", 0, 2, 1), (1, "Dúvida", 2, 3, 2), (1, "Provável", 3, None, 3), (2, "Provável", 0, None, 3)]


def test_points_are_reconciled_with_the_leagues_own_rules(spark):
    history = spark.createDataFrame(
        [(1, 2026, 7, 1, 1, 8.0, 8.0, 3.0), (1, 2026, 7, 2, 1, 9.5, 8.0, 3.0), (1, 2026, 7, 3, 0, 9.5, 0.0, 0.0), (1, 2026, 7, 4, 1, None, 8.0, 0.0)],
        "league_id bigint, season int, entity_id bigint, period int, played int, points double, scout_G double, scout_X double")
    seasons = spark.createDataFrame([(1, 2026, 5, 1)], SEASONS)
    rules = spark.createDataFrame([(1, "G", 8.0), (2, "X", 1.0)], "rule_set_id bigint, code string, weight double")
    assert [tuple(r)[3:] for r in I.points_reconciliation(history, seasons, rules).collect()] == [(2, 9.5, 8.0, 1.5)]


def test_many_rule_sets(spark):
    rules = spark.range(60_000).select(
        F.col("id").alias("rule_set_id"), F.explode(F.array(F.lit("G"), F.lit("A"))).alias("code"), F.col("id").cast("double").alias("weight"))
    got = weight_maps(rules).where("rule_set_id = 59999").select(
        *[weighted_count(F.col("weights"), c, F.lit(2.0)) for c in ("G", "A", "V")]).first()
    assert tuple(got) == (119998.0, 119998.0, 2.0)


def test_matchup_outlook(spark):
    rows = [(1, 1, 10, 20, "Meia", 1, 4.0), (2, 1, 10, 20, "Meia", 1, 8.0), (3, 1, 30, 40, "Meia", 1, 3.0),
            (4, 2, 10, 20, "Meia", 0, 50.0), (5, 3, 10, 20, "Meia", 1, 70.0), (6, 1, 10, 20, "Técnico", 1, 9.0)]
    features = spark.createDataFrame(
        [(1, 2026, *r) for r in rows],
        "league_id bigint, season int, entity_id bigint, period int, team_id bigint, opponent_id bigint, role string, played int, points double")
    schedule = spark.createDataFrame([(1, 2026, 3, 50, 20, True), (1, 2026, 3, 20, 50, False), (1, 2026, 4, 50, 20, True)],
                                     "league_id bigint, season int, period int, team_id bigint, opponent_id bigint, is_home boolean")
    out = FT.matchup_outlook(features, schedule, spark.createDataFrame([(1, 2026, 3, 1)], SEASONS))
    found = {(r.team_id, r.role): (r.n, r.points_conceded, r.role_mean, r.edge) for r in out.collect()}
    assert len(found) == 2 * len(S.ROLES)
    assert found[(50, "Meia")] == (2, 6.0, 5.0, 1.0)
    assert found[(20, "Meia")] == (0, None, 5.0, None) and found[(50, "Goleiro")] == (0, None, None, None)


def test_team_means_come_from_the_round_before(job):
    features, names = FT.with_previous_team_means(job.features)
    means = {(r.league_id, r.season, r.period, r.team_id): r.points_team for r in FT.team_round_means(job.features).collect()}
    rows = features.where("team_id IS NOT NULL").select("league_id", "season", "period", "team_id", "points_team").collect()
    assert rows and "points_team" in names
    assert all(r.points_team == means.get((r.league_id, r.season, r.period - 1, r.team_id)) for r in rows)


def test_every_split_feature_and_fixture_is_there(job):
    seasons = FC.open_seasons(job.landing.league_seasons).count()
    correlations = FC.target_correlations(job.features, job.landing.league_seasons)
    assert correlations.count() == seasons * 2 * len(FT.model_features(job.features))
    snapshot = FC.forecast_snapshot(job.all_features, job.landing.league_seasons, job.points, job.prices)
    assert snapshot.count() == job.all_features.join(FC.open_seasons(job.landing.league_seasons), FC.GROUP).count()


def test_lineups_for_any_column(job):
    rows = LU.lineups_by_objective(job.features, job.landing.league_seasons).collect()
    values = {(r.league_id, r.season, r.entity_id): r for r in job.features.join(
        FC.open_seasons(job.landing.league_seasons), FC.GROUP).where("period = current_period").collect()}
    assert any(r.feasible for r in rows)
    for r in rows:
        team = [values[(r.league_id, r.season, e)] for e in r.starters]
        assert r.feasible == (len(team) == 11) and r.starters == sorted(r.starters)
        if r.feasible:
            assert r.total_value == pytest.approx(sum(a[r.objective] for a in team), abs=0.06)
            assert r.total_cost == pytest.approx(sum(a.price_prev for a in team)) and r.total_cost <= 200
