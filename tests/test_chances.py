"""Chances of playing and ranges of lineup totals, against conditions and sums worked out row by row."""

import itertools

import numpy as np
import pytest

from panelkit.operators import draws as D
from panelkit.operators import logistic as L
from panelkit.plans import forecast as FC
from panelkit.plans import lineups as LU
from panelkit.plans.context import Job

SEASONS = "league_id bigint, season int, current_period int"
PANEL = "league_id bigint, season int, entity_id bigint, period int, status string, role string, played int"


@pytest.fixture(scope="module")
def job(spark, tiny):
    return Job.from_folder(spark, tiny)


def test_logistic_fit_is_a_minimum(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.integers(0, 2, 500), rng.integers(0, 4, 500) / 3])
    y = (rng.random(500) < 1 / (1 + np.exp(1 - 3 * x[:, 0] + x[:, 1]))).astype(int)
    rows = [(1, float(a), float(b), int(c)) for (a, b), c in zip(x, y)] + [(2, 0.0, 1.0, 1), (3, 1.0, 0.0, 0)]
    df = spark.createDataFrame(rows, "g int, a double, b double, y int").repartition(3)
    models = {m.g: m for m in L.fit_logistic(df, ["g"], ["a", "b"], "y").collect()}
    w = np.array(models[1].coef)
    left = 1 / (1 + np.exp(-(models[1].intercept + x @ w))) - y
    assert abs(left.sum()) < 1e-8 and np.allclose(x.T @ left + w, 0, atol=1e-8)
    assert models[2].intercept == np.inf and models[3].intercept == -np.inf


def test_appearance_inputs_and_equal_labels(spark):
    played = {7: [1, 0, 1, 1, 0, None], 8: [None]}
    panel = [(1, 2026, e, 7 - len(p) + i, "Dúvida" if e == 7 else None, "Meia", v) for e, p in played.items() for i, v in enumerate(p)]
    panel += [(2, 2026, 9, p, "Provável", None, v) for p, v in ((2, 1), (3, 1), (6, None))] + [(3, 2026, 9, 6, "Nulo", "Meia", None)]
    features = spark.createDataFrame(panel, PANEL)
    seasons = spark.createDataFrame([(k, 2026, 6) for k in (1, 2, 3)], SEASONS)
    rows = {(r.league_id, r.entity_id, r.period): r for r in FC.appearance_rows(features, seasons).collect()}
    assert [round(rows[1, 7, p].recent_share, 6) for p in range(1, 7)] == [0, 1, 0.5, 0.666667, 0.666667, 0.666667]
    assert rows[1, 8, 6].recent_share == 0 and rows[1, 7, 2]["status_Dúvida"] == 1 == rows[1, 7, 2].role_Meia
    points = spark.createDataFrame([(2, 2026, 9, 6, 4.0), (3, 2026, 9, 6, 5.0)],
                                   "league_id bigint, season int, entity_id bigint, period int, points_forecast double")
    got = {(r.league_id, r.entity_id): (r.play_chance, r.expected_points) for r in FC.forecast_appearances(features, seasons, points).collect()}
    assert set(got) == {(1, 7), (1, 8), (2, 9), (3, 9)}
    assert got[2, 9] == (1.0, 4.0) and got[3, 9] == (None, None)
    assert 0 < got[1, 7][0] < 1 and got[1, 7][1] is None


def test_range_of_a_sum_against_all_outcomes(spark):
    values = {"a": [-3.0, 0.5, 0.5, 9.0], "b": [1.0, 2.0, 40.0]}
    rows = spark.createDataFrame([(1, k, v) for k, vs in values.items() for v in [*vs, None]], "g int, part string, v double")
    parts = D.distributions(rows, ["g", "part"], "v").selectExpr("*", "if(part = 'a', 2, 1) draws")
    missing = parts.where("part = 'a'").selectExpr("2 g", "part", "mean", "cast(null as array<double>) steps", "draws")
    got = {r.g: r for r in D.totals(parts.unionByName(missing), ["g"], {"low": 0.1, "mid": 0.5, "high": 0.9}).collect()}
    sums = np.array([sum(c) for c in itertools.product(values["a"], values["a"], values["b"])])
    assert abs(got[1]["mean"] - sums.mean()) < 1e-9
    for q, v in ((0.1, got[1].low), (0.5, got[1].mid), (0.9, got[1].high)):
        assert np.mean(sums < v - 1e-9) <= q + 0.01 and np.mean(sums <= v + 1e-9) >= q - 0.01
    assert tuple(got[2])[1:] == (None,) * 4


def test_lineup_ranges_of_stored_leagues(job):
    errors = FC.recent_errors(job.features, job.landing.league_seasons)
    got = {r.scenario_id: r for r in LU.lineup_points_range(job.lineups, job.quotas, job.points, errors).collect()}
    solved = [r for r in job.lineups.collect() if r.feasible]
    assert solved and set(got) == {r.scenario_id for r in solved}
    forecast = {(r.league_id, r.season, r.entity_id): r.points_forecast for r in job.points.collect()}
    role = {(r.league_id, r.season, r.entity_id): r.role for r in job.dimension.collect()}
    season = {r.scenario_id: (r.league_id, r.season) for r in job.landing.lineup_scenarios.collect()}
    by_role = {}
    for r in errors.collect():
        by_role.setdefault((r.league_id, r.season, r.role), []).append(r.error)
    for r in solved:
        keys = [(*season[r.scenario_id], e) for e in r.starters]
        expected = sum(forecast[k] + np.mean(by_role[(*k[:2], role[k])]) for k in keys)
        found = got[r.scenario_id]
        assert abs(found.expected - expected) < 1e-6 and found.p10 <= found.p50 <= found.p90
