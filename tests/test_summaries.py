"""Approximate summaries and errors by role, against exact figures computed with pandas."""

import numpy as np
import pytest

from panelkit import queries as Q
from panelkit.plans import forecast as FC
from panelkit.plans.context import Job


@pytest.fixture(scope="module")
def job(spark, tiny):
    return Job.from_folder(spark, tiny)


@pytest.fixture(scope="module")
def played(job):
    rows = job.history.where("played = 1").select(*FC.KEY, "points").toPandas()
    roles = job.dimension.select("league_id", "season", "entity_id", "role").toPandas()
    return rows.merge(roles, how="left", on=["league_id", "season", "entity_id"])


def test_approx_distinct_athletes(spark, tiny, played):
    exact = played.groupby(["league_id", "season", "period"])["entity_id"].nunique().to_dict()
    got = {(r.league_id, r.season, r.period): r.athletes for r in Q.approx_distinct_athletes(spark, tiny).collect()}
    assert got.keys() == exact.keys() and got
    assert all(abs(got[k] - n) <= max(0.02 * n, 1) for k, n in exact.items())


def test_approx_points_quantiles(spark, tiny, played):
    groups = played.dropna(subset=["points"]).groupby(["league_id", "season", played["role"].fillna("")])["points"]
    got = {(r.league_id, r.season, r.role or ""): r for r in Q.approx_points_quantiles(spark, tiny).collect()}
    assert got.keys() == groups.groups.keys() and got
    for key, points in groups:
        row, points = got[key], np.sort(points.to_numpy())
        assert row.n == len(points)
        for share, value in ((0.1, row.q10), (0.5, row.q50), (0.9, row.q90)):
            low, high = np.searchsorted(points, value, "left"), np.searchsorted(points, value, "right")
            assert low < high and low - 1 <= share * row.n + 0.01 * row.n and high + 1 >= share * row.n - 0.01 * row.n


def test_holdout_by_role(job):
    seasons = job.landing.league_seasons
    rows = FC.points_predictions(job.features, seasons).where("split = 'eval'").toPandas()
    roles = job.features.select(*FC.KEY, "role").toPandas()
    rows = rows.merge(roles, how="left", on=FC.KEY).dropna(subset=["actual", "predicted"])
    rows["role"] = rows["role"].fillna("")
    got = {(r.league_id, r.season, r.role or ""): r for r in FC.holdout_by_role(job.features, seasons).collect()}
    groups = rows.groupby(["league_id", "season", "role"])
    assert groups.groups.keys() <= got.keys() and len(rows)
    for key, group in groups:
        error = ((group["actual"] - group["predicted"]) ** 2).sum()
        assert np.isclose(got[key].mse, error / len(group))
        spread = ((group["actual"] - group["actual"].mean()) ** 2).sum()
        if spread > 1e-9:
            assert np.isclose(got[key].r2, 1 - error / spread)
