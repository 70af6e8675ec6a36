"""Frontiers of lineups against brute force, and against the solver that answers one request at a time."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from panelkit.operators import selection as S
from panelkit.operators.frontier import lineup_frontier, solve_by_frontier
from panelkit.plans import lineups as LU
from panelkit.plans.context import Job

QUOTAS = ", ".join(f"{q} int" for q in S.QUOTA_COLS)


def _all_lineups(items, quotas):
    parts = [list(itertools.combinations([x for x in items if x[1] == role], q)) for role, q in zip(S.ROLES, quotas)]
    for combo in itertools.product(*parts):
        chosen = [x for part in combo for x in part]
        yield sum(x[2] for x in chosen), sum(x[3] for x in chosen), sorted(x[0] for x in chosen)


def _worth_buying(items, quotas, budget):
    out = []
    for cost, value, ids in sorted(_all_lineups(items, quotas), key=lambda x: (x[0], -x[1], x[2])):
        if cost <= budget and (not out or value > out[-1][1]):
            out.append((cost, value, ids))
    return out


@pytest.fixture(scope="module")
def cases():
    """Made-up pools with ties, negative prices, roles without a quota and quotas that can not be filled."""
    rng, out = random.Random(9), []
    for pool in range(30):
        items = [(k, rng.choice([*S.ROLES, "Técnico"]), rng.randint(-3, 12), rng.randint(-5, 6)) for k in rng.sample(range(99), rng.randint(3, 13))]
        quotas = [(rng.randint(0, 1), rng.randint(0, 2), rng.randint(0, 1), rng.randint(0, 2), rng.randint(0, 2)) for _ in range(3)]
        out.append((pool, items, sorted({*quotas, (0, 0, 0, 0, 0), (1, 3, 0, 2**31 - 1, 3)}), rng.choice([8, 20, 10**9])))
    return out


@pytest.fixture(scope="module")
def tables(spark, cases):
    candidates = spark.createDataFrame(
        [(pool, *item) for pool, items, _, _ in cases for item in items], "pool long, entity_id long, role string, cost_cents long, value_units long")
    requests = spark.createDataFrame(
        [(pool, *q, b) for pool, _, quotas, most in cases for q in quotas for b in (most, 3, -1)], f"pool long, {QUOTAS}, budget_cents long")
    return candidates, requests


def test_frontiers_equal_those_of_all_lineups(tables, cases):
    found = {}
    for row in lineup_frontier(*tables, ["pool"]).collect():
        found.setdefault((row["pool"], *[row[q] for q in S.QUOTA_COLS]), []).append((row["cost_cents"], row["value_units"], row["starters"]))
    for pool, items, quotas, most in cases:
        for q in quotas:
            expected = [] if max(q) > 99 else _worth_buying(items, q, max(most, 3))
            assert sorted(found.get((pool, *q), [])) == expected, (pool, q)


def test_lookups_equal_single_answers(tables):
    key = lambda df: sorted(tuple(r[c] for c in ["pool", *S.QUOTA_COLS, "budget_cents", "feasible", "starters", "total_cost_cents", "total_value_units"]) for r in df.collect())
    assert [tuple(x) for x in map(str, key(solve_by_frontier(*tables, ["pool"])))] == [tuple(x) for x in map(str, key(S.solve(*tables, ["pool"])))]


def test_impossible_quotas_do_not_widen_the_pool(tables):
    candidates, requests = tables
    normal = requests.where("q_meia < 99")
    pruned = lambda reqs: S.prune_candidates(candidates, S.possible_requests(candidates, reqs, ["pool"]), ["pool"]).count()
    assert pruned(requests) == pruned(normal)


def test_stored_frontier_answers_requested_lineups(spark, tiny):
    job = Job.from_folder(spark, tiny)
    frontier = LU.current_frontier(job.pool, job.landing.league_seasons)
    asked = job.quotas.where("valid").select("scenario_id", "league_id", "season", "formation", "objective", LU.budget_cents(F.col("budget")).alias("budget"))
    best = asked.join(frontier, ["league_id", "season", "formation", "objective"]).where("cost_cents <= budget").groupBy("scenario_id").agg(
        F.max(F.struct("cost_cents", "value_units", "starters"))["starters"].alias("best"))
    both = job.lineups.where("feasible").join(best, "scenario_id").select("starters", "best").collect()
    assert both and all(r["starters"] == r["best"] for r in both)
