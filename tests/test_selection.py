"""Exact selection against brute-force enumeration on small pools built in the test."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from panelkit.operators import frontier
from panelkit.operators import selection as S
from panelkit.plans.lineups import quota_columns

GOLDEN = [("Goleiro", 1, 900, 50), ("Goleiro", 2, 500, 40), ("Goleiro", 3, 300, -10), ("Meia", 4, 1200, 90),
          ("Meia", 5, 700, 60), ("Meia", 6, 700, 60), ("Meia", 7, 400, 20), ("Atacante", 8, 1500, 120),
          ("Atacante", 9, 800, 70), ("Atacante", 10, 800, 30), ("Lateral", 11, 100, 99), ("Técnico", 12, 100, 99)]


def _cands(spark, rows):
    return spark.createDataFrame([(p, i, r, c, v) for p, r, i, c, v in rows],
                                 "pool bigint, entity_id bigint, role string, cost_cents bigint, value_units bigint")


def _reqs(spark, reqs):
    return spark.createDataFrame(reqs, "pool bigint, q_goleiro int, q_zagueiro int, q_lateral int, q_meia int, "
                                       "q_atacante int, budget_cents bigint")


def test_golden_budgets(spark):
    cands = _cands(spark, [(0, *r) for r in GOLDEN])
    budgets = [5000, 3400, 2700, 2400, 2200, 2199]
    out = S.solve(cands, _reqs(spark, [(0, 1, 0, 0, 2, 1, b) for b in budgets]), ["pool"])
    got = {r.budget_cents: (r.feasible, list(r.starters), r.total_value_units, r.total_cost_cents) for r in out.collect()}
    assert got[5000] == (True, [1, 4, 5, 8], 320, 4300)
    assert got[3400] == (True, [2, 5, 6, 8], 280, 3400)
    assert got[2700] == (True, [2, 5, 6, 9], 230, 2700)
    assert got[2400] == (True, [2, 5, 7, 9], 190, 2400)
    assert got[2200] == (True, [3, 5, 7, 9], 140, 2200)
    assert got[2199] == (False, [], None, None)


def _brute(items, quotas, budget):
    best = None
    per_role = []
    for role, q in zip(S.ROLES, quotas):
        pool = [x for x in items if x[1] == role]
        per_role.append(list(itertools.combinations(pool, q)))
    for combo in itertools.product(*per_role):
        chosen = [x for part in combo for x in part]
        cost = sum(x[2] for x in chosen)
        if cost > budget:
            continue
        key = (-sum(x[3] for x in chosen), cost, sorted(x[0] for x in chosen))
        if best is None or key < best:
            best = key
    return best


def test_random_pools_match_brute_force(spark):
    rnd = random.Random(7)
    cand_rows, req_rows, cases = [], [], []
    for pool in range(40):
        items = {}
        for _ in range(rnd.randint(4, 14)):
            eid = rnd.randint(1, 60)
            items[eid] = (eid, rnd.choice(S.ROLES), rnd.randint(0, 40), rnd.randint(-8, 15))
        items = list(items.values())
        quotas = [rnd.randint(0, 1), rnd.randint(0, 2), rnd.randint(0, 1), rnd.randint(0, 2), rnd.randint(0, 1)]
        budget = rnd.randint(-1, 100)
        cand_rows += [(pool, x[1], x[0], x[2], x[3]) for x in items]
        req_rows.append((pool, *quotas, budget))
        cases.append((pool, items, quotas, budget))
    out = {r.pool: r for r in S.solve(_cands(spark, cand_rows), _reqs(spark, req_rows), ["pool"]).collect()}
    for pool, items, quotas, budget in cases:
        expected = _brute(items, quotas, budget)
        r = out[pool]
        mine = (-r.total_value_units, r.total_cost_cents, list(r.starters)) if r.feasible else None
        assert mine == expected, (pool, quotas, budget)


def test_formation_parsing(spark):
    df = spark.createDataFrame([(" 4-3-3 ",), ("3-5-2",), ("5-4-1",), ("2-5-3",), ("4–3–3",), ("433",), ("",), (None,)],
                               "f string")
    q = quota_columns(df.f)
    got = [tuple(r) for r in df.select(*[q[k] for k in S.QUOTA_COLS]).collect()]
    assert got[0] == (1, 2, 2, 3, 3)
    assert got[1] == (1, 3, 0, 5, 2)
    assert got[2] == (1, 3, 2, 4, 1)
    assert all(g == (None,) * 5 for g in got[3:])


def test_small_pools_are_solved_by_many_tasks(spark):
    cands = _cands(spark, [(p, *r) for p in range(12) for r in GOLDEN])
    reqs = _reqs(spark, [(p, 1, 0, 0, 2, 1, 5000) for p in range(12)])
    for solved in (S.solve(cands, reqs, ["pool"]), frontier.lineup_frontier(cands, reqs, ["pool"])):
        places = solved.select("pool", F.spark_partition_id().alias("task")).distinct().collect()
        assert len({r.pool for r in places}) == 12 and len({r.task for r in places}) > 4


def test_only_groups_worth_buying_are_merged():
    # A group for 2 that is worth less than the one for 1 is in no lineup worth buying.
    keeper = (np.array([S.NEG, 9, 5, 12, S.NEG]), np.array([[0], [1], [2], [3], [0]]))
    striker = (np.array([S.NEG, 4, S.NEG, S.NEG, S.NEG]), np.array([[0], [7], [0], [0], [0]]))
    total, ids = S.merge_parts([keeper, striker], 4)
    assert total.tolist() == [S.NEG, S.NEG, 13, S.NEG, 16]
    assert ids[[2, 4]].tolist() == [[1, 7], [3, 7]]
