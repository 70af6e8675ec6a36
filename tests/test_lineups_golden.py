"""Starters, bench and floors on a hand-made pool with known answers (values made up)."""

from pyspark.sql import functions as F

from panelkit.plans import lineups as LU

# (entity_id, role, price, value) in currency units
POOL = [(1, "Goleiro", 9.0, 0.50), (2, "Goleiro", 5.0, 0.40), (3, "Goleiro", 3.0, -0.10),
        (4, "Meia", 12.0, 0.90), (5, "Meia", 7.0, 0.60), (6, "Meia", 7.0, 0.60), (7, "Meia", 4.0, 0.20),
        (8, "Atacante", 15.0, 1.20), (9, "Atacante", 8.0, 0.70), (10, "Atacante", 8.0, 0.30),
        (11, "Lateral", 1.0, 0.99), (12, "Técnico", 1.0, 0.99)]
# expected (starters, bench) by budget, for Goleiro 1, Meia 2, Atacante 1
EXPECTED = {
    50.0: ([1, 4, 5, 8], {"Goleiro": 3, "Meia": 7, "Atacante": 9}),
    34.0: ([2, 5, 6, 8], {"Goleiro": 3, "Meia": 7, "Atacante": 9}),
    27.0: ([2, 5, 6, 9], {"Goleiro": 3, "Meia": 7}),
    24.0: ([2, 5, 7, 9], {"Goleiro": 3}),
    22.0: ([3, 5, 7, 9], {}),
    21.99: (None, {}),
}


def _inputs(spark):
    pool = spark.createDataFrame(
        [(1, 2026, 3, "points", e, r, p, v) for e, r, p, v in POOL],
        "league_id bigint, season int, period int, objective string, entity_id bigint, role string, "
        "price_prev double, value double")
    pool = pool.withColumns({"cost_cents": F.round(F.col("price_prev") * 100).cast("bigint"),
                             "value_units": F.round(F.col("value") * 100).cast("bigint")})
    quotas = spark.createDataFrame(
        [(i, 1, 2026, 3, "1-2-1", "points", b, True, None, 1, 0, 0, 2, 1) for i, b in enumerate(EXPECTED)],
        "scenario_id bigint, league_id bigint, season int, as_of_period int, formation string, objective string, "
        "budget double, valid boolean, reason string, q_goleiro int, q_zagueiro int, q_lateral int, q_meia int, "
        "q_atacante int")
    return pool, quotas


def test_starters_bench_and_floor(spark):
    pool, quotas = _inputs(spark)
    lineups = LU.pick_lineups(quotas, pool)
    got = {r.scenario_id: r for r in lineups.collect()}
    bench = {}
    for r in LU.lineup_bench(lineups, quotas, pool).collect():
        bench.setdefault(r.scenario_id, {})[r.role] = r.entity_id
    for i, (budget, (starters, reserves)) in enumerate(EXPECTED.items()):
        if starters is None:
            assert got[i].feasible is False and got[i].starters == [] and got[i].total_cost is None
        else:
            assert got[i].feasible and got[i].starters == starters, budget
        assert bench.get(i, {}) == reserves, budget
    floors = {(r.scenario_id, r.role): (r.n_starters, r.min_cost) for r in LU.role_floor(lineups, quotas, pool).collect()}
    assert floors[(0, "Meia")] == (2, 7.0) and floors[(0, "Atacante")] == (1, 15.0)


def test_invalid_scenarios_are_reported(spark):
    seasons = spark.createDataFrame([(1, 2026, 3)], "league_id bigint, season int, current_period int")
    scen = spark.createDataFrame(
        [(1, 1, 2026, 3, " 4-3-3 ", 100.0), (2, 1, 2026, 3, "2-5-3", 100.0), (3, 1, 2026, 3, "4-4-2", None),
         (4, 1, 2026, 2, "4-4-2", 100.0), (4, 1, 2026, 2, "4-4-2", 100.0), (5, 1, 2026, 3, "3-5-2", -1.0)],
        "scenario_id bigint, league_id bigint, season int, as_of_period int, formation string, budget double")
    scen = scen.withColumn("objective", F.lit("points"))
    q = {r.scenario_id: r for r in LU.formation_quotas(scen, seasons).collect()}
    assert len(q) == 5
    assert (q[1].valid, q[1].reason, q[1].q_zagueiro, q[1].q_lateral) == (True, None, 2, 2)
    assert (q[2].valid, q[2].reason, q[2].q_meia) == (False, "formation", None)
    assert (q[3].reason, q[4].reason, q[5].reason) == ("budget", "stale", None)
