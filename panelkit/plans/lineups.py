"""Lineup scenarios: validation, candidates, exact selection, bench and report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.columns import hundredths, strip_spaces
from panelkit.operators import selection as S
from panelkit.operators.draws import distributions, totals
from panelkit.operators.frontier import ANY_BUDGET, lineup_frontier, solve_by_frontier

# Quotas implied by the number of defenders D of a D-M-A formation: (Zagueiro, Lateral).
DEFENCE_SPLIT = {3: (3, 0), 4: (2, 2), 5: (3, 2)}
# The formations compared when searching for the best one.
ALL_FORMATIONS = ["3-4-3", "3-5-2", "4-3-3", "4-4-2", "4-5-1", "5-3-2", "5-4-1"]
SWEEP_BUDGETS = [80.0 + 5.0 * i for i in range(25)]  # 80.00 to 200.00 in steps of 5.00
LIKELY = "Provável"
FORMATION_PATTERN = r"^([0-9]+)-([0-9]+)-([0-9]+)$"
POOL = ["league_id", "season", "period", "objective"]


def quota_columns(formation: Column) -> dict[str, Column]:
    """Per-role quota columns from a D-M-A text (all null when it is not a valid formation)."""
    f = strip_spaces(formation)
    matched = F.coalesce(f.rlike(FORMATION_PATTERN), F.lit(False))
    d = F.regexp_extract(f, FORMATION_PATTERN, 1).try_cast("int")
    m = F.regexp_extract(f, FORMATION_PATTERN, 2).try_cast("int")
    a = F.regexp_extract(f, FORMATION_PATTERN, 3).try_cast("int")
    ok = matched & d.between(3, 5) & m.isNotNull() & a.isNotNull()

    def pick(idx: int) -> Column:
        expr = None
        for size, split in DEFENCE_SPLIT.items():
            expr = F.when(d == size, F.lit(split[idx])) if expr is None else expr.when(d == size, F.lit(split[idx]))
        return expr

    return {
        "formation_ok": ok,
        "q_goleiro": F.when(ok, F.lit(1)),
        "q_zagueiro": F.when(ok, pick(0)),
        "q_lateral": F.when(ok, pick(1)),
        "q_meia": F.when(ok, m),
        "q_atacante": F.when(ok, a),
    }


def formation_quotas(scenarios: DataFrame, league_seasons: DataFrame) -> DataFrame:
    """One row per distinct scenario: validity, reason and per-role starter quotas.

    Columns: scenario_id, league_id, season, as_of_period, formation (trimmed), objective,
    budget, valid, reason, q_goleiro .. q_atacante.
    """
    distinct = scenarios.dropDuplicates(["scenario_id"])
    seasons = league_seasons.select("league_id", "season", "current_period")
    rows = distinct.join(seasons, ["league_id", "season"], "left").withColumns(quota_columns(F.col("formation")))
    reason = (
        F.when(~F.col("formation_ok"), F.lit("formation"))
        .when(F.col("budget").isNull(), F.lit("budget"))
        .when(~F.col("as_of_period").eqNullSafe(F.col("current_period")), F.lit("stale"))
    )
    return rows.select(
        "scenario_id", "league_id", "season", "as_of_period", strip_spaces(F.col("formation")).alias("formation"),
        "objective", "budget", reason.isNull().alias("valid"), reason.alias("reason"), *S.QUOTA_COLS,
    )


def formation_quotas_report(quotas: DataFrame) -> DataFrame:
    return quotas.select(
        "scenario_id", "valid", "reason",
        *[F.col(q).cast("int").alias(q[2:]) for q in ["q_goleiro", "q_zagueiro", "q_lateral", "q_meia", "q_atacante"]],
    )


# The columns that requested lineups maximise, by the name of the objective.
REQUESTED = {"points": "points_forecast", "appreciation": "appreciation"}


def candidate_pool(snapshot: DataFrame, objectives: dict[str, str] = REQUESTED) -> DataFrame:
    """Likely starters of current-round rows, one row per objective with a value.

    ``snapshot`` holds current-round rows with league_id, season, entity_id, period, status,
    role, price_prev and the columns of the objectives. Costs and values are hundredths.
    """
    rows = snapshot.where((F.col("status") == F.lit(LIKELY)) & F.col("price_prev").isNotNull()
                          & F.col("role").isin(*S.ROLES))
    values = F.array(*[F.struct(F.lit(name).alias("objective"), F.col(column).cast("double").alias("value"))
                       for name, column in objectives.items()])
    pool = rows.select("league_id", "season", "period", "entity_id", "role", "price_prev", F.inline(values))
    return pool.where(F.col("value").isNotNull()).select(
        *POOL, "entity_id", "role", "price_prev", "value",
        hundredths(F.col("price_prev")).alias("cost_cents"), hundredths(F.col("value")).alias("value_units"),
    )


# Budgets above this (in currency units) buy any lineup; clamping keeps cents within BIGINT.
BUDGET_CEILING = 1e12


def budget_cents(budget: Column) -> Column:
    return hundredths(F.least(budget, F.lit(BUDGET_CEILING)))


def _valid_requests(quotas: DataFrame) -> DataFrame:
    return quotas.where("valid").select(
        "scenario_id", "league_id", "season", F.col("as_of_period").alias("period"), "objective", *S.QUOTA_COLS,
        budget_cents(F.col("budget")).alias("budget_cents"),
    )


def _to_result(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "total_cost": (F.col("total_cost_cents") / 100.0),
        "total_value": (F.col("total_value_units") / 100.0),
    })


def pick_lineups(quotas: DataFrame, pool: DataFrame) -> DataFrame:
    """Exact best starters per scenario. Invalid scenarios: feasible null, no starters."""
    reqs = _valid_requests(quotas)
    answers = solve_by_frontier(pool, reqs, POOL)
    keys = [*POOL, *S.QUOTA_COLS, "budget_cents"]
    solved = reqs.join(answers, keys, "left")
    valid = _to_result(solved).select("scenario_id", F.lit(True).alias("valid"), "feasible", "starters",
                                      "total_cost", "total_value")
    invalid = quotas.where(~F.col("valid")).select(
        "scenario_id", F.lit(False).alias("valid"), F.lit(None).cast("boolean").alias("feasible"),
        F.array().cast("array<bigint>").alias("starters"), F.lit(None).cast("double").alias("total_cost"),
        F.lit(None).cast("double").alias("total_value"),
    )
    return valid.unionByName(invalid)


def eligible_candidates(quotas: DataFrame, pool: DataFrame) -> DataFrame:
    """Per valid scenario, its candidates (roles with a quota above 0) in hundredths."""
    reqs = _valid_requests(quotas)
    quota_of_role = F.create_map(*[x for r, q in zip(S.ROLES, S.QUOTA_COLS) for x in (F.lit(r), F.col(q))])
    joined = reqs.join(pool, POOL)
    return joined.where(F.try_element_at(quota_of_role, F.col("role")) > 0).select(
        "scenario_id", "entity_id", "role", "cost_cents", "value_units")


def roles_present(quotas: DataFrame, pool: DataFrame) -> DataFrame:
    """Candidate counts per scenario and role with a quota above 0, against the quota."""
    reqs = _valid_requests(quotas)
    counts = pool.groupBy(*POOL, "role").agg(F.count(F.lit(1)).alias("n_candidates"))
    per_role = F.array(*[F.struct(F.lit(r).alias("role"), F.col(q).alias("quota")) for r, q in zip(S.ROLES, S.QUOTA_COLS)])
    rows = reqs.select("scenario_id", *POOL, F.inline(per_role)).where(F.col("quota") > 0)
    out = rows.join(counts, [*POOL, "role"], "left")
    n = F.coalesce(F.col("n_candidates"), F.lit(0)).cast("bigint")
    return out.select("scenario_id", "role", F.col("quota").cast("int"), n.alias("n_candidates"),
                      (n < F.col("quota")).alias("short"))


def _starter_rows(lineups: DataFrame, quotas: DataFrame, pool: DataFrame) -> DataFrame:
    """One row per starter of each feasible scenario with its pool row."""
    reqs = _valid_requests(quotas).select("scenario_id", *POOL)
    chosen = lineups.where(F.col("feasible")).select("scenario_id", F.explode("starters").alias("entity_id"))
    return chosen.join(reqs, "scenario_id").join(pool, [*POOL, "entity_id"])


def role_floor(lineups: DataFrame, quotas: DataFrame, pool: DataFrame) -> DataFrame:
    """Cheapest starter price (price_prev) and starter count per role of every solved lineup."""
    starters = _starter_rows(lineups, quotas, pool)
    return starters.groupBy("scenario_id", "role").agg(
        F.count(F.lit(1)).alias("n_starters"), F.min("price_prev").alias("min_cost"))


def lineup_bench(lineups: DataFrame, quotas: DataFrame, pool: DataFrame) -> DataFrame:
    """At most one reserve per role with a quota: the cheapest non-starter priced strictly below
    the role's cheapest starter (lowest id on ties).

    The cheapest candidate of the role in the pool is that reserve whenever it is strictly
    cheaper than the cheapest starter (a starter at that cost would be the floor itself), so
    only one (cost, id) minimum per pool and role is needed: no scenario-by-candidate join.
    """
    floors = role_floor(lineups, quotas, pool)
    cheapest = pool.groupBy(*POOL, "role").agg(
        F.min(F.struct("cost_cents", "entity_id", "price_prev")).alias("_c"))
    reqs = _valid_requests(quotas).select("scenario_id", *POOL)
    joined = floors.join(reqs, "scenario_id").join(cheapest, [*POOL, "role"])
    floor_cents = hundredths(F.col("min_cost"))
    return joined.where(F.col("_c.cost_cents") < floor_cents).select(
        "scenario_id", "role", F.col("_c.entity_id").alias("entity_id"), F.col("_c.price_prev").alias("cost"))


def lineup_report(lineups: DataFrame, quotas: DataFrame, pool: DataFrame, snapshot: DataFrame,
                  dimension: DataFrame) -> DataFrame:
    """Starters and reserves with name, team, role, price, own forecasts and the starters' total."""
    reqs = _valid_requests(quotas).select("scenario_id", "league_id", "season", "period")
    starters = lineups.where(F.col("feasible")).select(
        "scenario_id", F.explode("starters").alias("entity_id"), F.lit("starter").alias("slot"))
    reserves = lineup_bench(lineups, quotas, pool).select("scenario_id", "entity_id", F.lit("reserve").alias("slot"))
    members = starters.unionByName(reserves).join(reqs, "scenario_id")
    own = snapshot.select("league_id", "season", "period", "entity_id", "price_prev", "points_forecast", "appreciation")
    dim = dimension.select("league_id", "season", "entity_id", "name", "team", "role")
    rows = members.join(own, ["league_id", "season", "period", "entity_id"], "left").join(
        dim, ["league_id", "season", "entity_id"], "left")
    totals = rows.where(F.col("slot") == "starter").groupBy("scenario_id").agg(
        (F.sum(hundredths(F.col("price_prev"))) / 100.0).alias("lineup_total"))
    return rows.join(totals, "scenario_id", "left").select(
        "scenario_id", "slot", "role", "entity_id", "name", "team", F.col("price_prev").alias("price"),
        "points_forecast", "appreciation", "lineup_total")


def lineups_by_objective(features: DataFrame, league_seasons: DataFrame) -> DataFrame:
    """Best current-round lineup of every open league-season for each column known before the round.

    Formation and budget are the league's defaults. Without a possible lineup, or with an
    invalid formation, ``feasible`` is false and there are no starters or totals.
    """
    known = ["points_prev", "points_mean", "mpv_prev", "mpv_mean", "price_prev", "price_mean",
             *[c for c in features.columns if c.startswith("scout_") and c.endswith("_mean")]]
    seasons = league_seasons.where(F.col("current_period").isNotNull()).select(
        "league_id", "season", F.col("current_period").alias("period"), hundredths(F.col("default_budget")).alias("budget_cents"),
        *[c.alias(name) for name, c in quota_columns(F.col("default_formation")).items()])
    requests = seasons.select("*", F.explode(F.array(*[F.lit(c) for c in known])).alias("objective"))
    current = features.join(seasons.select("league_id", "season", "period"), ["league_id", "season", "period"], "left_semi")
    answers = S.solve(candidate_pool(current, {c: c for c in known}), requests.where("formation_ok"), POOL)
    found = _to_result(requests.join(answers, [*POOL, *S.QUOTA_COLS, "budget_cents"], "left"))
    return found.select(
        "league_id", "season", "objective", F.coalesce("feasible", F.lit(False)).alias("feasible"),
        F.coalesce("starters", F.array().cast("array<bigint>")).alias("starters"), "total_cost", "total_value")


def current_frontier(pool: DataFrame, league_seasons: DataFrame) -> DataFrame:
    """Every lineup worth buying at some budget, per open league-season, standard formation and objective.

    A lineup is left out if another one costs no more and is worth at least as much; of
    equal ones the smallest ascending ids stay. Value rises strictly with cost, so the dearest row within
    a budget is its best lineup. Without a possible lineup there are no rows.
    """
    formations, objectives = (F.array(*[F.lit(v) for v in values]) for values in (ALL_FORMATIONS, REQUESTED))
    asked = (
        league_seasons.where(F.col("current_period").isNotNull()).select("league_id", "season", F.col("current_period").alias("period"))
        .select("*", F.explode(formations).alias("formation")).select("*", F.explode(objectives).alias("objective"))
        .withColumns(quota_columns(F.col("formation"))).withColumn("budget_cents", F.lit(ANY_BUDGET))
    )
    keys = [*POOL, *S.QUOTA_COLS]
    return lineup_frontier(pool, asked, POOL).join(asked.select(*keys, "formation"), keys).select(
        "league_id", "season", "formation", "objective", "cost_cents", "value_units", "starters")


def lineups_budget_sweep(quotas: DataFrame, pool: DataFrame) -> DataFrame:
    """Best value for budgets 80..200 (step 5) per league-season, formation and objective requested."""
    combos = quotas.where("valid").select("league_id", "season", F.col("as_of_period").alias("period"), "formation",
                                          "objective", *S.QUOTA_COLS).distinct()
    budgets = F.array(*[F.lit(b) for b in SWEEP_BUDGETS])
    reqs = combos.select("*", F.explode(budgets).alias("budget")).withColumn("budget_cents", budget_cents(F.col("budget")))
    answers = solve_by_frontier(pool, reqs, POOL)
    out = reqs.join(answers, [*POOL, *S.QUOTA_COLS, "budget_cents"], "left")
    return _to_result(out).select("league_id", "season", "formation", "objective", "budget", "feasible",
                                  F.col("total_value").alias("best_value"), F.col("total_cost").alias("best_cost"))


def lineups_all_formations(quotas: DataFrame, pool: DataFrame) -> DataFrame:
    """Per valid scenario, the best of the seven standard formations under its budget."""
    base = _valid_requests(quotas).drop(*S.QUOTA_COLS)
    forms = F.array(*[F.lit(f) for f in ALL_FORMATIONS])
    expanded = base.select("*", F.explode(forms).alias("formation"))
    expanded = expanded.withColumns(quota_columns(F.col("formation"))).drop("formation_ok")
    answers = solve_by_frontier(pool, expanded, POOL)
    solved = _to_result(expanded.join(answers, [*POOL, *S.QUOTA_COLS, "budget_cents"], "left"))
    best = solved.where(F.col("feasible")).groupBy("scenario_id").agg(
        F.min(F.struct((-F.col("total_value_units")).alias("v"), F.col("total_cost_cents").alias("c"),
                       F.col("formation").alias("f"), F.col("total_value").alias("tv"),
                       F.col("total_cost").alias("tc"))).alias("_b"))
    return base.select("scenario_id").join(best, "scenario_id", "left").select(
        "scenario_id", F.col("_b.f").alias("best_formation"), F.col("_b.tv").alias("total_value"),
        F.col("_b.tc").alias("total_cost"))


def lineup_points_range(lineups: DataFrame, quotas: DataFrame, points: DataFrame, errors: DataFrame) -> DataFrame:
    """Expected points of every solved lineup and the range that they will likely fall in (p10, p50, p90).

    Each starter scores its forecast plus one of the recent forecast errors of its role, all
    equally likely. The sum of errors depends on the formation alone, so it is measured once per
    league-season and formation and added to the forecasts of each lineup. A role without
    recent errors leaves its lineups without a range.
    """
    season = ["league_id", "season"]
    shape = [*season, *S.QUOTA_COLS]
    solved = _valid_requests(quotas).join(lineups.where("feasible").select("scenario_id", "starters"), "scenario_id")
    per_role = F.array(*[F.struct(F.lit(r).alias("role"), F.col(q).cast("int").alias("draws")) for r, q in zip(S.ROLES, S.QUOTA_COLS)])
    parts = solved.select(*shape).distinct().select(*shape, F.inline(per_role)).where("draws > 0").join(
        distributions(errors, [*season, "role"], "error"), [*season, "role"], "left").withColumnRenamed("role", "part")
    ranges = totals(parts, shape, {"p10": 0.1, "p50": 0.5, "p90": 0.9})
    starters = solved.select("scenario_id", *season, "period", F.explode("starters").alias("entity_id"))
    forecasts = starters.join(points, [*season, "period", "entity_id"]).groupBy("scenario_id").agg(
        F.sum("points_forecast").alias("_forecast"))
    return solved.join(forecasts, "scenario_id").join(ranges, shape).select(
        "scenario_id", *[(F.col("_forecast") + F.col(c)).alias(out)
                         for c, out in (("mean", "expected"), ("p10", "p10"), ("p50", "p50"), ("p90", "p90"))])
