"""Every lineup worth buying: stored frontiers that answer any budget by lookup.

A lineup is worth buying if no other one is at least as valuable for less. The frontier
of a pool and set of quotas is built in two steps, each spread over many tasks: one task
per pool and role finds the best groups of 1, 2, ... athletes of that role, and one task per
pool and set of quotas merges the groups of its roles. Budgets are then looked up in the
result, so a pool with very many requests adds no work to a solver task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators import selection as S
from panelkit.operators._shipping import ship_by_value

ship_by_value(__name__)

#: A budget above the cost of any lineup.
ANY_BUDGET = 2**50
LINEUP = [T.StructField("cost_cents", T.LongType()), T.StructField("value_units", T.LongType()), T.StructField("starters", T.ArrayType(T.LongType()))]


def _role_groups(frame: pd.DataFrame) -> list[tuple[int, int, int, list[int]]]:
    """Best groups of one role: (places, cost, value, ascending ids), dearer only if worth more."""
    low = min(0, int(frame["cost_cents"].min()))
    cost, value, ids = (frame[c].to_numpy(dtype=np.int64) for c in ("cost_cents", "value_units", "entity_id"))
    most = min(int(frame["places"].iloc[0]), len(frame))
    keep = S._peel(cost - low, value, ids, most)
    cost, value, ids = cost[keep] - low, value[keep], ids[keep]
    cap = min(int(np.sort(cost)[::-1][:most].sum()), int(frame["room"].iloc[0]) - most * low)
    if cap < 0:
        return []
    best, chosen = S._role_tables(cost, value, ids, most, cap)
    return [(k, int(c) + k * low, int(best[k, c]), chosen[k, c, :k].tolist()) for k in range(1, most + 1) for c in S._frontier(best[k])]


def _lineups(frame: pd.DataFrame, roles: int) -> list[tuple[int, int, list[int]]]:
    """Merge the groups of ``roles`` roles: (cost, value, ascending ids) of every lineup worth buying."""
    groups = [g for _, g in frame.groupby("role")]
    if len(groups) < roles:
        return []
    lows = [int(g["cost_cents"].min()) for g in groups]
    cap = min(sum(int(g["cost_cents"].max()) for g in groups), int(frame["budget_cents"].iloc[0])) - sum(lows)
    if cap < 0:
        return []
    parts = []
    for g, low in zip(groups, lows):
        g = g[g["cost_cents"] - low <= cap]
        at = g["cost_cents"].to_numpy(dtype=np.int64) - low
        values, ids = np.full(cap + 1, S.NEG, dtype=np.int64), np.zeros((cap + 1, len(g["starters"].iloc[0])), dtype=np.int64)
        values[at], ids[at] = g["value_units"].to_numpy(dtype=np.int64), np.array(g["starters"].tolist(), dtype=np.int64)
        parts.append((values, ids))
    total, ids = S.merge_parts(parts, cap)
    return [(int(c) + sum(lows), int(total[c]), ids[c].tolist()) for c in S._frontier(total)]


def lineup_frontier(candidates: DataFrame, requests: DataFrame, pool_cols: list[str]) -> DataFrame:
    """All lineups worth buying within the largest budget asked: pool_cols, quotas, cost_cents, value_units, starters.

    ``candidates`` holds pool_cols, entity_id, role, cost_cents and value_units;
    ``requests`` pool_cols, q_goleiro .. q_atacante and budget_cents. Value rises strictly
    with cost; of equal lineups the one with the smallest ascending ids stays. Quotas that a
    pool can not fill have no rows.
    """
    candidates = candidates.where(F.col("role").isin(*S.ROLES))
    asked = requests.select(*pool_cols, *[F.col(q).cast("int").alias(q) for q in S.QUOTA_COLS], F.col("budget_cents").cast("bigint").alias("budget_cents"))
    most = asked.groupBy(*pool_cols, *S.QUOTA_COLS).agg(F.max("budget_cents").alias("budget_cents"))
    possible = S.possible_requests(candidates, most, pool_cols)
    pruned = S.prune_candidates(candidates, possible, pool_cols)
    pool = [requests.schema[c] for c in pool_cols]

    def solve_role(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*key, *g) for g in _role_groups(frame)], columns=[*pool_cols, "role", "places", *[f.name for f in LINEUP]])

    fields = [*pool, T.StructField("role", T.StringType()), T.StructField("places", T.IntegerType()), *LINEUP]
    groups = S.spread_groups(pruned, [*pool_cols, "role"]).groupBy(*pool_cols, "role").applyInPandas(solve_role, T.StructType(fields))
    per_role = F.array(*[F.struct(F.lit(r).alias("role"), F.col(q).alias("places")) for r, q in zip(S.ROLES, S.QUOTA_COLS)])
    wanted = possible.select(*[F.col(c).alias(c) for c in [*pool_cols, *S.QUOTA_COLS, "budget_cents"]], F.inline(per_role)).where("places > 0")
    parts = wanted.join(groups, [*pool_cols, "role", "places"])

    def merge(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        roles = sum(q > 0 for q in key[len(pool_cols):])
        return pd.DataFrame([(*key, *lineup) for lineup in _lineups(frame, roles)], columns=[*pool_cols, *S.QUOTA_COLS, *[f.name for f in LINEUP]])

    schema = T.StructType([*pool, *[T.StructField(q, T.IntegerType()) for q in S.QUOTA_COLS], *LINEUP])
    shape = [*pool_cols, *S.QUOTA_COLS]
    merged = S.spread_groups(parts, shape).groupBy(*shape).applyInPandas(merge, schema)
    nobody = possible.where(" and ".join(["budget_cents >= 0", *[f"{q} = 0" for q in S.QUOTA_COLS]])).select(
        *pool_cols, *S.QUOTA_COLS, F.lit(0).cast("bigint").alias("cost_cents"), F.lit(0).cast("bigint").alias("value_units"), F.array().cast("array<bigint>").alias("starters"))
    return merged.union(nobody)


def look_up(frontier: DataFrame, requests: DataFrame, pool_cols: list[str]) -> DataFrame:
    """Best lineup for each distinct request: the dearest one of its frontier within the budget.

    Returns pool_cols, quotas and budget_cents with feasible, starters, total_cost_cents and
    total_value_units, as :func:`panelkit.operators.selection.solve` does.
    """
    keys = [*pool_cols, *S.QUOTA_COLS]
    asked = requests.select(*pool_cols, *[F.col(q).cast("int").alias(q) for q in S.QUOTA_COLS], F.col("budget_cents").cast("bigint").alias("at")).distinct()
    found = F.struct("cost_cents", "value_units", "starters")
    offers = frontier.select(*keys, F.col("cost_cents").alias("at"), F.lit(0).alias("asks"), found.alias("found"))
    both = offers.unionByName(asked.withColumn("asks", F.lit(1)), allowMissingColumns=True)
    so_far = Window.partitionBy(*keys).orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, 0)
    best = both.withColumn("found", F.last("found", ignorenulls=True).over(so_far)).where("asks = 1")
    return best.select(
        *keys, F.col("at").alias("budget_cents"), F.col("found").isNotNull().alias("feasible"),
        F.coalesce("found.starters", F.array().cast("array<bigint>")).alias("starters"),
        F.col("found.cost_cents").alias("total_cost_cents"), F.col("found.value_units").alias("total_value_units"))


def solve_by_frontier(candidates: DataFrame, requests: DataFrame, pool_cols: list[str]) -> DataFrame:
    """Answer requests where few pools get many of them; the result is that of ``selection.solve``."""
    return look_up(lineup_frontier(candidates, requests, pool_cols), requests, pool_cols)
