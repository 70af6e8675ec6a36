"""Exact lineup selection: maximum total value under a budget with an exact count per role.

The problem is a knapsack with per-role cardinalities. Roles are disjoint and
share only the budget, so it is solved per candidate pool (for example a
league-season-round and objective):

1. Spark prunes candidates exactly. Per (pool, role, cost) only the q best rows
   (q = the largest quota asked of that role in the pool) can ever be needed:
   any other row has q replacements that cost the same and are worth at least
   as much, with smaller ids on ties. Costs above the pool's largest budget are
   dropped. After this a pool holds at most 5 x q x (budget + 1) rows, a bound
   set by the budget and quotas, not by the data.
2. One ``applyInPandas`` task per pool (cogrouped with the pool's distinct
   requests) peels dominance layers, runs a per-role dynamic programme over
   exact cost, merges the roles of each quota vector and answers every budget.

Ties follow one total order: higher value, then lower cost, then the smaller
ascending list of ids. Costs and values are integers (hundredths).
"""

from __future__ import annotations

import functools
import heapq
import operator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators._shipping import ship_by_value

ship_by_value(__name__)

# Field roles in quota order; each request carries one quota column per role.
ROLES = ["Goleiro", "Zagueiro", "Lateral", "Meia", "Atacante"]
QUOTA_COLS = ["q_goleiro", "q_zagueiro", "q_lateral", "q_meia", "q_atacante"]
NEG = np.int64(-(2**62))

RESULT_FIELDS = [
    T.StructField("feasible", T.BooleanType()),
    T.StructField("starters", T.ArrayType(T.LongType())),
    T.StructField("total_cost_cents", T.LongType()),
    T.StructField("total_value_units", T.LongType()),
]


def spread_groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Deal groups over several tasks for each core.

    Candidates are few bytes but much work, so partitions merged by size would leave most cores idle.
    """
    spark = rows.sparkSession
    tasks = max(3 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(tasks, *keys)


def possible_requests(candidates: DataFrame, requests: DataFrame, pool_cols: list[str]) -> DataFrame:
    """Leave out requests that ask for more athletes of a role than their pool has."""
    there = [F.count(F.when(F.col("role") == r, 1)).alias(f"_has_{q}") for r, q in zip(ROLES, QUOTA_COLS)]
    enough = [F.col(q) <= F.col(f"_has_{q}") for q in QUOTA_COLS]
    counts = candidates.groupBy(*pool_cols).agg(*there)
    return requests.join(counts, pool_cols).where(functools.reduce(operator.and_, enough)).select(*requests.columns)


def prune_candidates(candidates: DataFrame, requests: DataFrame, pool_cols: list[str]) -> DataFrame:
    """Exact pruning in Spark (step 1), for requests that their pools can fill.

    Returns pool_cols, entity_id, role, cost_cents, value_units, places (largest quota of the
    role) and room (what one role can cost at most).
    """
    limits = requests.groupBy(*pool_cols).agg(
        F.max("budget_cents").alias("_max_budget"), *[F.max(q).alias(f"_max_{q}") for q in QUOTA_COLS]
    )
    # Athletes with a negative price make room for dearer ones.
    lowest = candidates.groupBy(*pool_cols).agg(F.least(F.min("cost_cents"), F.lit(0)).alias("_lowest"))
    places = sum((F.col(f"_max_{q}") for q in QUOTA_COLS), F.lit(0))
    limits = limits.join(lowest, pool_cols).withColumn("_max_budget", F.col("_max_budget") - places * F.col("_lowest"))
    quota_of_role = F.create_map(*[x for r, q in zip(ROLES, QUOTA_COLS) for x in (F.lit(r), F.col(f"_max_{q}"))])
    joined = candidates.join(limits, pool_cols).withColumn("_q", F.try_element_at(quota_of_role, F.col("role")))
    kept = joined.where((F.col("_q") > 0) & (F.col("cost_cents") <= F.col("_max_budget")))
    # A literal bound lets Spark cut each (pool, role, cost) group to its top rows map-side
    # (WindowGroupLimit) before the shuffle; the per-pool quota then applies exactly.
    bound = requests.agg(F.max(F.greatest(*[F.col(q) for q in QUOTA_COLS])).alias("q")).collect()[0]["q"] or 0
    w = Window.partitionBy(*pool_cols, "role", "cost_cents").orderBy(F.col("value_units").desc(), F.col("entity_id"))
    ranked = kept.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= F.lit(int(bound)))
    return ranked.where(F.col("_rank") <= F.col("_q")).select(
        *pool_cols, "entity_id", "role", "cost_cents", "value_units", F.col("_q").alias("places"), F.col("_max_budget").alias("room")
    )


def _peel(cost: np.ndarray, value: np.ndarray, ids: np.ndarray, q: int) -> np.ndarray:
    """Indices of rows not dominated q times: fewer than q earlier rows (by cost asc, value desc,
    id asc) are worth at least as much."""
    order = np.lexsort((ids, -value, cost))
    top: list[int] = []
    keep = []
    for i in order:
        v = int(value[i])
        if len(top) < q or v > top[0]:
            keep.append(i)
        if len(top) < q:
            heapq.heappush(top, v)
        elif v > top[0]:
            heapq.heapreplace(top, v)
    return np.array(keep, dtype=np.int64)


def _lex_less(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise a < b lexicographically for equal-length rows."""
    if a.shape[1] == 0:
        return np.zeros(a.shape[0], dtype=bool)
    diff = a != b
    first = np.argmax(diff, axis=1)
    rows = np.arange(a.shape[0])
    return diff.any(axis=1) & (a[rows, first] < b[rows, first])


def _role_tables(cost, value, ids, q_max: int, budget: int):
    """best[k][c]: best value of exactly k athletes costing exactly c; sel[k][c]: their sorted ids."""
    best = np.full((q_max + 1, budget + 1), NEG, dtype=np.int64)
    sel = np.zeros((q_max + 1, budget + 1, max(q_max, 1)), dtype=np.int64)
    best[0, 0] = 0
    order = np.argsort(ids, kind="stable")  # ascending ids: a new id always goes last
    for n, i in enumerate(order):
        c, v, e = int(cost[i]), int(value[i]), int(ids[i])
        if c > budget:
            continue
        width = budget + 1 - c
        for k in range(min(q_max, n + 1), 0, -1):
            src = best[k - 1, :width]
            ok = src > NEG
            if not ok.any():
                continue
            cand = np.where(ok, src + v, NEG)
            dst = best[k, c:]
            better = cand > dst
            tie = ok & (cand == dst)
            if tie.any():
                t = np.flatnonzero(tie)
                less = _lex_less(sel[k - 1, t, : k - 1], sel[k, c + t, : k - 1])
                better[t[less]] = True
            upd = np.flatnonzero(better)
            if upd.size:
                best[k, c + upd] = cand[upd]
                sel[k, c + upd, : k - 1] = sel[k - 1, upd, : k - 1]
                sel[k, c + upd, k - 1] = e
    return best, sel


def _frontier(values: np.ndarray) -> np.ndarray:
    """Costs whose exact-cost value beats every cheaper cost (strictly)."""
    prev = np.maximum.accumulate(np.concatenate([[NEG], values[:-1]]))
    return np.flatnonzero((values > prev) & (values > NEG))


def _combine(tables: dict, quotas: list[int], budget: int):
    """Merge roles for one quota vector: exact-cost best value and sorted ids of the lineup."""
    parts = []
    for r, q in zip(ROLES, quotas):
        if q == 0:
            continue
        if r not in tables or tables[r][0].shape[0] <= q:
            return None
        best, sel = tables[r]
        parts.append((best[q, : budget + 1], sel[q, : budget + 1, :q]))
    return merge_parts(parts, budget)


def merge_parts(parts: list[tuple[np.ndarray, np.ndarray]], budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge one (values by exact cost, sorted ids) pair per role into those of whole lineups.

    Only groups that beat every cheaper one are combined: swapping any other for a cheaper one
    that is worth as much gives a better lineup. The result holds every lineup worth buying.
    """
    if not parts:
        total = np.full(budget + 1, NEG, dtype=np.int64)
        total[0] = 0
        return total, np.zeros((budget + 1, 0), dtype=np.int64)
    parts = sorted(parts, key=lambda p: -len(_frontier(p[0])))
    total, ids = parts[0][0].copy(), parts[0][1].copy()
    for vals, sel in parts[1:]:
        new_total = np.full(budget + 1, NEG, dtype=np.int64)
        new_ids = np.zeros((budget + 1, ids.shape[1] + sel.shape[1]), dtype=np.int64)
        at = _frontier(total)
        worth, chosen = total[at], ids[at]
        for c in _frontier(vals):
            fit = np.searchsorted(at, budget - c, side="right")
            cost, cand = at[:fit] + c, worth[:fit] + vals[c]
            dst = new_total[cost]
            better = cand > dst
            t = np.flatnonzero(cand == dst)
            if t.size:
                merged = np.sort(np.concatenate([chosen[t], np.broadcast_to(sel[c], (t.size, sel.shape[1]))], axis=1), axis=1)
                better[t[_lex_less(merged, new_ids[cost[t]])]] = True
            upd = np.flatnonzero(better)
            if upd.size:
                new_total[cost[upd]] = cand[upd]
                new_ids[cost[upd]] = np.sort(np.concatenate(
                    [chosen[upd], np.broadcast_to(sel[c], (upd.size, sel.shape[1]))], axis=1), axis=1)
        total, ids = new_total, new_ids
    return total, ids


def _answer(total: np.ndarray, ids: np.ndarray, budget: int):
    if budget < 0:
        return None
    b = min(budget, total.shape[0] - 1)
    prev = np.maximum.accumulate(np.concatenate([[NEG], total[: b + 1][:-1]]))
    new = (total[: b + 1] > prev) & (total[: b + 1] > NEG)
    if not new.any():
        return None
    c = int(np.flatnonzero(new)[-1])
    return c, int(total[c]), [int(x) for x in ids[c]]


def solve_pool(cands: pd.DataFrame, reqs: pd.DataFrame, pool_cols: list[str]) -> pd.DataFrame:
    """Answer every request of one pool (step 2).

    A quota above the number of candidates is infeasible and sizes no table. Costs are
    counted from the role's lowest price where that is negative.
    """
    out_cols = [*pool_cols, *QUOTA_COLS, "budget_cents", "feasible", "starters", "total_cost_cents",
                "total_value_units"]
    if reqs.empty:
        return pd.DataFrame(columns=out_cols)
    there = cands["role"].value_counts()
    possible = reqs[np.all([reqs[q] <= there.get(r, 0) for r, q in zip(ROLES, QUOTA_COLS)], axis=0)]
    q_max = {r: int(possible[q].max()) if len(possible) else 0 for r, q in zip(ROLES, QUOTA_COLS)}
    lowest = {r: min(0, int(cands.loc[cands["role"] == r, "cost_cents"].min())) if there.get(r, 0) else 0 for r in ROLES}
    max_need = 0
    tables_input = {}
    for r in ROLES:
        g = cands[cands["role"] == r]
        cost = g["cost_cents"].to_numpy(dtype=np.int64) - lowest[r]
        value = g["value_units"].to_numpy(dtype=np.int64)
        ids = g["entity_id"].to_numpy(dtype=np.int64)
        if q_max[r] > 0 and len(g):
            keep = _peel(cost, value, ids, q_max[r])
            cost, value, ids = cost[keep], value[keep], ids[keep]
            max_need += int(np.sort(cost)[::-1][: q_max[r]].sum())
        tables_input[r] = (cost, value, ids)
    room = possible["budget_cents"] - sum(possible[q] * lowest[r] for r, q in zip(ROLES, QUOTA_COLS))
    budget_cap = int(max(0, min(int(room.max()) if len(possible) else 0, max_need)))
    tables = {r: _role_tables(*tables_input[r], q_max[r], budget_cap) for r in ROLES if q_max[r] > 0}
    rows = []
    for quotas, group in reqs.groupby(QUOTA_COLS, sort=False):
        quotas = [int(x) for x in quotas]
        shift = sum(q * lowest[r] for r, q in zip(ROLES, quotas))
        fits = all(q <= there.get(r, 0) for r, q in zip(ROLES, quotas))
        combined = _combine(tables, quotas, budget_cap) if fits else None
        for _, req in group.iterrows():
            res = None if combined is None else _answer(combined[0], combined[1], int(req["budget_cents"]) - shift)
            row = {c: req[c] for c in pool_cols}
            row.update({q: v for q, v in zip(QUOTA_COLS, quotas)})
            row["budget_cents"] = int(req["budget_cents"])
            if res is None:
                row.update({"feasible": False, "starters": [], "total_cost_cents": None, "total_value_units": None})
            else:
                row.update({"feasible": True, "starters": res[2], "total_cost_cents": res[0] + shift,
                            "total_value_units": res[1]})
            rows.append(row)
    return pd.DataFrame(rows, columns=out_cols)


def solve(candidates: DataFrame, requests: DataFrame, pool_cols: list[str]) -> DataFrame:
    """Best lineup for each distinct request.

    ``candidates``: pool_cols, entity_id, role, cost_cents, value_units (one row per athlete and pool).
    ``requests``: pool_cols, q_goleiro .. q_atacante, budget_cents (non-null).
    Returns the distinct requests with feasible, starters (ascending ids), total_cost_cents and
    total_value_units; infeasible requests have no starters and null totals.
    """
    reqs = requests.select(*pool_cols, *[F.col(q).cast("int").alias(q) for q in QUOTA_COLS],
                           F.col("budget_cents").cast("bigint")).distinct()
    pruned = prune_candidates(candidates, possible_requests(candidates, reqs, pool_cols), pool_cols)
    pool_fields = [reqs.schema[c] for c in pool_cols]
    schema = T.StructType([*pool_fields, *[T.StructField(q, T.IntegerType()) for q in QUOTA_COLS],
                           T.StructField("budget_cents", T.LongType()), *RESULT_FIELDS])

    def run(key: tuple, cands: pd.DataFrame, rq: pd.DataFrame) -> pd.DataFrame:
        return solve_pool(cands, rq, pool_cols)

    # Fresh column identities on both sides: both often derive from the same upstream plan.
    left, right = (spread_groups(df.select(*[F.col(c).alias(c) for c in df.columns]), pool_cols) for df in (pruned, reqs))
    return left.groupBy(*pool_cols).cogroup(right.groupBy(*pool_cols)).applyInPandas(run, schema)
