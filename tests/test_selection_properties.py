"""Property checks of the per-pool solver (no Spark): brute force and input-order invariance."""

import itertools

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from panelkit.operators import selection as S

candidate = st.tuples(st.integers(1, 30), st.sampled_from(S.ROLES + ["Técnico"]), st.integers(0, 25),
                      st.integers(-6, 12))


def _frame(items):
    seen = {}
    for eid, role, cost, value in items:
        seen.setdefault(eid, (eid, role, cost, value))
    return pd.DataFrame([{"pool": 0, "entity_id": e, "role": r, "cost_cents": c, "value_units": v}
                         for e, r, c, v in seen.values()],
                        columns=["pool", "entity_id", "role", "cost_cents", "value_units"])


def _brute(c, quotas, budget):
    parts = []
    for role, q in zip(S.ROLES, quotas):
        g = c[c.role == role]
        parts.append(list(itertools.combinations(list(zip(g.entity_id, g.cost_cents, g.value_units)), q)))
    best = None
    for combo in itertools.product(*parts):
        chosen = [x for p in combo for x in p]
        cost = sum(x[1] for x in chosen)
        if cost <= budget:
            key = (-sum(x[2] for x in chosen), cost, sorted(int(x[0]) for x in chosen))
            best = key if best is None or key < best else best
    return best


@settings(max_examples=150, deadline=None)
@given(st.lists(candidate, min_size=0, max_size=12),
       st.tuples(st.integers(0, 1), st.integers(0, 2), st.integers(0, 1), st.integers(0, 2), st.integers(0, 1)),
       st.integers(-2, 80), st.randoms())
def test_solver_matches_brute_force_in_any_order(items, quotas, budget, rnd):
    c = _frame(items)
    req = pd.DataFrame([{"pool": 0, **dict(zip(S.QUOTA_COLS, quotas)), "budget_cents": budget}])
    expected = _brute(c, quotas, budget)
    for frame in (c, c.sample(frac=1.0, random_state=rnd.randint(0, 10**6))):
        r = S.solve_pool(frame, req, ["pool"]).iloc[0]
        got = (-int(r.total_value_units), int(r.total_cost_cents), list(r.starters)) if r.feasible else None
        assert got == expected
