"""Least squares on Spark: orthogonal factors by shuffle, tiny solves per model.

A model is fitted per group (for example per league-season) and, optionally,
per training window that grows round by round. The design matrix never leaves
the executors:

1. ``summaries``: training rows are brought together by group, and each task reduces
   its rows to one small triangle per group (and period): the R of a QR factorisation.
   A large group is split over several tasks.
2. ``fit_models``: one ``applyInPandas`` call per group stacks these triangles, factors
   them again, which gives the triangle of all rows, and solves the model from it.

The normal equations are never formed, so inputs that nearly repeat each other keep
their accuracy. Nulls in a feature are replaced by its training mean (0 if it has none),
and features constant over the training rows are dropped, exactly as if the imputed design
matrix had been materialised: a feature is factored as its values with 0 for null plus
a column that marks the nulls, and imputing only adds multiples of one to the other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators._shipping import ship_by_value

ship_by_value(__name__)


#: Singular values below this share of the largest one count as exact repetition of other inputs.
REPEATED = 1e-10


def _summary(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Rows, label range, then per feature the count, minimum and maximum of its values, then the triangle."""
    missing = np.isnan(x)
    columns = np.column_stack([np.ones(len(y)), np.where(missing, 0.0, x), missing, y])
    return np.concatenate([
        [len(y), y.min(), y.max()], (~missing).sum(axis=0),
        np.where(missing, np.inf, x).min(axis=0), np.where(missing, -np.inf, x).max(axis=0), _triangle(columns),
    ])


def _triangle(columns: np.ndarray) -> np.ndarray:
    """Upper triangle R of a QR factorisation, row by row, with rows of zeros where there are fewer rows than columns."""
    width = columns.shape[1]
    r = np.linalg.qr(columns, mode="r")
    return np.vstack([r, np.zeros((width - len(r), width))])[np.triu_indices(width)]


def _parts(v: np.ndarray, p: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts, minima and maxima of the features, and the triangle as a matrix."""
    width = 2 * p + 2
    r = np.zeros((width, width))
    r[np.triu_indices(width)] = v[3 + 3 * p:]
    return v[3:3 + p], v[3 + p:3 + 2 * p], v[3 + 2 * p:3 + 3 * p], r


def _join(a: np.ndarray | None, b: np.ndarray, p: int) -> np.ndarray:
    """Summary of two sets of rows taken together."""
    if a is None:
        return b
    (n1, lo1, hi1, r1), (n2, lo2, hi2, r2) = _parts(a, p), _parts(b, p)
    return np.concatenate([
        [a[0] + b[0], min(a[1], b[1]), max(a[2], b[2])], n1 + n2, np.minimum(lo1, lo2), np.maximum(hi1, hi2),
        _triangle(np.vstack([r1, r2])),
    ])


def summaries(rows: DataFrame, group_cols: list[str], features: list[str], label: str,
              period_col: str | None = None) -> DataFrame:
    """Summaries of the rows per group (and period, if named): group_cols, _period, stats.

    ``rows`` must already be the training rows (label not null). They are brought together by
    group, where adaptive execution splits a large group over several tasks; each task sends
    one vector per group and period it holds, and keeps one in memory at a time.
    """
    p = len(features)
    keys = [*group_cols, "_period"]
    period = F.col(period_col) if period_col else F.lit(0)
    slim = rows.select(*group_cols, period.cast("int").alias("_period"),
                       F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in features]).alias("x"),
                       F.col(label).cast("double").alias("y"))
    together = slim.hint("rebalance", *[F.col(c) for c in group_cols]).sortWithinPartitions(*keys)
    schema = T.StructType([*[slim.schema[k] for k in keys], T.StructField("stats", T.ArrayType(T.DoubleType()))])

    def partial(batches):
        last, total = None, None
        for pdf in batches:
            done = []
            for key, g in pdf.groupby(keys, dropna=False, sort=False):
                vector = _summary(np.stack(g["x"].to_numpy()), g["y"].to_numpy(dtype=np.float64))
                if key == last:
                    total = _join(total, vector, p)
                    continue
                if last is not None:
                    done.append((*last, total))
                last, total = key, vector
            if done:
                yield pd.DataFrame(done, columns=[*keys, "stats"])
        if last is not None:
            yield pd.DataFrame([(*last, total)], columns=[*keys, "stats"])

    return together.mapInPandas(partial, schema)


MODEL_SCHEMA_FIELDS = [
    T.StructField("n", T.LongType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coef", T.ArrayType(T.DoubleType())),
    T.StructField("impute", T.ArrayType(T.DoubleType())),
    T.StructField("kept", T.ArrayType(T.BooleanType())),
    T.StructField("fmin", T.ArrayType(T.DoubleType())),
    T.StructField("fmax", T.ArrayType(T.DoubleType())),
    T.StructField("ymin", T.DoubleType()),
    T.StructField("ymax", T.DoubleType()),
]


def solve(v: np.ndarray | None, p: int) -> dict:
    """Least squares from the summary of all rows; among equal fits the one with the smallest scaled coefficients."""
    if v is None:
        return {"n": 0, "intercept": None, "coef": None, "impute": None, "kept": None,
                "fmin": None, "fmax": None, "ymin": None, "ymax": None}
    cnt, mn, mx, r = _parts(v, p)
    values, missing = r[:, 1:p + 1], r[:, p + 1:2 * p + 1]
    # The first column is the intercept's, so the first row holds the sums and the others the centred columns.
    impute = r[0, 0] * values[0] / np.maximum(cnt, 1)
    x = values + missing * impute
    kept = (cnt > 0) & (mx > mn)
    coef = np.zeros(p)
    if kept.any():
        span = mx[kept] - mn[kept]
        scaled, *_ = np.linalg.lstsq(x[1:, kept] / span, r[1:, -1], rcond=REPEATED)
        coef[kept] = scaled / span
    intercept = (r[0, -1] - x[0] @ coef) / r[0, 0]
    return {"n": int(v[0]), "intercept": float(intercept), "coef": coef.tolist(), "impute": impute.tolist(),
            "kept": kept.tolist(), "fmin": np.where(cnt > 0, mn, 0.0).tolist(),
            "fmax": np.where(cnt > 0, mx, 0.0).tolist(), "ymin": float(v[1]), "ymax": float(v[2])}


def fit_models(summaries: DataFrame, group_cols: list[str], n_features: int, target_col: str = "target",
               targets: DataFrame | None = None) -> DataFrame:
    """Solve one model per group from its summaries.

    Without ``targets`` all of the group's rows are training data and one model per group
    is returned. With ``targets`` (group_cols + target_col rows), one model per target is
    fitted on periods strictly before the target.
    """
    walk = targets is not None
    extra = [T.StructField(target_col, T.IntegerType())] if walk else []
    out_schema = T.StructType([*[summaries.schema[c] for c in group_cols], *extra, *MODEL_SCHEMA_FIELDS])
    tagged = summaries.withColumn("_target", F.lit(None).cast("int"))
    if walk:
        tagged = tagged.unionByName(targets.select(*group_cols, F.col(target_col).cast("int").alias("_target")),
                                    allowMissingColumns=True)

    def per_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        given = pdf[pdf["_target"].isna()].sort_values("_period", kind="stable")
        vectors = list(zip(given["_period"], given["stats"]))
        rows, total, used = [], None, 0
        for target in sorted(pdf["_target"].dropna().astype(int).unique().tolist()) if walk else [None]:
            while used < len(vectors) and (target is None or vectors[used][0] < target):
                total = _join(total, np.asarray(vectors[used][1]), n_features)
                used += 1
            found = solve(total, n_features)
            rows.append({**dict(zip(group_cols, key)), **({target_col: target} if walk else {}), **found})
        return pd.DataFrame(rows, columns=[f.name for f in out_schema.fields])

    return tagged.groupBy(*group_cols).applyInPandas(per_group, out_schema)


def predict_expr(features: list[str], model_prefix: str = "") -> Column:
    """intercept + sum(coef[i] * coalesce(x_i, impute[i])) as one JVM-side expression."""
    coef, impute, intercept = F.col(f"{model_prefix}coef"), F.col(f"{model_prefix}impute"), F.col(f"{model_prefix}intercept")
    expr = intercept
    for i, f in enumerate(features):
        expr = expr + F.get(coef, i) * F.coalesce(F.col(f).cast("double"), F.get(impute, i))
    return expr


def mse_r2(actual: Column, predicted: Column) -> list[Column]:
    """n, mean squared error and R^2 = 1 - SSE/SST (SST = 0: 1 if SSE = 0 else 0; n = 0: nulls)."""
    both = actual.isNotNull() & predicted.isNotNull()
    a = F.when(both, actual)
    e = F.when(both, actual - predicted)
    n = F.count(e)
    sse = F.sum(e * e)
    sst = F.var_pop(a) * n
    r2 = F.when(n == 0, F.lit(None)).when(sst == 0, F.when(sse == 0, 1.0).otherwise(0.0)).otherwise(1.0 - sse / sst)
    return [n.alias("n"), F.when(n > 0, sse / n).alias("mse"), r2.alias("r2")]
