"""Logistic regression on Spark for inputs that take few different values."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators._shipping import ship_by_value

ship_by_value(__name__)


def fit_logistic(rows: DataFrame, group_cols: list[str], inputs: list[str], label: str) -> DataFrame:
    """Fit one model per group: group_cols, intercept, coef (one per input).

    Minimises the summed log loss plus half the sum of squared coefficients, intercept left
    out. ``label`` is 1 or 0. Spark first counts the rows of each combination of input values,
    so a group of any size reaches its fit as one row per combination. Use it for indicators
    and short fractions, not for measurements. If all labels of a group are
    equal, its intercept is infinite and the chance is exactly that label. A group without
    rows has no model.
    """
    counts = rows.groupBy(*group_cols, *inputs).agg(F.count(label).alias("_n"), F.sum(label).cast("double").alias("_hits"))
    schema = T.StructType([*[counts.schema[c] for c in group_cols], T.StructField("intercept", T.DoubleType()),
                           T.StructField("coef", T.ArrayType(T.DoubleType()))])

    def per_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(inputs)
        weights = _fit(pdf[inputs].to_numpy(float), pdf["_n"].to_numpy(float), pdf["_hits"].to_numpy(float))
        return pd.DataFrame([(*key, weights[0], weights[1:].tolist())], columns=schema.names)

    return counts.groupBy(*group_cols).applyInPandas(per_group, schema)


def _fit(x: np.ndarray, n: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Newton's method, with steps halved until they improve the fit."""
    if hits.sum() in (0.0, n.sum()):
        return np.array([np.inf if hits.sum() else -np.inf, *np.zeros(x.shape[1])])
    x = np.column_stack([np.ones(len(x)), x])
    penalty = np.array([0.0, *np.ones(x.shape[1] - 1)])

    def loss(w):
        z = x @ w
        return n @ np.logaddexp(0.0, z) - hits @ z + penalty @ (w * w) / 2

    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ w)))
        slope = x.T @ (n * p - hits) + penalty * w
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        size = 1.0
        while size > 1e-6 and loss(w - size * step) > loss(w) + 1e-12 * abs(loss(w)):
            size /= 2
        w = w - size * step
        if np.abs(step).max() < 1e-12:
            break
    return w


def chance(inputs: list[str]) -> Column:
    """The fitted chance of a row joined with its group's model (null without a model)."""
    z = F.col("intercept")
    for i, name in enumerate(inputs):
        z = z + F.get("coef", i) * F.col(name)
    return 1 / (1 + F.exp(-z))
