"""The likely range of a sum of independent draws from measured distributions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators._shipping import ship_by_value

ship_by_value(__name__)

#: Evenly spaced ranks that stand for a distribution, and sums drawn to measure a total. A dozen
#: draws then put each quantile within one hundredth of its rank: half a step and one part in 10,000
#: for each draw, and 0.004 for the number of sums (exceeded once in a thousand times).
STEPS = 2000
SUMS = 200_000


def distributions(rows: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """Mean and evenly spaced ranks of a column per group: group_cols, mean, steps. Nulls are ignored."""
    ranks = [(i + 0.5) / STEPS for i in range(STEPS)]
    return rows.where(F.col(value).isNotNull()).groupBy(*group_cols).agg(
        F.avg(value).alias("mean"), F.percentile_approx(value, ranks, 10_000).alias("steps"))


def totals(parts: DataFrame, group_cols: list[str], quantiles: dict[str, float]) -> DataFrame:
    """Mean and quantiles of a sum of draws per group: group_cols, mean and the names in ``quantiles``.

    ``parts`` has one row per group and distribution: part (its name), draws (how often it is
    drawn), mean and steps. If one has no steps, all results of its group are null. Reruns agree.
    """
    names = ["mean", *quantiles]
    schema = T.StructType([*[parts.schema[c] for c in group_cols], *[T.StructField(c, T.DoubleType()) for c in names]])

    def per_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf["steps"].isna().any():
            return pd.DataFrame([(*key, *[None] * len(names))], columns=schema.names)
        random, total = np.random.default_rng(1), np.zeros(SUMS)
        for _, row in pdf.sort_values("part").iterrows():
            for _ in range(row["draws"]):
                total += random.choice(np.asarray(row["steps"]), SUMS)
        found = np.quantile(total, list(quantiles.values()), method="inverted_cdf")
        return pd.DataFrame([(*key, float((pdf["draws"] * pdf["mean"]).sum()), *found)], columns=schema.names)

    return parts.select(*group_cols, "part", "draws", "mean", "steps").groupBy(*group_cols).applyInPandas(per_group, schema)
