"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.storage import stored


def _relink(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours of each node at the smallest node next to it (or at itself)."""
    if larger_only:
        near = edges.union(edges.select("v", "u"))
    else:
        near = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = near.join(smallest, "u")
    if larger_only:
        out = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(smallest.select("u", F.col("m").alias("v")))
    return out.where("u <> v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(u, v)`` with the smallest node it can reach: (node, label).

    Alternates two relinking steps (larger neighbours, then smaller ones) until the
    edges form stars around the smallest nodes. Each step only groups and joins, and the
    number of steps grows with the logarithm of the longest path. Loops are ignored; an
    empty edge table gives an empty result.
    """
    state = stored(edges.select("u", "v").where("u <> v").distinct(), "edges")
    mark = None
    while True:
        state = stored(_relink(_relink(state, True), False), "edges")
        now = state.agg(F.count(F.lit(1)), F.sum(F.hash("u", "v").cast("long"))).first()
        if now == mark:
            break
        mark = now
    return state.select(F.col("u").alias("node"), F.col("v").alias("label")).union(
        state.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()
    )
