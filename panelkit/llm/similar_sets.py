"""Steps that joins of similar texts share: confirming pairs, large groups of near copies, and grouping.

Texts with equal shingle sets are one class, named by ``set_key``; ``classes`` holds set_key and
first_id, a doc_id that has it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm import words as W
from panelkit.llm.storage import stored


def set_key(tokens: np.ndarray) -> int:
    """A number for a whole set of shingles."""
    return int(W.mix(np.sum(W.mix(tokens), keepdims=True, dtype=np.uint64) + np.uint64(len(tokens))).view(np.int64)[0])


def class_texts(ends: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """One text for each wanted set: (set_key, text). A repeated doc_id can add texts of other sets."""
    wanted = classes.join(ends.distinct(), "set_key").select("set_key", F.col("first_id").alias("doc_id"))
    return stored(docs.join(wanted, "doc_id").select("set_key", "text"), "texts")


def confirmed(
    pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int, possible: Callable[[np.ndarray, np.ndarray], bool] | None = None
) -> DataFrame:
    """The pairs of set keys (a, b) with a Jaccard similarity of ``percent`` / 100 or more, as (u, v).

    ``possible`` can rule out a pair before its sets are compared.
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            keys = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            left, right = (W.shingle_sets(batch.column(c), size) for c in (2, 3))
            for (a, b), x, y in zip(keys, left, right, strict=True):
                if set_key(x) != a or set_key(y) != b:
                    continue  # another text under a repeated doc_id
                if possible and not possible(x, y):
                    continue
                common = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * common >= percent * (len(x) + len(y) - common):
                    links.append((a, b))
            yield pa.record_batch([pa.array([p[k] for p in links], pa.int64()) for k in (0, 1)], ["u", "v"])

    texts = class_texts(pairs.select(F.explode(F.array("a", "b")).alias("set_key")), classes, docs)
    both = (
        pairs.join(texts.select(F.col("set_key").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("set_key").alias("b"), F.col("text").alias("text_b")), "b")
    )
    return both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "u long, v long")


def grouped_rows(sets: DataFrame, classes: DataFrame, labels: DataFrame) -> DataFrame:
    """Every row of ``sets`` with the smallest doc_id of its group, from the labels (node, label) of linked classes."""
    members = classes.join(labels.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("label", F.coalesce("label", "set_key"))
    smallest = members.groupBy("label").agg(F.min("first_id").alias("component_id"))
    found = members.join(smallest, "label").select("set_key", "component_id")
    return sets.join(found, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _differences(spokes: DataFrame, classes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """What each set has more (``added``) or less than its hub, and a row with token 0 for the set itself."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, hub = None, np.zeros(0, np.uint64)
        for batch in batches:
            out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(6)]
            hubs, keys, labels = (batch.column(c).to_pylist() for c in range(3))
            for row, own in enumerate(W.shingle_sets(batch.column(3), size)):
                if hubs[row] != last:
                    hub = next(W.shingle_sets(batch.column(4).slice(row, 1), size))
                    last = set_key(hub)
                if last != hubs[row] or set_key(own) != keys[row]:
                    continue
                more, less = np.setdiff1d(own, hub, assume_unique=True), np.setdiff1d(hub, own, assume_unique=True)
                tokens = np.concatenate([np.zeros(1, np.uint64), more, less])
                out[3].append(tokens.view(np.int64))
                out[4].append(np.arange(len(tokens)) <= len(more))
                for c, value in ((0, hubs[row]), (1, keys[row]), (2, labels[row]), (5, len(hub))):
                    out[c].append(np.full(len(tokens), value, np.int64))
            columns = [np.concatenate(c) for c in out]
            columns[4] = columns[4].astype(bool)
            yield pa.record_batch([pa.array(c) for c in columns], ["hub", "set_key", "label", "token", "added", "hub_size"])

    texts = class_texts(spokes.select(F.explode(F.array("hub", "set_key")).alias("set_key")), classes, docs)
    both = (
        spokes.join(texts, "set_key")
        .join(texts.select(F.col("set_key").alias("hub"), F.col("text").alias("hub_text")), "hub")
        .select("hub", "set_key", "label", "text", "hub_text")
    )
    return both.mapInArrow(describe, "hub long, set_key long, label long, token long, added boolean, hub_size long")


def pairs_around_hubs(spokes: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Search large groups: certain links, and pairs of sets that can be similar, as (u, v) and (a, b).

    ``spokes`` holds hub, set_key and label: the sets of each group, its hub among them. Pairs
    with equal labels are left out. All sets are described by how they differ from the
    group's centre, which holds the shingles that over half of the sets have.

    A set that drops r shingles of a centre with h and adds d costs 100 r + percent * d. Two
    sets are similar if their costs, less (100 + percent) for every difference that they share,
    are at most (100 - percent) * h. So all sets are linked with the cheapest one, or they are similar only to
    sets that share a certain number of their differences, and in any fixed order the first
    differences of the two have one in common. Those that few sets share come first, so the
    number of rows follows the number of sets, not of pairs.
    """
    rows = stored(_differences(spokes, classes, docs, size), "differences")
    members, tokens = rows.where("token = 0").drop("token", "added"), rows.where("token <> 0").select("hub", "set_key", "token", "added")
    half = members.groupBy("hub").agg((F.count(F.lit(1)) / 2).alias("half"))
    usual = (
        tokens.groupBy("hub", "token").agg(F.count(F.lit(1)).alias("sets"), F.first("added").alias("added"))
        .join(half, "hub").where("sets > half").select("hub", "token", F.expr("not added").alias("added"))
    )
    usual = stored(usual, "usual")
    lacking = members.select("hub", "set_key").join(usual, "hub").select("hub", "set_key", "token", "added").join(tokens, ["hub", "set_key", "token"], "left_anti")
    tokens = stored(tokens.join(usual, ["hub", "token"], "left_anti").select("hub", "set_key", "token", "added").union(lacking), "differences")

    moved = usual.groupBy("hub").agg(F.sum(F.when(F.col("added"), -1).otherwise(1)).alias("moved"))
    spent = tokens.groupBy("hub", "set_key").agg(F.sum(F.when(F.col("added"), percent).otherwise(100)).alias("spent"), F.count(F.lit(1)).alias("all"))
    costs = stored(
        members.join(moved, "hub", "left").join(spent, ["hub", "set_key"], "left").select(
            "hub", "set_key", "label", F.coalesce("spent", F.lit(0)).alias("cost"), F.coalesce("all", F.lit(0)).alias("all"),
            ((100 - percent) * (F.col("hub_size") + F.coalesce("moved", F.lit(0)))).alias("free"),
        ),
        "costs",
    )
    cheapest = costs.groupBy("hub").agg(F.min(F.struct("cost", "set_key")).alias("best"))
    costs = costs.join(cheapest, "hub").withColumn("least", F.col("best.cost"))
    links = costs.where("cost + least <= free").select(F.col("best.set_key").alias("u"), F.col("set_key").alias("v"))
    apart = F.ceil((F.col("cost") - F.col("free")) / 100)
    needed = lambda least: F.greatest(F.lit(1), apart, least)
    asking = needed(F.ceil((F.col("cost") + F.col("least") - F.col("free")) / (100 + percent)))
    answering = needed(F.floor((F.col("cost") - F.col("least")) / (100 + percent)) + 1)
    limits = costs.select(
        "hub", "set_key", "label", F.when(F.expr("cost + least > free"), F.col("all") - asking + 1).otherwise(0).alias("asks"),
        (F.col("all") - answering + 1).alias("answers"),
    )
    shared = tokens.groupBy("hub", "token").agg(F.count(F.lit(1)).alias("sets"))
    place = F.row_number().over(Window.partitionBy("hub", "set_key").orderBy("sets", "token"))
    placed = tokens.join(shared, ["hub", "token"]).withColumn("place", place).where("sets > 1")
    first = stored(placed.join(limits, ["hub", "set_key"]).where("place <= greatest(asks, answers)"), "first")
    answers = first.where("place <= answers").select("hub", "token", F.col("set_key").alias("k1"), F.col("label").alias("label1"))
    met = first.where("place <= asks").join(answers, ["hub", "token"]).where("label <> label1")
    return links.where("u <> v"), met.select(F.least("set_key", "k1").alias("a"), F.greatest("set_key", "k1").alias("b")).distinct()
