"""Exact similarity join of texts on word n-grams, filtered under several global token orders."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm import words as W
from panelkit.llm.components import components
from panelkit.llm.similar_sets import confirmed, grouped_rows, pairs_around_hubs, set_key
from panelkit.llm.storage import keyed, stored, table

#: Odd multipliers that give the token orders. Pairs are searched under the first and filtered under the others.
ORDERS = (0x5851F42D4C957F2D, 0x27BB2EE687B0B0FD, 0x369DEA0F31A53F85, 0x106689D45497FDB5)
#: Where more near copies than this meet at a prefix shingle, they are compared by their differences from what they share.
CROWD = 16


class TokenOrders:
    """Global orders of all shingles: common ones last, the rest by a hash that differs by order.

    Any total order gives complete results; knowing the common shingles only keeps them
    out of the prefixes, so that few texts meet at one shingle.
    """

    def __init__(self, common: np.ndarray, counts: np.ndarray, percent: int):
        order = np.argsort(common)
        self.common = common[order]
        self.levels = np.minimum(np.log2(counts[order] + 1), 31).astype(np.uint64)
        self.percent = percent

    def prefix(self, tokens: np.ndarray, order: int) -> np.ndarray:
        """The first tokens of a set: similar sets have at least one of them in common."""
        n = len(tokens)
        keep = n + (-self.percent * n // 100) + 1
        rank = W.mix(tokens * np.uint64(order)) >> np.uint64(5)
        if len(self.common):
            at = np.searchsorted(self.common, tokens)
            at[at == len(self.common)] = 0
            rank |= np.where(self.common[at] == tokens, self.levels[at], np.uint64(0)) << np.uint64(59)
        return tokens[np.argsort(rank, kind="stable")[:keep]]

    def meet(self, x: np.ndarray, y: np.ndarray) -> bool:
        """Whether two sets share a first token under every order but the one they were found by."""
        return all(np.isin(self.prefix(x, o), self.prefix(y, o), assume_unique=True).any() for o in ORDERS[1:])


def common_shingles(docs: DataFrame, size: int, least: int = 4, keep: int = 200_000) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that most texts share, with counts.

    Every text is counted. A shingle counts where at least ``least`` texts of one Arrow
    batch have it, which finds those that are common throughout the data without moving
    the rare ones. ``keep`` bounds what returns to the Spark driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(W.shingle_sets(batch.column(0), size))
            tokens, counts = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.zeros(0, np.uint64),) * 2
            often = counts >= least
            yield pa.record_batch([pa.array(tokens[often].view(np.int64)), pa.array(counts[often].astype(np.int64))], ["token", "n"])

    rows = (
        docs.select("text").mapInArrow(count, "token long, n long")
        .groupBy("token").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "token").limit(keep).toPandas()
    )
    return rows["token"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64)


def _sets(docs: DataFrame, size: int, orders: TokenOrders) -> DataFrame:
    """Set size, set key and, once per task and set, the prefix under the first order."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, keys, prefixes = [], [], []
            for tokens in W.shingle_sets(batch.column(1), size):
                key = set_key(tokens) if len(tokens) else None
                new = key is not None and key not in seen
                seen.add(key)
                sizes.append(len(tokens))
                keys.append(key)
                prefixes.append(orders.prefix(tokens, ORDERS[0]).view(np.int64) if new else None)
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "prefix"],
            )

    return docs.mapInArrow(read, "doc_id long, n_shingles long, set_key long, prefix array<long>")


def _enough(meetings: DataFrame, keys: list[Column], percent: int) -> DataFrame:
    """Keep the ``keys`` of sets that meet at enough prefix tokens, from a row per meeting with set sizes n and n1.

    Sets of n and n1 tokens that are similar enough have at least ``common`` tokens in common,
    so one of the two prefixes can lack only n - common (or n1 - common) of its tokens in the other.
    """
    common = F.ceil(F.lit(percent) * (F.col("n") + F.col("n1")) / (100 + percent))
    spare = lambda n: common - F.ceil(F.lit(percent) * F.col(n) / 100) + 1
    return (
        meetings.where(F.col("n") * 100 >= F.col("n1") * percent).where(F.col("n1") * 100 >= F.col("n") * percent)
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("met"), F.first(F.least(spare("n"), spare("n1"))).alias("needed"))
        .where("met >= needed").drop("met", "needed")
    )


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group texts linked by word n-gram sets with a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a row per
    input row: doc_id, n_shingles (size of its set of ``size``-word shingles) and
    component_id (the smallest doc_id reachable over links, itself included). Words are
    runs without ASCII white space, with A-Z taken as a-z. Shorter texts are one shingle;
    null texts and texts without words link with nothing. Repeated rows return repeatedly,
    and an empty table gives an empty result.

    Equal sets are one class from the start. Classes that meet at a prefix shingle are
    first compared with the most usual text there; a second search covers every remaining
    pair of classes that are not connected yet, so copies of one text cost links in
    proportion to their number and no link between groups is lost. Where many classes meet,
    that search compares their differences from what most of them share instead of all pairs. Sets and shingles are
    compared by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    orders = TokenOrders(*common_shingles(docs, size), percent)
    sets = stored(_sets(docs, size, orders), "sets")
    classes = sets.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))

    by_token = Window.partitionBy("token").orderBy("set_key")
    shared = stored(
        sets.where("prefix is not null")
        .select(F.explode("prefix").alias("token"), F.col("n_shingles").alias("n"), "set_key")
        .select("*", F.lag("set_key").over(by_token).alias("last"), F.lead("set_key").over(by_token).alias("next"))
        .where("(last is null and next is not null) or last <> set_key").drop("last", "next"),
        "shared",
    )
    # The text that shares most of its prefix is the likely origin of copies: link those that meet it to it.
    usual = shared.groupBy("set_key").agg((F.count(F.lit(1)) / F.max("n")).alias("usual"))
    known = shared.join(usual, "set_key")
    heads = known.groupBy("token").agg(F.max(F.struct("usual", "set_key", "n")).alias("head"))
    headed = known.join(heads, "token").select("set_key", "n", F.col("head.set_key").alias("k1"), F.col("head.n").alias("n1"))
    pair = [F.least("set_key", "k1").alias("a"), F.greatest("set_key", "k1").alias("b")]
    direct = stored(_enough(headed.where("set_key <> k1"), pair, percent), "pairs")
    links = stored(confirmed(direct, classes, docs, size, percent, orders.meet), "links")

    grouped = components(links)
    labelled = shared.join(grouped.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "token", "n", "set_key", F.coalesce("label", "set_key").alias("label")
    )
    main = labelled.groupBy("token", "label").count().groupBy("token").agg(
        F.max_by("label", F.struct("count", "label")).alias("main"), F.count(F.lit(1)).alias("labels"), F.sum("count").alias("sets")
    )
    everyone = stored(labelled.join(main.where("labels > 1").drop("labels"), "token"), "mixed")
    # Sets of similar size share a band, so that short texts are not described by a long one.
    band = F.floor(F.log("n") / (1.001 * math.log(100 / percent)))
    crowds = everyone.where(F.col("sets") > CROWD).select("token", "n", "set_key", "label", F.explode(F.array(band, band + 1)).alias("band")).join(usual, "set_key")
    hubs = crowds.groupBy("token", "band").agg(F.max(F.struct("usual", "set_key"))["set_key"].alias("hub"))
    crowds = stored(crowds.join(hubs, ["token", "band"]).select("token", "n", "hub", "set_key", "label"), "crowds")
    # Copies of one text meet its hub at much of their prefix. Others only have a shingle in common, and few of their pairs meet twice.
    met = crowds.groupBy("hub", "set_key").agg((400 * F.countDistinct("token") >= (100 - percent) * F.first("n")).alias("copy"))
    copies = crowds.join(met, ["hub", "set_key"]).groupBy("token").agg(F.avg(F.col("copy").cast("int")).alias("share")).where("share >= 0.5").select("token")
    copies = stored(copies, "copies")
    around, beside = pairs_around_hubs(stored(crowds.join(copies, "token").select("hub", "set_key", "label").distinct(), "spokes"), classes, docs, size, percent)
    mixed = everyone.join(copies, "token", "left_anti")
    apart = mixed.where("label <> main").select("token", F.col("n").alias("n1"), F.col("set_key").alias("k1"), F.col("label").alias("label1"))
    # Leave out sizes of which no set can meet a text often enough, before pairs are made.
    sizes = mixed.select("token", "n").distinct()
    everywhere = mixed.select("token", F.col("n").alias("n1"), F.col("set_key").alias("k1")).join(apart.select("k1").distinct(), "k1", "left_semi")
    possible = _enough(everywhere.join(sizes, "token"), [F.col("k1"), F.col("n")], percent)
    meetings = mixed.join(apart.join(possible, "k1"), ["token", "n"]).where("label <> label1 and (label = main or set_key < k1)")
    rest = _enough(meetings, pair, percent).union(beside).distinct().join(direct, ["a", "b"], "left_anti")
    more = stored(confirmed(stored(rest, "pairs"), classes, docs, size, percent, orders.meet), "links")
    joined = components(grouped.select(F.col("node").alias("u"), F.col("label").alias("v")).union(more).union(around))
    return grouped_rows(sets, classes, joined)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal documents: every document with its set size and group."""
    return similar_groups(table(spark, folder, "documents"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-equal ones.

    Null ids count as larger than all others. Of rows equal in id and text one stays; rows
    that share only the id, and texts without words, are documents of their own. An empty
    table stays empty, and all columns are kept.
    """
    rows, key = keyed(docs)
    groups = similar_groups(rows.select(F.col(key).alias("doc_id"), "text")).groupBy("doc_id").agg(
        F.first("component_id").alias("component_id"), F.count(F.lit(1)).alias("times")
    )
    ids = rows.select(F.col(key).alias("doc_id"), F.col("doc_id").cast("long").alias("id"))
    best = F.min(F.struct(F.col("id").isNull(), "id", "doc_id"))["doc_id"].alias(key)
    kept = stored(groups.join(ids, "doc_id").groupBy("component_id").agg(best), "kept")
    repeated = stored(groups.where("times > 1").select(F.col("doc_id").alias(key)).join(kept, key), "repeated")
    if repeated.isEmpty():
        return rows.join(kept, key, "left_semi").drop(key)
    once = rows.join(kept.join(repeated, key, "left_anti"), key, "left_semi")
    return once.union(rows.join(repeated, key, "left_semi").dropDuplicates([key])).drop(key)
