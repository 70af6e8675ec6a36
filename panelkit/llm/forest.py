"""Near-duplicate texts by a forest of sorted MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm import words as W
from panelkit.llm.components import components
from panelkit.llm.similar_sets import confirmed, grouped_rows, pairs_around_hubs, set_key
from panelkit.llm.storage import stored, table

#: Sorted orders, and the signature values that each order compares.
TREES, DEPTH = 10, 6
#: Texts in one region share at least this many leading values.
LEAST_DEPTH = 2
#: Regions with more texts than this are made deeper, or compared by what most of them share.
CROWD = 16

_FACTORS = np.random.default_rng(77).integers(1, 2**63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(tokens: np.ndarray) -> np.ndarray:
    """The smallest hash of a set under each of many hash functions, tree by tree."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for low in range(0, len(tokens), 4096):
        least = np.minimum(least, (tokens[low : low + 4096, None] * _FACTORS).min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """Set size, set key and, once per task and set, the signature."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for tokens in W.shingle_sets(batch.column(1), size):
                key = set_key(tokens) if len(tokens) else None
                signatures.append(signature(tokens) if key is not None and key not in seen else None)
                seen.add(key)
                sizes.append(len(tokens))
                keys.append(key)
            columns = [pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(signatures, pa.list_(pa.int32()))]
            yield pa.record_batch([batch.column(0), *columns], ["doc_id", "n_shingles", "set_key", "signature"])

    return docs.mapInArrow(read, "doc_id long, n_shingles long, set_key long, signature array<int>")


def _regions(signatures: DataFrame) -> DataFrame:
    """Neighbours in each sorted order: (region, set_key, size, near), for regions of two texts or more.

    A region holds the texts that agree in the first values of one order. It is as deep as
    its place in the order needs: a crowded region splits by its next value, unless most of
    its texts agree there too, as near copies of one text do. ``near`` adds up how many
    texts agree with this one at each depth.
    """
    at = lambda tree, k: F.element_at("signature", tree * DEPTH + k + 1)
    leaves = F.array(*[F.struct(F.lit(t).alias("tree"), *[at(t, k).alias(f"s{k}") for k in range(DEPTH)]) for t in range(TREES)])
    rows = signatures.select("set_key", F.explode(leaves).alias("leaf")).select("set_key", "leaf.*")
    path = lambda depth: ["tree", *[f"s{k}" for k in range(depth)]]
    depths = range(LEAST_DEPTH, DEPTH + 1)
    rows = rows.repartition(*path(LEAST_DEPTH)).sortWithinPartitions(*path(DEPTH))
    for depth in depths:
        rows = rows.withColumn(f"n{depth}", F.count(F.lit(1)).over(Window.partitionBy(*path(depth))))
    rows = rows.where(F.col(f"n{LEAST_DEPTH}") > 1)
    stop = F.lit(DEPTH)
    for depth in reversed(depths[:-1]):
        largest = F.max(f"n{depth + 1}").over(Window.partitionBy(*path(depth)))
        rows = rows.withColumn(f"stop{depth}", (F.col(f"n{depth}") <= CROWD) | (2 * largest >= F.col(f"n{depth}")))
        stop = F.when(F.col(f"stop{depth}"), depth).otherwise(stop)
    rows = rows.withColumn("depth", stop)
    region, count = F.lit(None).cast("long"), F.lit(None).cast("long")
    for depth in depths:
        region = F.when(F.col("depth") == depth, F.xxhash64("depth", *path(depth))).otherwise(region)
        count = F.when(F.col("depth") == depth, F.col(f"n{depth}")).otherwise(count)
    near = sum((F.col(f"n{depth}") for depth in depths), F.lit(0))
    return rows.select(region.alias("region"), "set_key", count.alias("size"), near.alias("near")).where("size > 1")


def near_duplicates(docs: DataFrame, size: int = 3, percent: int = 85) -> DataFrame:
    """Group texts linked by word n-gram sets with a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a row per
    input row: doc_id, n_shingles (size of its set of ``size``-word shingles), component_id (the
    smallest doc_id reachable over links, itself included) and kept (whether that is its own). Words are runs without ASCII white
    space, with A-Z taken as a-z. Shorter texts are one shingle; null texts and texts
    without words link with nothing. Repeated rows return repeatedly, and an empty table
    gives an empty result.

    Signatures are sorted in several orders, and texts next to each other with a long common
    prefix are candidates. Each is first compared with the text of its region that has most
    neighbours; then those still apart are compared with each other, in crowded regions by
    their differences from what most texts there share. Every link is confirmed on the whole sets. Two texts at
    the limit of 0.85 agree in the first two values of none of the orders about three times in a million.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = stored(_sets(docs, size), "sets")
    classes = sets.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    signatures = sets.where("signature is not null").select("set_key", "signature").dropDuplicates(["set_key"])
    regions = stored(_regions(signatures), "regions")

    central = regions.groupBy("set_key").agg(F.sum("near").alias("near"))
    heads = regions.drop("near").join(central, "set_key").groupBy("region").agg(F.max(F.struct("near", "set_key"))["set_key"].alias("hub"))
    placed = stored(regions.select("region", "set_key", "size").join(heads, "region"), "placed")
    pair = lambda a, b: [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]
    direct = stored(placed.where("set_key <> hub").select(*pair("set_key", "hub")).distinct(), "pairs")
    grouped = components(stored(confirmed(direct, classes, docs, size, percent), "links"))

    labelled = placed.join(grouped.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("label", F.coalesce("label", "set_key"))
    open_regions = labelled.groupBy("region").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("region")
    apart = stored(labelled.join(open_regions, "region"), "apart")
    crowded = apart.where(F.col("size") > CROWD).select("hub", "set_key", "label").distinct()
    around, beside = pairs_around_hubs(stored(crowded, "spokes"), classes, docs, size, percent)
    few = apart.where(F.col("size") <= CROWD).select("region", "set_key", "label")
    others = few.select("region", F.col("set_key").alias("k1"), F.col("label").alias("label1"))
    rest = few.join(others, "region").where("set_key < k1 and label <> label1").select(*pair("set_key", "k1")).union(beside).distinct()
    more = confirmed(stored(rest.join(direct, ["a", "b"], "left_anti"), "pairs"), classes, docs, size, percent)
    links = grouped.select(F.col("node").alias("u"), F.col("label").alias("v")).union(more).union(around)
    return grouped_rows(sets, classes, components(links)).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def distinct_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each group stays."""
    return near_duplicates(table(spark, folder, "documents"))
