"""Merkle manifest of a document table: digest trees, proofs for single rows, and their check."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import stored, table
from panelkit.llm.totals import running_total

#: Consecutive nodes that share a parent.
RUN = 16
PATH = "array<struct<before: string, after: string>>"


class Manifest(NamedTuple):
    """Digest trees over the rows of a table: one for each source, and one over the sources.

    ``leaves``: tree (source key), rank, digest and the columns of the input. ``records``: for
    each height from 1, the digest of every node there with the digests of its children.
    ``sources``: tree, height and digest of each source's top node, and its ``path``: for each
    step down from the root, the digests before and after the way taken.
    """

    leaves: DataFrame
    records: list[DataFrame]
    sources: DataFrame
    root: str | None


def digest_fields(*values: Column) -> Column:
    """SHA-256 of values written with their lengths, so that no two rows are written alike."""
    texts = [v.cast("string") for v in values]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``, the place of a row in its tree from 0, without one task per tree."""
    ranges = rows.repartitionByRange("tree", *order).select("*", F.spark_partition_id().alias("range"), F.lit(1).alias("one"))
    return running_total(stored(ranges, "ranges"), ["tree"], "range", order, "one", "count").withColumn("rank", F.col("count") - 1).drop("range", "one", "count")


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees over nodes (tree, rank, digest): records by height, and top nodes (tree, height, digest)."""
    sizes = stored(nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("left")), "sizes")
    level = nodes.join(sizes, "tree").select("tree", F.col("rank").alias("place"), "digest", "left")
    most = sizes.agg(F.max("left")).first()[0] or 0
    records: list[DataFrame] = []
    tops = level.where("left = 1").select("tree", F.lit(0).alias("height"), "digest")
    while most > 1:
        runs = (
            level.where("left > 1").groupBy("tree", F.ceil(F.col("left") / RUN).alias("left"), F.floor(F.col("place") / RUN).alias("place"))
            .agg(F.sort_array(F.collect_list(F.struct(level["place"], "digest")))["digest"].alias("children"))
        )
        level = stored(runs.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "nodes")
        records.append(level.select("digest", "children").dropDuplicates(["digest"]))
        tops = tops.union(level.where("left = 1").select("tree", F.lit(len(records)).alias("height"), "digest"))
        most = -(-most // RUN)
    return records, tops


def _siblings(children: Column, digit: Column) -> Column:
    """The digests before and after one child."""
    before, after = F.slice(children, F.lit(1), digit), F.slice(children, digit + 2, F.lit(RUN))
    return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))


def _descend(records: list[DataFrame], tops: DataFrame, requests: DataFrame, to: int) -> DataFrame:
    """Follow requests (tree, rank) from the top nodes down to height ``to``: (tree, place, digest, path).

    The digits of a rank to base ``RUN`` name the child at each step. Requests that share a
    node go there as one row, and each step adds the siblings that were not chosen.
    """
    enter = lambda height: tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("place"), "digest", "path")
    here = enter(len(records)) if len(records) > to else enter(to)
    for height in range(len(records), to, -1):
        opened = here.join(records[height - 1], "digest").select("tree", "place", "path", "children", F.posexplode("children").alias("digit", "digest"))
        below = opened.select(
            "tree", (F.col("place") * RUN + F.col("digit")).alias("place"), "digest",
            F.concat("path", F.array(_siblings(F.col("children"), F.col("digit")))).alias("path"),
        )
        wanted = requests.select("tree", F.floor(F.col("rank") / RUN ** (height - 1)).alias("place")).distinct()
        here = below.join(wanted, ["tree", "place"], "left_semi").union(enter(height - 1))
    return here


def build_manifest(rows: DataFrame, source: str, order: str, digest: str) -> Manifest:
    """Build the digest trees of rows that have a digest of their own.

    Rows of a source are ordered by ``order`` and then by digest, sources by their UTF-8
    bytes with null first. Every 16 consecutive nodes get a parent until one is left; the top nodes of the
    sources are joined in the same way. Repeated rows are leaves of their own; an empty
    table has no root.
    """
    rows = stored(rows.select("*", F.concat(F.when(F.col(source).isNull(), "0").otherwise("1"), F.coalesce(source, F.lit(""))).alias("tree")), "digests")
    leaves = stored(_ranked(rows, [order, digest]), "leaves")
    records, tops = _grow(leaves.select("tree", "rank", F.col(digest).alias("digest")))
    tops = stored(tops, "tops")
    named = tops.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "height", "digest")
    places = stored(_ranked(named, ["source"]), "sources")
    above, root = _grow(places.select("tree", "rank", "digest"))
    ways = _descend(above, root.withColumn("path", F.array().cast(PATH)), places, 0)
    top = root.first()
    sources = places.join(ways.select(F.col("place").alias("rank"), "path"), "rank").select(F.col("source").alias("tree"), "height", "digest", "path")
    return Manifest(leaves, records, stored(sources, "sources"), top["digest"] if top else None)


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Add to each request (tree, rank and any other columns) its ``subroot`` and ``proof``.

    A proof lists, from the leaf up to the root, the digests before and after the way.
    """
    runs = _descend(manifest.records, manifest.sources, requests, 1)
    if manifest.records:
        runs = runs.join(manifest.records[0], "digest").select("tree", "place", "path", "children")
    else:
        runs = runs.select("tree", "place", "path", F.lit(None).cast("array<string>").alias("children"))
    lone = manifest.sources.where("height = 0").select("tree", F.lit(0).cast("long").alias("place"), "path", F.lit(None).cast("array<string>").alias("children"))
    found = requests.withColumn("place", F.floor(F.col("rank") / RUN)).join(runs.union(lone), ["tree", "place"])
    last = F.when(F.col("children").isNull(), F.array().cast(PATH)).otherwise(F.array(_siblings(F.col("children"), (F.col("rank") % RUN).cast("int"))))
    subroots = manifest.sources.select("tree", F.col("digest").alias("subroot"))
    return found.withColumn("proof", F.reverse(F.concat("path", last))).drop("place", "path", "children").join(subroots, "tree")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the manifest, a fifth of them after a change of case.

    Returns a row per document: doc_id, its leaf, subroot and root digests, a digest of its
    proof, the root that the document as presented leads to, and whether that is the real one.
    """
    docs = table(spark, folder, "documents")
    digest = lambda text: digest_fields(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    presented = F.when(changed, digest(F.translate("text", capitals, capitals.lower())))
    rows = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"), presented.alias("presented"))
    manifest = build_manifest(rows, "source", "doc_id", "leaf")
    proven = prove(manifest, manifest.leaves.select("tree", "rank", "doc_id", "leaf", F.coalesce("presented", "leaf").alias("presented")))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return proven.select(
        "doc_id", "leaf", "subroot", F.lit(manifest.root).cast("string").alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"), fold(F.col("presented"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
