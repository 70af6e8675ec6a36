"""Place documents in shards by weighted hash draws down a tree of regions, racks and shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import stored, table
from panelkit.llm.totals import running_total

#: region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def shard_tree(shards: int, racks: int = 2, per_rack: int = 4) -> Tree:
    """Equal shards in racks of ``per_rack`` and regions of ``racks`` racks.

    A shard that does not fill a region opens one of its own. So the tree for one shard
    more only gains a region, and no weight in the other regions changes.
    """
    tree: Tree = {}
    whole = shards - shards % (racks * per_rack)
    for shard in range(shards):
        region = f"region-{shard // (racks * per_rack)}" if shard < whole else f"single-{shard}"
        tree.setdefault(region, {}).setdefault(f"rack-{shard // per_rack}", {})[shard] = 1.0
    return tree


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _draw(key: str, path: str, weight: float) -> Column:
    """A number that is the greatest among siblings with a probability in proportion to ``weight``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return F.log(uniform) / F.lit(float(weight))


def _descend(key: str, node: dict | float, name: int | str, path: str) -> Column:
    """The shard reached from one node of the tree."""
    if not isinstance(node, dict):
        return F.lit(int(name))
    below = {n: f"{path}/{n}" for n in node}
    shards = [_descend(key, child, n, below[n]) for n, child in node.items()]
    if len(shards) == 1:
        return shards[0]
    draws = [_draw(key, below[n], _weight(child)) for n, child in node.items()]
    best = F.greatest(*[F.struct(d.alias("draw"), F.lit(k).alias("k")) for k, d in enumerate(draws)])["k"]
    if not any(isinstance(child, dict) for child in node.values()):
        return F.element_at(F.array(*shards), best + 1)
    chosen = F.when(best == 0, shards[0])
    for k, shard in enumerate(shards[1:], 1):
        chosen = chosen.when(best == k, shard)
    return chosen


def assign_shard(tree: Tree, key: str = "doc_id") -> Column:
    """The shard of a row, from its key and the tree alone.

    Each level draws a hash for every child and follows the greatest. A change of weight
    moves keys only into or out of the subtrees whose weights change.
    """
    return _descend(key, tree, "", "")


def sharded_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Every document with its shard, its place in the shard, and its shard if there were one more.

    The law is ``key``: the id and the number of shards decide. Sizes are UTF-8 bytes plus
    one; null texts count as empty. Repeated ids share a shard and get places of their own.
    """
    text = F.coalesce("text", F.lit(""))
    placed = stored(
        table(spark, folder, "documents").select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
            assign_shard(shard_tree(shards)).alias("shard"), assign_shard(shard_tree(shards + 1)).alias("grown_shard"),
            F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("place")), 54).alias("chunk"), F.lit(1).alias("one"),
        ),
        "placed",
    )
    counted = running_total(placed, ["shard"], "chunk", ["doc_id", "size", "text_crc32"], "one", "count")
    return counted.select("doc_id", "size", "text_crc32", "law", "shard", (F.col("count") - 1).alias("slot"), "grown_shard")


def add_shards(spark: SparkSession, docs: DataFrame, folder: str, shards: int = 16) -> DataFrame:
    """Add the shard of each document as column ``shard`` (in place of one it had)."""
    return docs.withColumn("shard", assign_shard(shard_tree(shards)))
