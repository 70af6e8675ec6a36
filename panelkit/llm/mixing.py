"""Mix sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.storage import keyed, stored, table
from panelkit.llm.totals import running_total

WORD = r"[^ \t-\r]+"
#: Ranges of virtual time up to the expected end of the mix.
SLOTS = 8192


def source_targets(sizes: DataFrame, weights: tuple[int, ...], repeats: int) -> DataFrame:
    """Words wanted of each source: (source, source_size, weight, target, level).

    The words of all documents are shared out by weight. No source gives more than
    ``repeats`` times its size; what it can not give goes to the others by weight.
    ``level`` is the number of words for each unit of weight at which that is reached.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_need = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    earlier, everything = by_need.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    rows = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * repeats)
        .withColumn("fair", (F.sum("source_size").over(everything) - before("most")) / (F.sum("weight").over(everything) - before("weight")))
    )
    level = F.max(F.when(F.col("fair") <= F.col("most") / F.col("weight"), F.col("fair"))).over(everything)
    return rows.withColumn("level", level).select(
        "source", "source_size", "weight", F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")).alias("target"), "level"
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), repeats: int = 3) -> DataFrame:
    """Choose documents so that sources reach their target shares of the words.

    ``docs`` needs doc_id, text and source; other columns are ignored. Sources in order of
    their names (null last, as a source of its own) take the ``weights`` in turn. The budget
    is the number of words of all documents. Returns a row per input row: doc_id, size
    (words; 0 for null and empty texts), source_size, target, taken (words the mix takes),
    source, copies (times the document is taken, 0 to ``repeats``) and finish (virtual time
    of the first copy). Equal input gives equal results; repeated rows are documents of
    their own, and an empty table gives an empty result.

    Each source is a queue of its documents in hashed order, repeated. A copy's virtual
    finish time is the number of words its queue has given up to it, divided by the weight.
    Copies are ordered by that time over all sources and taken until the budget is met.
    """
    sizes = stored(
        docs.select(
            F.col("doc_id").cast("long"), F.col("source").cast("string"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("draw", F.xxhash64("doc_id", "size")),
        "sizes",
    )
    targets = stored(source_targets(sizes, weights, repeats), "targets")
    queued = sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    queued = queued.withColumn("queue", F.coalesce("source", F.lit(""))).withColumn("unnamed", F.col("source").isNull())
    queued = queued.withColumn("chunk", F.shiftrightunsigned("draw", 52))
    served = stored(
        running_total(queued, ["queue", "unnamed"], "chunk", ["draw", "doc_id"], "size", "served").drop("queue", "unnamed", "chunk"), "served"
    )

    finish = lambda copy: (F.col("served") + copy * F.col("source_size")) / F.col("weight")
    place = lambda copy: F.struct(finish(copy).alias("finish"), copy.cast("int").alias("copy"), "draw", "doc_id", "source")
    copies = served.select("size", "level", F.explode(F.array(*[place(F.lit(k)) for k in range(repeats)])).alias("place")).where("size > 0")
    copies = copies.withColumn("slot", F.least(F.floor(F.col("place.finish") / F.col("level") * SLOTS), F.lit(2 * SLOTS)))
    budget = served.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    before = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = copies.groupBy("slot").agg(F.sum("size").alias("words")).withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    last = slots.where(F.col("before") < budget).orderBy(F.desc("slot")).first()
    taken = F.lit(0)
    if last:
        # Earlier slots are taken whole and later ones not at all: only this one needs its order.
        inside = Window.partitionBy("slot").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
        end = (
            copies.where(F.col("slot") == last["slot"]).withColumn("total", F.sum("size").over(inside) + last["before"])
            .where(F.col("total") <= budget).agg(F.max("place")).first()[0]
        )
        if end:
            limit = F.struct(*[F.lit(v).cast(t).alias(n) for n, v, t in zip(end.__fields__, end, ("double", "int", "long", "long", "string"), strict=True)])
            chosen = lambda copy: place(copy) <= limit
        else:
            chosen = lambda copy: F.floor(finish(copy) / F.col("level") * SLOTS) < last["slot"]
        taken = sum((chosen(F.lit(k)).cast("int") for k in range(repeats)), F.lit(0))
    return served.withColumn("copies", F.when(F.col("size") > 0, taken).otherwise(1)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies", finish(F.lit(0)).alias("finish")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return mix_sources(table(spark, folder, "documents"))


def apply_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents as the mix asks.

    Documents with null or repeated ids are mixed like all others; those without words stay
    once. An empty table stays empty, and all columns are kept.
    """
    rows, key = keyed(docs)
    copies = mix_sources(rows.select(F.col(key).alias("doc_id"), "text", "source")).groupBy(F.col("doc_id").alias(key)).agg(F.max("copies").alias(f"{key}_copies"))
    mixed = rows.join(copies.where(F.col(f"{key}_copies") > 0), key)
    return mixed.withColumn(key, F.explode(F.sequence(F.lit(1), f"{key}_copies"))).select(*docs.columns)
