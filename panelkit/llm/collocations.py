"""Words that stand together more often than their own frequencies explain."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm import words as W
from panelkit.llm.storage import stored, table

#: Phrases do not reach over these characters.
BREAKS = b".,;:!?\n\v\f\r"
#: Bytes of text counted together before rows leave a task.
TOGETHER = 8 << 20


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A number for each word and its language (never 0), whether the next word follows it in one piece, and its bytes."""
    data, offsets = W.text_buffers(batch.column(1))
    hashes, starts, ends, bounds = W.hash_words(data, offsets, b" \t" + BREAKS)
    langs, _, _, of = W.hash_words(*W.text_buffers(pa.array([f"<{v.encode().hex()}>" for v in batch.column(0).to_pylist()])), b"")
    numbers = W.mix(hashes + np.repeat(langs[of[:-1]], np.diff(bounds))) | np.uint64(1)
    breaks = np.zeros(256, bool)
    breaks[list(BREAKS)] = True
    follows = np.ones(len(numbers) + 1, bool)
    follows[np.searchsorted(starts, np.flatnonzero(breaks[data])) - 1] = False
    follows[bounds[1:] - 1] = False
    return numbers, follows[:-1], starts, ends


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in W.parts(whole, 1, TOGETHER):
            first, follows = _words(batch)[:2]
            second, third = np.zeros_like(first), np.zeros_like(first)
            second[:-1] = np.where(follows[:-1], first[1:], 0)
            third[:-2] = np.where(follows[:-2] & follows[1:-1], first[2:], 0)
            window = W.mix(first * np.uint64(3) + W.mix(second * np.uint64(5) + W.mix(third)))
            _, at, counts = np.unique(window, return_index=True, return_counts=True)
            # Windows with equal beginnings leave together, which compresses well on the way.
            order = np.argsort(first[at] >> np.uint64(32) << np.uint64(32) | second[at] >> np.uint64(32))
            at, counts = at[order], counts[order]
            yield pa.record_batch([*[pa.array(c[at].view(np.int64)) for c in (first, second, third)], pa.array(counts, pa.int64())], ["w1", "w2", "w3", "n"])


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in W.parts(whole, 1, TOGETHER):
            numbers, _, starts, ends = _words(batch)
            data, offsets = W.text_buffers(batch.column(1))
            numbers, at = np.unique(numbers, return_index=True)
            text = np.searchsorted(offsets, starts[at], "right") - 1
            spelt = [bytes(data[a:b]).lower().decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            yield pa.record_batch([pa.array(numbers.view(np.int64)), batch.column(0).take(pa.array(text)), pa.array(spelt, pa.string())], ["w", "lang", "word"])


def find_collocations(docs: DataFrame, least: int = 10, first: int = 2000) -> DataFrame:
    """Rank the phrases of two or three words of each language by how firmly their words belong together.

    ``docs`` needs text and lang (null: ``und``); other columns are ignored. Words are runs
    without blanks or tabs, A-Z taken as a-z, in pieces that end at punctuation and line
    breaks. Returns lang, rank, phrase, a (how often it occurs), l and r (how often the two parts
    at its weakest cut occur), n (words of the language) and score, a million times
    a * a / (l * r) rounded down. Phrases need ``least`` places. One that stands inside a longer phrase
    with at least half as many places is left out. Each language returns its ``first``
    phrases; equal scores go by a, then by phrase. Null and empty texts have no words,
    repeated rows count repeatedly, and an empty table gives an empty result.

    Only the longest windows are counted: each word with the two after it, padded at the end
    of a piece. Shorter phrases are sums over the windows that begin with them, so a rollup
    gives all counts. Before it, windows and word pairs that are too rare to be phrases are merged into
    those of their first words, so little is left to move. Words are told apart by 64-bit
    hashes; products are exact up to 10^16 places of a phrase.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    windows = docs.mapInArrow(_count_windows, "w1 long, w2 long, w3 long, n long")
    by_pair = Window.partitionBy("w1", "w2")
    kept = (
        windows.repartition("w1", "w2").groupBy("w1", "w2", "w3").agg(F.sum("n").alias("n"))
        .withColumn("pair", F.sum("n").over(by_pair))
        .select("w1", F.when(F.col("pair") >= least, F.col("w2")).otherwise(0).alias("w2"), F.when(F.col("n") >= least, F.col("w3")).otherwise(0).alias("w3"), "n")
    )
    counts = stored(
        kept.rollup("w1", "w2", "w3").agg(F.sum("n").alias("f"), F.grouping_id().alias("level"))
        .where("level = 3 or level = 1 and w2 <> 0 or level = 0 and w2 <> 0 and w3 <> 0"),
        "counts",
    )
    single = counts.where("level = 3").select("w1", "f")
    pairs = counts.where("level = 1").select("w1", "w2", "f")
    triples = counts.where("level = 0").select("w1", "w2", "w3", "f")

    spelling = docs.mapInArrow(_spell, "w long, lang string, word string").groupBy("w").agg(F.first("lang").alias("lang"), F.first("word").alias("word"))
    names = stored(spelling.join(single.withColumnRenamed("w1", "w"), "w"), "words")
    totals = names.groupBy("lang").agg(F.sum("f").alias("n"))

    word = lambda k: names.select(F.col("w").alias(f"w{k}"), F.col("word").alias(f"word{k}"), F.col("f").alias(f"f{k}"))
    pair = lambda a, b: pairs.select(F.col("w1").alias(f"w{a}"), F.col("w2").alias(f"w{b}"), F.col("f").alias(f"f{a}{b}"))
    score = lambda l, r: F.expr(f"(cast(a as decimal(16)) * cast(a as decimal(16)) * cast(1000000 as decimal(7))) div (cast({l} as decimal(19)) * cast({r} as decimal(19)))")
    cut = lambda k, l, r: F.struct(score(l, r).alias("score"), F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
    lang = names.select(F.col("w").alias("w1"), "lang")

    inside = triples.select(F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("part"), "f")
    longer = inside.groupBy(F.col("part.w1").alias("w1"), F.col("part.w2").alias("w2")).agg(F.max("f").alias("longer"))
    two = (
        pairs.withColumnRenamed("f", "a").join(longer, ["w1", "w2"], "left").where("longer is null or 100 * longer < 50 * a")
        .join(word(1), "w1").join(word(2), "w2")
        .select("w1", "a", F.concat_ws(" ", "word1", "word2").alias("phrase"), cut(1, "f1", "f2").alias("cut"))
    )
    three = (
        triples.withColumnRenamed("f", "a").join(pair(1, 2), ["w1", "w2"]).join(pair(2, 3), ["w2", "w3"])
        .join(word(1), "w1").join(word(2), "w2").join(word(3), "w3")
        .select("w1", "a", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), F.least(cut(1, "f1", "f23"), cut(2, "f12", "f3")).alias("cut"))
    )
    found = two.union(three).join(lang, "w1").select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= first)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return find_collocations(table(spark, folder, "documents"))
