"""Find benchmark passages in documents: look up a few rare shingles of each item, then exact similarity."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import words as W
from panelkit.llm.storage import stored, table

SHINGLE = 5
ITEMS_PER_PASS = 20_000
CHUNK = 1 << 20


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, _, _, bounds = W.hash_words(*W.text_buffers(pc.utf8_lower(texts)), W.SYMBOLS)
    return words, bounds


class Passage(NamedTuple):
    item_id: int | None
    size: int
    shingles: np.ndarray
    weights: np.ndarray
    #: Where each shingle first stands in the item.
    offsets: np.ndarray

    @property
    def reach(self) -> int:
        """Words of a place in a text that is compared with the item: a fifth more than the item has."""
        return self.size + 2 * (self.size // 10)


class PassageIndex:
    """Benchmark items by so many of their shingles that no place of similarity ``least`` can lack them all."""

    def __init__(self, items: list[tuple[int | None, str | None]], least: float, shared: pa.Table | None = None):
        """``shared`` has the item counts of shingles when these are only a part of all items."""
        self.least = least
        words, bounds = _words(pa.array([text for _, text in items], pa.string()))
        own = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        sets = [np.unique(W.shingles(w, min(SHINGLE, len(w))), return_index=True) if len(w) else (w, w) for w in own]
        every, spread = np.unique(np.concatenate([s for s, _ in sets]), return_counts=True) if sets else (words, words)
        if shared is not None:
            spread[np.searchsorted(every, shared["shingle"].to_numpy().view(np.uint64))] = shared["n"].to_numpy()
        self.passages: list[Passage] = []
        keys: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for (item_id, _), w, (tokens, offsets) in zip(items, own, sets, strict=True):
            if not len(w):
                continue
            # A shingle that many items have says little about any of them.
            weights = 1.0 / spread[np.searchsorted(every, tokens)]
            order = np.argsort(-weights, kind="stable")
            rest = weights.sum() - np.cumsum(weights[order])
            # Without the first ones, the rest weighs too little to reach the similarity.
            needed = order[: 1 + np.count_nonzero(rest >= (least - 1e-9) * weights.sum())]
            keys.setdefault(min(SHINGLE, len(w)), []).append((tokens[needed], np.full(len(needed), len(self.passages))))
            self.passages.append(Passage(item_id, len(w), tokens, weights, offsets))
        self.widths = {}
        for width, rows in keys.items():
            tokens, numbers = (np.concatenate(x) for x in zip(*rows, strict=True))
            order = np.argsort(tokens, kind="stable")
            shift = np.uint64(64 - min(22, 6 + len(tokens).bit_length()))
            marks = np.zeros(1 << (64 - int(shift)), bool)
            marks[tokens >> shift] = True
            self.widths[width] = (tokens[order], numbers[order], marks, shift)

    def near(self, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """All (first word, passage) pairs where an indexed shingle of ``width`` words stands."""
        tokens, numbers, marks, shift = self.widths[width]
        runs = W.shingles(words, width)
        at = np.flatnonzero(marks[runs >> shift])
        low, high = (np.searchsorted(tokens, runs[at], side) for side in ("left", "right"))
        n = high - low
        return np.repeat(at, n), numbers[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]

    def compare(self, words: np.ndarray, passage: Passage) -> tuple[float, int] | None:
        """Similarity and first word of the best place among ``words``, if it is similar enough."""
        width = min(SHINGLE, passage.size)
        runs = W.shingles(words, width)
        which = np.minimum(np.searchsorted(passage.shingles, runs), len(passage.shingles) - 1)
        at = np.flatnonzero(passage.shingles[which] == runs)
        which, total = which[at], passage.weights.sum()
        if passage.weights[np.unique(which)].sum() < (self.least - 1e-9) * total:
            return None
        places, tokens, weights = at.tolist(), which.tolist(), passage.weights.tolist()
        held: dict[int, int] = {}
        first, weight, best, found = 0, 0.0, 0.0, (0, 0)
        for last, token in enumerate(tokens):
            held[token] = held.get(token, 0) + 1
            weight += weights[token] if held[token] == 1 else 0.0
            while places[last] + width - places[first] > passage.reach or held[tokens[first]] > 1:
                held[tokens[first]] -= 1
                weight -= weights[tokens[first]] if not held[tokens[first]] else 0.0
                first += 1
            if weight > best + 1e-9:
                best, found = weight, (first, last + 1)
        first, last = found
        score = round(float(passage.weights[np.unique(which[first:last])].sum() / total), 12)
        return (score, places[first] - int(passage.offsets[tokens[first]])) if score >= self.least else None

    def search(self, words: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], tuple[float, int]]:
        """Best similarity and first word of each (text, passage) found among texts given by word bounds."""
        best: dict[tuple[int, int], tuple[float, int]] = {}
        reach = np.array([p.reach for p in self.passages])
        for width in self.widths:
            for low in range(0, len(words) - width + 1, CHUNK):
                at, numbers = self.near(words[low : low + CHUNK + width - 1], width)
                at = at + low
                rows = np.searchsorted(bounds, at, "right") - 1
                inside = at + width <= bounds[rows + 1]
                at, numbers, rows = at[inside], numbers[inside], rows[inside]
                order = np.lexsort((at, numbers, rows))
                at, numbers, rows = at[order], numbers[order], rows[order]
                # Shingles close to each other share one comparison, over all places that hold one of them.
                apart = np.ones(len(at) + 1, bool)
                apart[1:-1] = (np.diff(rows) != 0) | (np.diff(numbers) != 0) | (np.diff(at) > reach[numbers[1:]])
                edges = np.flatnonzero(apart)
                begin, end = edges[:-1], edges[1:] - 1
                around = reach[numbers[begin]]
                starts = np.maximum(bounds[rows[begin]], at[begin] + width - around)
                ends = np.minimum(bounds[rows[begin] + 1], at[end] + around)
                for row, number, start, stop in zip(*(x.tolist() for x in (rows[begin], numbers[begin], starts, ends)), strict=True):
                    hit = self.compare(words[start:stop], self.passages[number])
                    if hit and hit[0] > best.get((row, number), (0.0, 0))[0]:
                        best[row, number] = (hit[0], max(0, start + hit[1] - int(bounds[row])))
        return best


def _shared_shingles(items: DataFrame) -> DataFrame:
    """For each part of the items, those of its shingles that several items of any part hold, and how many do."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(W.shingle_sets(pc.utf8_lower(batch.column(1)), SHINGLE, W.SYMBOLS))
            parts = np.repeat(batch.column(0).to_numpy(), [len(s) for s in sets])
            tokens = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
            yield pa.record_batch([pa.array(parts, pa.int64()), pa.array(tokens)], ["part", "shingle"])

    own = items.select("part", "text").mapInArrow(split, "part long, shingle long")
    return own.distinct().join(own.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "shingle")


def _indexes(benchmark: DataFrame, least: float) -> Iterator[PassageIndex]:
    """Indexes that together hold all items, each of a bounded number."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    passes = 1 + items.count() // ITEMS_PER_PASS
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)))
    shared = stored(_shared_shingles(items), "shared-shingles") if passes > 1 else None
    for k in range(passes):
        part = items.where(F.col("part") == k).drop("part").collect()
        counts = shared.where(F.col("part") == k).toArrow() if shared is not None else None
        yield PassageIndex(sorted((tuple(r) for r in part), key=lambda r: (r[0] is None, r)), least, counts)


def find_passages(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """Find the benchmark items that documents contain.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. Words are runs of letters and digits in lower case, so punctuation and case do
    not hide a passage. Returns a row per document and item found: doc_id,
    item_id, similarity (share of the item's weighted five-word shingles that the best place
    holds, ``least`` or more) and first_word. A place has as many words as the item and a fifth more. Null and empty texts on either side match
    nothing, an item of fewer than five words matches as one sequence, repeated rows return
    repeatedly, and empty tables give an empty result.

    Each item is looked up by its rarest shingles, so many that the others alone stay below
    ``least``: no similar place is missed. A large benchmark is worked through
    in passes of about ``ITEMS_PER_PASS`` items, so the index in each task stays small.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = []
    for index in _indexes(benchmark, least):

        def search(batches: Iterator[pa.RecordBatch], index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).to_pylist()
                words, bounds = _words(batch.column(1))
                rows = [(ids[r], index.passages[p].item_id, *hit) for (r, p), hit in sorted(index.search(words, bounds).items())]
                yield pa.record_batch(
                    [pa.array([r[c] for r in rows], kind) for c, kind in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                    ["doc_id", "item_id", "similarity", "first_word"],
                )

        found.append(docs.mapInArrow(search, "doc_id long, item_id long, similarity double, first_word long"))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain a benchmark item.

    Each row is judged by its own text, so null and repeated ids need no care. An empty
    table stays empty, and all columns are kept.
    """
    text, schema = docs.columns.index("text"), docs.schema
    for index in _indexes(table(spark, folder, "benchmark"), 0.8):

        def clean(batches: Iterator[pa.RecordBatch], index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaked = {row for row, _ in index.search(*_words(batch.column(text)))}
                yield batch.filter(pa.array([row not in leaked for row in range(len(batch))], pa.bool_()))

        docs = docs.mapInArrow(clean, schema)
    return docs
