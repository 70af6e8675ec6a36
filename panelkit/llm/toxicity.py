"""Score texts for toxicity with a recurrent network over word and character inputs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import words as W
from panelkit.llm.gru import BidirectionalGru
from panelkit.llm.storage import table

#: Words in a window, and from one window to the next.
WINDOW, STEP = 96, 64
#: Lengths in bytes of the word beginnings that are character inputs.
BEGINNINGS = (4, 5, 6, 7, 8, 10)
BUCKETS = 1 << 17
#: Windows scored at a time.
TOGETHER = 1024


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its beginnings (columns; 0 where it is shorter), and the words of each text."""
    data, offsets = W.text_buffers(pc.utf8_lower(texts))
    words, starts, ends, bounds = W.hash_words(data, offsets, W.SYMBOLS)
    out = np.zeros((len(words), 1 + len(BEGINNINGS)), np.int32)
    out[:, 0] = words % np.uint64(BUCKETS - 1) + np.uint64(1)
    so_far, lengths = np.zeros(len(words), np.uint64), ends - starts
    for k in range(max(BEGINNINGS)):
        so_far = so_far * np.uint64(0x9E3779B97F4A7C15) + data[np.minimum(starts + k, max(len(data) - 1, 0))] + np.uint64(1)
        if k + 1 in BEGINNINGS:
            out[:, 1 + BEGINNINGS.index(k + 1)] = np.where(lengths > k, W.mix(so_far) % np.uint64(BUCKETS - 1) + np.uint64(1), 0)
    return out, bounds


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and text of every window. They overlap and together hold all words."""
    sizes = np.diff(bounds)
    count = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STEP)), 0)
    text = np.repeat(np.arange(len(sizes)), count)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STEP
    return bounds[text] + start, np.minimum(WINDOW, sizes[text] - start), text


class ToxicityModel:
    """Learns from labelled texts and scores others.

    The inputs of a word are how much more often the word, and each of its beginnings,
    occurs in toxic texts than in others. Every window gets a score from the network; the
    highest and the mean score of a text's windows give its own.
    """

    def __init__(self, texts: pa.Array, labels: np.ndarray, clean_weight: float, steps: int = 240, seed: int = 3):
        features, bounds = _features(texts)
        text = np.repeat(np.arange(len(labels)), np.diff(bounds))
        self.counts = np.zeros((2, features.shape[1], BUCKETS), np.float32)
        self.totals = np.bincount(labels, minlength=2).astype(np.float32)
        for c in range(features.shape[1]):
            pairs = np.unique(text * np.int64(BUCKETS) + features[:, c])
            np.add.at(self.counts, (labels[pairs // BUCKETS], c, pairs % BUCKETS), 1)
        self.evidence = self._odds(self.counts[1], self.counts[0], *self.totals[::-1])
        self.evidence[:, 0] = 0
        # A text that is learnt from must not be evidence for itself.
        y = labels[text].astype(np.float32)
        own = np.zeros(features.shape, np.float32)
        for c in range(features.shape[1]):
            f = features[:, c]
            odds = self._odds(self.counts[1, c][f] - y, self.counts[0, c][f] - (1 - y), self.totals[1] - y, self.totals[0] - (1 - y))
            own[:, c] = np.where(f == 0, 0, odds)
        del features, text, y
        starts, lengths, place = _windows(bounds)
        self.network = BidirectionalGru(own.shape[1], 8, seed)
        self.base = float(self.totals[1] / max(1.0, self.totals[1] + clean_weight * self.totals[0]))
        self.weights = np.array([np.log((self.base + 1e-6) / (1 - self.base + 1e-6)), 0, 0])
        if len(starts) == 0 or not self.totals.all():
            return
        rng = np.random.default_rng(seed)
        sides = [np.flatnonzero(labels[place] == k) for k in (0, 1)]

        def batches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            for _ in range(steps):
                pick = np.concatenate([rng.choice(side, 128) for side in sides])
                yield *self._inputs(own, starts[pick], lengths[pick]), labels[place[pick]]

        self.network.fit(batches())
        best, mean, some = self._pooled(self._score(own, starts, lengths), place, len(labels))
        x = np.stack([np.ones(len(best)), best, mean], axis=1)[some]
        weight = np.where(labels[some] == 1, 1.0, clean_weight)
        for _ in range(25):  # logistic regression by Newton's method
            p = 1 / (1 + np.exp(-x @ self.weights))
            bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(3)
            self.weights = self.weights - np.clip(np.linalg.solve(bend, x.T @ (weight * (p - labels[some])) + 0.5 * self.weights), -2, 2)
        del self.counts

    @staticmethod
    def _odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
        return np.clip(np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1)), -4, 4) * np.minimum(1, (toxic + clean) / 4)

    @staticmethod
    def _inputs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        step = np.arange(WINDOW)[:, None]
        mask = step < lengths
        return np.where(mask[:, :, None], values[np.where(mask, starts + step, 0)], np.float32(0)), mask

    def _score(self, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        parts = [slice(low, low + TOGETHER) for low in range(0, len(starts), TOGETHER)]
        return np.concatenate([self.network.logits(*self._inputs(values, starts[p], lengths[p])) for p in parts] or [np.zeros(0)])

    @staticmethod
    def _pooled(scores: np.ndarray, place: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        best = np.full(n, -np.inf)
        np.maximum.at(best, place, scores)
        count = np.bincount(place, minlength=n)
        return np.where(count > 0, best, 0), np.bincount(place, scores, n) / np.maximum(count, 1), count > 0

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Score of each text, 0 to 1. Texts without words get the share of toxic texts."""
        features, bounds = _features(texts)
        values = np.empty(features.shape, np.float32)
        for c in range(features.shape[1]):
            values[:, c] = self.evidence[c][features[:, c]]
        starts, lengths, place = _windows(bounds)
        best, mean, some = self._pooled(self._score(values, starts, lengths), place, len(texts))
        score = 1 / (1 + np.exp(-np.clip(self.weights[0] + self.weights[1] * best + self.weights[2] * mean, -30, 30)))
        return np.where(some, score, self.base)


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, of which no label is learnt."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = 1800, longest: int = 40_000) -> ToxicityModel:
    """Fit the model on up to ``most`` toxic and ``most`` other labelled texts.

    Only texts of up to ``longest`` characters are learnt from, so the sample has a bounded
    size. It is the same on every run. Clean texts weigh as much as their share of all labels asks.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("toxic in (0, 1) and doc_id is not null").where(~held_out(F.col("doc_id")))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    drawn = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for k in (0, 1)]
    wanted = F.broadcast(drawn[0].union(drawn[1]))
    rows = (
        docs.select(F.col("doc_id").cast("long"), "text").where(F.length("text").between(1, longest))
        .join(wanted, "doc_id").select("text", "toxic").dropDuplicates(["text"]).orderBy(F.xxhash64("text")).toArrow()
    )
    y = rows["toxic"].to_numpy().astype(np.int64)
    weight = (counts.get(0, 0) / max(1, (y == 0).sum())) / (counts.get(1, 0) / max(1, (y == 1).sum()) or 1)
    return ToxicityModel(rows["text"].combine_chunks(), y, weight)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: (doc_id, score).

    ``docs`` needs doc_id and text; other columns are ignored. Null and empty texts get the
    share of toxic texts as their score. Repeated rows return repeatedly, and an empty table
    gives an empty result.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in W.parts(whole, 1):
                yield pa.record_batch([batch.column(0), pa.array(model.predict(batch.column(1)), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(read, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of the ids."""
    docs = table(spark, folder, "documents")
    scores = score_toxicity(docs, learn_toxicity(docs, table(spark, folder, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that score 0.5 or more.

    Each row is judged by its own text, so null and repeated ids need no care. An empty
    table stays empty, and all columns are kept.
    """
    model, text = learn_toxicity(docs, table(spark, folder, "labels")), docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in W.parts(whole, text):
                yield batch.filter(pa.array(model.predict(batch.column(text)) < 0.5))

    return docs.mapInArrow(clean, docs.schema)
