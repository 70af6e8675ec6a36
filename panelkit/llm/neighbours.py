"""Approximate nearest neighbours along shifted space-filling curves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.storage import stored, table
from panelkit.llm.words import mix

BITS = 12


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions along a Hilbert curve of integer points (rows) with ``bits`` bits in each dimension."""
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    for k in range(bits - 1, 0, -1):  # undo the turns of the curve, from large cells to small ones
        low = (1 << k) - 1
        for i in range(n):
            turned = (x[i] >> k) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for k in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> k) & 1 == 1, (1 << k) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for k in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> k) & 1)
    return key


class Curves:
    """Several Hilbert curves, each over its own random projection and shift of unit vectors."""

    def __init__(self, width: int, curves: int, dims: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.axes = [np.linalg.qr(rng.normal(size=(width, min(dims, width))))[0] * np.sqrt(width) for _ in range(curves)]
        self.shifts = [rng.uniform(-0.5, 0.5, min(dims, width)) for _ in range(curves)]

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Key on each curve (columns).

        A fraction from the vector's bits spreads the vectors of one cell, on each curve in another
        order, so that those far apart on one curve meet on the next.
        """
        own = np.zeros(len(vectors), np.uint64)
        for column in np.ascontiguousarray(vectors.T + 0.0).view(np.uint64):
            own = mix(own + column)
        keys = []
        for axes, shift in zip(self.axes, self.shifts, strict=True):
            own = mix(own + np.uint64(1))
            spread = (own >> np.uint64(48)).astype(float) / 65536
            # Projections of unit vectors are close to normal: its distribution function evens out the cells.
            even = 1 / (1 + np.exp(-1.702 * (vectors @ axes + shift)))
            keys.append(hilbert_keys(np.minimum(even * (1 << BITS), (1 << BITS) - 1).astype(np.int64)) + spread)
        return np.stack(keys, axis=1)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros((0, 1))
    points = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # Scaling by powers of two changes no cosine, and keeps squares of extreme lengths finite.
    return np.ldexp(points, -np.frexp(np.abs(points).max(axis=1))[1][:, None])


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def nearest(vectors: DataFrame, queries: str, k: int = 5, curves: int = 8, dims: int = 3, ranges: int = 48, reach: int = 4) -> DataFrame:
    """Find the ``k`` rows with the largest cosine to each query row.

    ``vectors`` needs vec_id and embedding; ``queries`` is a condition on vec_id. Other
    columns are ignored. Returns query_id, rank (from 1), vec_id and score, nearest first
    and ties to the smaller vec_id; a query never finds its own id. Vectors that are null,
    empty, zero, of another length than most, or hold null or non-finite values take no part.
    Rows that repeat an id count as one candidate, and an empty table gives an empty result.

    Each curve is cut into ``ranges`` of equal size, fewer where they would hold under 64 vectors. A query looks at its own range and at
    ``reach`` neighbours on either side on every curve, and the best of all are merged.
    Evenly spread vectors in many dimensions have no close neighbours, so finding the
    nearest takes the wide windows set here; clustered vectors need far less. Equal vectors
    are searched and found as one, which stands for its ``k`` + 1 smallest ids (no others can
    be an answer), so a vector that many rows share takes no more room than any other.
    """
    embedding = F.col("embedding")
    usable = (
        vectors.select(F.col("vec_id").cast("long"), embedding.cast("array<double>"))
        .where("vec_id is not null and size(embedding) > 0")
        .where(~F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(embedding, lambda x: x != 0))
    )
    common = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = common["n"] if common else 1
    index = Curves(width, curves, dims)

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column(0))
            keys = index.keys(points / _lengths(points)[:, None]) if len(batch) else []
            yield pa.record_batch([*batch.columns, pa.array(list(keys), pa.list_(pa.float64()))], [*batch.schema.names, "curve_keys"])

    usable = usable.where(F.size("embedding") == width)
    same = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = usable.withColumn("_copy", F.dense_rank().over(same)).where(F.col("_copy") <= k + 1).groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
    keyed = stored(distinct.mapInArrow(add_keys, "embedding array<double>, ids array<long>, curve_keys array<double>"), "keyed")
    total = keyed.count()
    if not total:
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    asking = usable.where(queries).select(F.col("vec_id").alias("query_id"), "embedding")
    sought = asking.select("embedding").distinct().mapInArrow(add_keys, "embedding array<double>, curve_keys array<double>")
    sought = stored(sought.withColumn("search", F.monotonically_increasing_id()), "sought")
    ranges = max(2, min(ranges, total // 64))
    cuts = [b / ranges for b in range(1, ranges)]
    edges = keyed.agg(*[F.percentile_approx(F.col("curve_keys")[c], cuts, 10_000) for c in range(curves)]).first()
    # Ranges are dealt out in pieces, so that no task holds more than some ten thousand vectors.
    pieces = 1 + total // (ranges * 20_000)

    def on_curves(rows: DataFrame, reach: int, name: str) -> DataFrame:
        places = []
        for c in range(curves):
            key, first = F.col("curve_keys")[c], c * ranges
            own = F.size(F.filter(F.array(*[F.lit(e) for e in edges[c]]), key.__gt__)) + first
            places.append(F.sequence(F.greatest(own - reach, F.lit(first)), F.least(own + reach, F.lit(first + ranges - 1))))
        return rows.select(F.explode(F.concat(*places)).alias("range"), name, "embedding")

    piece = F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(pieces)).alias("piece")
    candidates = on_curves(keyed, 0, "ids").select("*", piece)
    asked = on_curves(sought, reach, "search").select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(pieces - 1).cast("long"))).alias("piece"))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            copies = right["ids"].combine_chunks()
            starts, ids = copies.offsets.to_numpy(), copies.values.to_numpy()
            order = np.argsort(ids[starts[:-1]], kind="stable")
            points, begin, end = _matrix(right["embedding"])[order], starts[:-1][order], starts[1:][order]
            lengths, searches, vectors = _lengths(points), left["search"].to_numpy(), _matrix(left["embedding"])
            most = min(2 * (k + 1), len(points))
            for low in range(0, len(vectors), 256):
                part = vectors[low : low + 256]
                top = np.argpartition(-(part @ points.T / lengths), most - 1, axis=1)[:, :most]
                for search, vector, picks in zip(searches[low : low + 256].tolist(), part, top, strict=True):
                    picks = np.sort(picks)
                    exact = (points[picks] * vector).sum(axis=1) / (lengths[picks] * np.sqrt((vector * vector).sum()))
                    answers: dict[int, float] = {}
                    for i in np.argsort(-exact, kind="stable"):
                        if len(answers) > k:
                            break
                        for vec_id in ids[begin[picks[i]] : end[picks[i]]].tolist():
                            answers.setdefault(vec_id, float(exact[i]))
                    found += [(search, vec_id, score) for vec_id, score in answers.items()]
        return pa.table({n: pa.array([r[i] for r in found], t) for i, (n, t) in enumerate((("search", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())))})

    def first(rows: DataFrame, by: str, n: int) -> DataFrame:
        order = Window.partitionBy(by).orderBy(F.desc("score"), "vec_id")
        return rows.groupBy(by, "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    found = asked.groupBy("range", "piece").cogroup(candidates.groupBy("range", "piece")).applyInArrow(best, "search long, vec_id long, score double")
    # One more than asked for, since each row that shares the vector leaves out itself.
    answers = first(found, "search", k + 1).drop("rank").join(sought.select("search", "embedding"), "search")
    return first(asking.join(answers, "embedding").where("query_id != vec_id"), "query_id", k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest(table(spark, folder, "embeddings"), "vec_id % 50 = 0")
