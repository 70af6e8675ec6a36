"""Time lines of entities, one row per period: sparse counters widened, neighbours shifted, trailing means.

Rows arrive as they are exploded from one document per entity, so an entity's rows follow each
other within a task. They are worked on in Arrow batches, which needs no shuffle and no sort of wide rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from panelkit.operators._shipping import ship_by_value

ship_by_value(__name__)


def _whole_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows, cut only where a new entity begins (rows with ``_first``)."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        starts = np.flatnonzero(table["_first"].to_numpy())
        if len(starts) and starts[-1]:
            yield table.slice(0, starts[-1])
            table = table.slice(starts[-1])
        held = table
    if held is not None and len(held):
        yield held


def _numbers(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values with 0 for null, and where there is a value."""
    return np.asarray(pc.fill_null(column, 0.0)), np.asarray(pc.is_valid(column))


def _shifted(values: np.ndarray, valid: np.ndarray, same: np.ndarray, by: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's value ``by`` rows before it (after it, if negative), where ``same`` says that row is of the same entity."""
    return np.roll(values, by, axis=-1), np.roll(valid, by, axis=-1) & same


def _trailing_mean(values: np.ndarray, valid: np.ndarray, place: np.ndarray, back: range) -> tuple[np.ndarray, np.ndarray]:
    """Null-skipping mean over the rows ``back`` before each row, added up from the oldest."""
    total, n = np.zeros(values.shape), np.zeros(values.shape)
    for k in reversed(back):
        v, there = _shifted(values, valid, place >= k, k)
        total += np.where(there, v, 0.0)
        n += there
    return total / np.maximum(n, 1), n > 0


def _counters(scouts: pa.Array, entity: np.ndarray, weights: np.ndarray, codes: list[str]) -> np.ndarray:
    """Weighted counts as one line per code; 0 where a map lacks the code or its count. Of a repeated code the last count stands."""
    out = np.zeros((len(codes), len(scouts)))
    offsets = scouts.offsets.to_numpy()
    span = slice(offsets[0], offsets[-1])
    code = pc.fill_null(pc.index_in(scouts.keys[span], value_set=pa.array(codes, pa.string())), -1).to_numpy()
    count, counted = _numbers(scouts.items[span])
    row = np.repeat(np.arange(len(scouts)), np.diff(offsets))
    known = code >= 0
    code, row = code[known], row[known]
    out[code, row] = np.where(counted[known], count[known] * weights[entity[row], code], 0.0)
    return out


def with_timelines(rows: DataFrame, codes: list[str], trailing_rows: int, columns: list[str]) -> DataFrame:
    """Widen counters and add the neighbouring values and trailing means of every row.

    ``rows`` has period, played (null only on forecast rows), points, price_prev, mpv_prev, ``scouts``
    (counts by code), ``_first`` (true on an entity's first row) and, on that row, ``_weights`` (one per
    code; null: all 1). ``columns`` are those to return, in order: any of ``rows`` and the new points_prev,
    price, mpv, ``scout_<code>``, and ``<column>_mean``: of points and counters over up to ``trailing_rows``
    earlier rows, of the opening price and mpv over as many rows up to this one.
    """
    given_types = {f.name: f for f in rows.schema.fields}
    # The task returns the final columns, since a later projection of so many would run uncompiled.
    schema = T.StructType([given_types.get(c, T.StructField(c, T.DoubleType())) for c in columns])
    means_wanted = any(c.endswith("_mean") for c in columns)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_entities(batches):
            first = table["_first"].to_numpy()
            entity = np.cumsum(first) - 1
            weights = np.ones((entity[-1] + 1, len(codes)))
            given = pc.is_valid(table["_weights"]).to_numpy()
            weights[entity[given]] = pc.list_flatten(table["_weights"]).to_numpy().reshape(-1, len(codes))
            order = np.lexsort((table["period"].to_numpy(), entity))
            table = table.take(pa.array(order)).combine_chunks()
            at = np.arange(len(table))
            place = at - np.maximum.accumulate(np.where(first, at, 0))
            followed = np.append(~first[1:], False)

            points, price, mpv = (_numbers(table[c]) for c in ("points", "price_prev", "mpv_prev"))
            listed = pc.is_valid(table["played"]).to_numpy()
            counters = _counters(table["scouts"].chunk(0), entity, weights, codes)
            new = {"points_prev": _shifted(*points, place >= 1, 1), "price": _shifted(*price, followed, -1),
                   "mpv": _shifted(*mpv, followed, -1), **{f"scout_{c}": (line, listed) for c, line in zip(codes, counters)}}
            if means_wanted:
                lines = np.vstack([points[0], counters])
                there = np.vstack([points[1], np.broadcast_to(listed, counters.shape)])
                means = zip(*_trailing_mean(lines, there, place, range(1, trailing_rows + 1)))
                new |= {f"{c}_mean": mean for c, mean in zip(["points", *[f"scout_{c}" for c in codes]], means)}
                new |= {f"{c}_mean": _trailing_mean(*v, place, range(trailing_rows)) for c, v in (("price", price), ("mpv", mpv))}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[c][0], mask=~new[c][1]) if c in new else table[c].chunk(0) for c in columns], names=columns)

    return rows.mapInArrow(work, schema)
