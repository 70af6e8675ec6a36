"""Per-entity time-series windows. Frames count rows, not periods."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def entity_window(keys: list[str], order: str = "period") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def trailing_mean(c: str, w: WindowSpec, rows: int, inclusive: bool) -> Column:
    """Null-skipping mean of up to ``rows`` rows before this one (``inclusive``: this row and
    ``rows - 1`` before it). Null when no value is present in the frame."""
    frame = w.rowsBetween(-(rows - 1), 0) if inclusive else w.rowsBetween(-rows, -1)
    return F.avg(F.col(c)).over(frame)
