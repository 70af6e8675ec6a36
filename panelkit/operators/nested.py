"""Operators on nested payload data: id-keyed maps, record arrays and counter maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_to_rows(df: DataFrame, keep: list[str], map_col: str, fields: dict[str, str]) -> DataFrame:
    """Id-keyed object to rows: one row per map value; the id comes from the value, not the key."""
    exploded = df.select(*keep, F.explode(F.map_values(F.col(map_col))).alias("_v"))
    return exploded.select(*keep, *[F.col("_v")[src].alias(dst) for dst, src in fields.items()])


def first_listing(records: Column, field: str) -> Column:
    """Keep the first element for each value of ``field`` (later repeats are dropped)."""
    kept = F.filter(
        records,
        lambda e, i: ~F.exists(F.slice(records, 1, i), lambda p: p[field] == e[field]),
    )
    # Elements are compared in pairs only where a value does repeat.
    distinct = F.size(F.array_distinct(F.array_compact(records[field]))) == F.size(records)
    return F.when(distinct, records).otherwise(kept)


def lookup_by_id(values: Column, id_value: Column, field: str) -> Column:
    """``field`` of the first map value whose ``id`` equals ``id_value`` (null if none)."""
    return F.try_element_at(F.filter(values, lambda v: v["id"] == id_value), F.lit(1))[field]


def has_id(values: Column, id_value: Column) -> Column:
    """Whether a map value has the id; false for a null id."""
    return F.coalesce(F.exists(values, lambda v: v["id"] == id_value), F.lit(False))


def counter_value(scouts: Column, code: str | Column) -> Column:
    """Raw count of ``code`` in a counter map (null if absent)."""
    return F.try_element_at(scouts, F.lit(code))


def discover_codes(scouts_maps: DataFrame, column: str = "scouts") -> list[str]:
    """Distinct counter codes present in a column of maps (one small distinct job)."""
    codes = scouts_maps.select(F.explode(F.map_keys(F.col(column))).alias("code")).distinct()
    return sorted(r["code"] for r in codes.collect() if r["code"] is not None)
