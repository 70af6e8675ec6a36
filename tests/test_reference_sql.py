"""Spark jobs against the reference SQL run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from panelkit import queries as Q
from panelkit.sql import reference_sql

TABLES = ["scoring_rules", "league_seasons", "market_pages", "match_payloads", "history_payloads",
          "lineup_scenarios"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9) + 0.0
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def _canon(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.sql(reference_sql()[name]).fetchall()
    df = getattr(Q, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    assert _canon(got) == _canon(expected)
