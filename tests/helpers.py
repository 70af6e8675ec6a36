"""Building small landed tables in tests."""

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from panelkit.sources.tables import Landing

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)

RULES = [(1, "G", 8.0, "goal"), (1, "A", 5.0, "assist"), (1, "DS", 1.5, "tackle"), (1, "FC", -0.3, "foul committed")]


def landing(spark: SparkSession, market=(), matches=(), histories=(), seasons=None, scenarios=()) -> Landing:
    """Landed tables from Python values; bodies given as dicts are dumped to JSON text."""

    def body(b):
        return b if b is None or isinstance(b, str) else json.dumps(b)

    market_df = spark.createDataFrame(
        [(1, 2026, T0, page, T0, status, body(b)) for page, status, b in market],
        "league_id bigint, season int, snapshot_at timestamp, page int, fetched_at timestamp, http_status int, body string")
    match_df = spark.createDataFrame(
        [(1, 2026, period, T0 + dt.timedelta(minutes=i), T0, body(b)) for i, (period, b) in enumerate(matches)],
        "league_id bigint, season int, period int, fetched_at timestamp, landed_at timestamp, body string")
    hist_df = spark.createDataFrame(
        [(1, 2026, eid, T0 + dt.timedelta(minutes=i), T0, status, body(b)) for i, (eid, status, b) in enumerate(histories)],
        "league_id bigint, season int, entity_id bigint, fetched_at timestamp, landed_at timestamp, http_status int, "
        "body string")
    seasons_df = spark.createDataFrame(
        seasons or [(1, 2026, "Liga", 1, 38, 3, "4-3-3", 137.0, T0)],
        "league_id bigint, season int, league_name string, rule_set_id bigint, rounds int, current_period int, "
        "default_formation string, default_budget double, opened_at timestamp")
    rules_df = spark.createDataFrame(RULES, "rule_set_id bigint, code string, weight double, event string")
    scen_df = spark.createDataFrame(
        list(scenarios),
        "scenario_id bigint, league_id bigint, season int, as_of_period int, formation string, budget double, "
        "objective string, submitted_at timestamp")
    return Landing(rules_df, seasons_df, market_df, match_df, hist_df, scen_df)


def rows(df: DataFrame, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
