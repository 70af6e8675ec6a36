"""Loading the landed tables of a data folder."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "scoring_rules",
    "league_seasons",
    "market_pages",
    "match_payloads",
    "history_payloads",
    "lineup_scenarios",
)


@dataclass
class Landing:
    """The landed tables. Each attribute is a lazily scanned DataFrame."""

    scoring_rules: DataFrame
    league_seasons: DataFrame
    market_pages: DataFrame
    match_payloads: DataFrame
    history_payloads: DataFrame
    lineup_scenarios: DataFrame

    def replace(self, **tables: DataFrame) -> "Landing":
        values = {name: getattr(self, name) for name in TABLE_NAMES}
        values.update(tables)
        return Landing(**values)


PAYLOAD_TABLES = ("market_pages", "match_payloads", "history_payloads")


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least as many partitions as the cluster has cores.

    JSON parsing is the costly step of every payload job. A scan of many files
    already has enough splits and is returned unchanged (no shuffle); a scan of
    one unsplittable file would otherwise parse everything in a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def load_landing(spark: SparkSession, folder: str) -> Landing:
    """Scan ``<folder>/<table>.parquet`` for every landed table."""
    tables = {name: spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in TABLE_NAMES}
    for name in PAYLOAD_TABLES:
        tables[name] = spread(tables[name])
    return Landing(**tables)
