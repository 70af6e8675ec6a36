"""Jobs that write tables: ingest, snapshots, incremental merges and the end-to-end run.

Each job writes through a :class:`Store` below the shared folder: whole tables are
swapped in atomically, versioned tables overwrite only their own partitions, and
later steps read the written tables back, which also cuts the lineage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans import forecast as FC
from panelkit.plans import ingest as I
from panelkit.plans import lineups as LU
from panelkit.plans.context import Job
from panelkit.session import materialize
from panelkit.sources import payloads as P
from panelkit.sources.store import Store
from panelkit.sources.tables import Landing, load_landing

KEY = I.KEY
# Payloads landed at or after this instant form the incremental batch of the merge job.
MERGE_CUTOFF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


class StopRequested(RuntimeError):
    """Raised by a job told to stop after a number of table writes."""


def _store(spark: SparkSession, folder: str, name: str = "store") -> Store:
    return Store.for_inputs(spark, folder, name)


# ---------------------------------------------------------------- single-table jobs

def entity_dimension_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rejected market pages, write the athlete dimension, return it as written."""
    landing, store = load_landing(spark, folder), _store(spark, folder)
    store.replace("rejects/market_pages", P.market_rejects(landing.market_pages))
    return store.replace("entity_dimension", I.entity_dimension(landing.market_pages))


def team_schedule_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rejected fixture payloads, write the team schedule, return it as written."""
    landing, store = load_landing(spark, folder), _store(spark, folder)
    store.replace("rejects/match_payloads", P.match_rejects(landing.match_payloads))
    return store.replace("team_schedule", I.team_schedule(landing.match_payloads))


def entity_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rejected history payloads, write the athlete panel, return it as written."""
    job, store = Job.from_folder(spark, folder), _store(spark, folder)
    store.replace("rejects/history_payloads", P.history_rejects(job.landing.history_payloads))
    dimension = store.replace("entity_dimension", job.dimension)
    return store.replace("entity_history", I.entity_history(job.landing, job.codes, dimension, job.latest_histories))


def forecast_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the forecast snapshot versioned by league, season and current round; return it."""
    job, store = Job.from_folder(spark, folder).in_play(), _store(spark, folder)
    snap = FC.forecast_snapshot(job.all_features, job.landing.league_seasons, job.points, job.prices)
    seasons = FC.open_seasons(job.landing.league_seasons).withColumnRenamed("current_period", "as_of")
    written = store.write_versions("forecast_snapshot", snap.join(seasons, FC.GROUP), ["league_id", "season", "as_of"], seasons)
    return written.join(seasons, [*FC.GROUP, "as_of"], "left_semi").drop("as_of")


def pick_lineups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate scenarios, solve them, write the lineups table and return it."""
    job, store = Job.from_folder(spark, folder).in_play(), _store(spark, folder)
    store.replace("scenario_quotas", job.quotas)
    return store.replace("lineups", job.lineups)


def lineup_frontier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write every lineup worth buying at some budget, so that later budgets are lookups; return the table."""
    job, store = Job.from_folder(spark, folder).in_play(), _store(spark, folder)
    return store.replace("lineup_frontier", LU.current_frontier(job.pool, job.landing.league_seasons), ["league_id", "season"])


# ---------------------------------------------------------------- end to end

def run_pipeline(spark: SparkSession, landing: Landing, store: Store) -> DataFrame:
    """Landed payloads to lineup reports, writing every intermediate table.

    Each step reads the previous step's written table, so the plan of a step
    never re-runs upstream work and a failed step can be retried on its own.
    """
    for name, rejects in [("market_pages", P.market_rejects(landing.market_pages)),
                          ("match_payloads", P.match_rejects(landing.match_payloads)),
                          ("history_payloads", P.history_rejects(landing.history_payloads))]:
        store.replace(f"rejects/{name}", rejects)
    job = Job(spark, landing)
    dimension = store.replace("entity_dimension", job.dimension)
    schedule = store.replace("team_schedule", job.schedule)
    job.__dict__["dimension"], job.__dict__["schedule"] = dimension, schedule
    history = store.replace("entity_history", I.entity_history(landing, job.codes, dimension, job.latest_histories))
    job.__dict__["history"] = history
    features = store.replace("feature_table", job.features)
    job.__dict__["features"] = features
    points = store.replace("forecast_points", job.points)
    job.__dict__["points"] = points
    prices = store.replace("forecast_prices", job.prices)
    job.__dict__["prices"] = prices
    seasons = FC.open_seasons(landing.league_seasons).withColumnRenamed("current_period", "as_of")
    snap = FC.forecast_snapshot(job.all_features, landing.league_seasons, points, prices).join(seasons, FC.GROUP)
    store.write_versions("forecast_snapshot", snap, ["league_id", "season", "as_of"], seasons)
    quotas = store.replace("scenario_quotas", job.quotas)
    job.__dict__["quotas"] = quotas
    pool = store.replace("candidate_pool", job.pool)
    job.__dict__["pool"] = pool
    lineups = store.replace("lineups", LU.pick_lineups(quotas, pool))
    store.replace("lineup_bench", LU.lineup_bench(lineups, quotas, pool))
    report = LU.lineup_report(lineups, quotas, pool, job.current_rows, dimension)
    return store.replace("lineup_report", report)


def payloads_to_lineups(spark: SparkSession, folder: str) -> DataFrame:
    """End-to-end run for all leagues, seasons and scenarios; returns the lineup report as written."""
    return run_pipeline(spark, load_landing(spark, folder), _store(spark, folder, "pipeline"))


# ---------------------------------------------------------------- panel snapshots

def write_panel_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the panel of each open league-season under version as_of = its current round and
    return the whole table as read back; a rerun replaces exactly the versions it writes."""
    job, store = Job.from_folder(spark, folder), _store(spark, folder)
    seasons = FC.open_seasons(job.landing.league_seasons).withColumnRenamed("current_period", "as_of")
    rows = job.history.join(seasons, FC.GROUP)
    return store.write_versions("panel_snapshots", rows, ["league_id", "season", "as_of"], seasons)


def read_panel_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current version of the panel and read it back for each open league-season."""
    landing, store = load_landing(spark, folder), _store(spark, folder)
    write_panel_snapshot(spark, folder)
    # The comparison makes the join a dynamic partition filter: other versions are not read.
    wanted = FC.open_seasons(landing.league_seasons).where(F.col("current_period") >= 1).withColumnRenamed(
        "current_period", "as_of")
    table = store.read("panel_snapshots")
    return table.join(wanted, ["league_id", "season", "as_of"], "left_semi").drop("as_of")


# ---------------------------------------------------------------- incremental merge

def latest_sources(history_payloads: DataFrame) -> DataFrame:
    """(athlete-season, fetched_at) of the newest accepted payload per key."""
    return P.latest_accepted(P.parse_histories(history_payloads), KEY, ["fetched_at"])


def merge_histories(store: Store, landing: Landing, batch: DataFrame, codes: list[str], dimension: DataFrame,
                    panel: str = "panel", sources: str = "panel_sources") -> DataFrame:
    """Merge a batch of history payload rows into a stored panel.

    An athlete-season is rebuilt only when the batch holds an accepted payload
    fetched later than the one the panel used; older or repeated fetches change
    nothing, so merging the same batch twice is a no-op. The rows of changed
    athlete-seasons are added as a layer; no stored file is rewritten.
    """
    latest = materialize(P.latest_history_docs(batch))
    fresh = latest.select(*KEY, F.col("fetched_at").alias("_new"))
    stored = store.read(sources).withColumnRenamed("fetched_at", "_old")
    changed = fresh.join(stored, KEY, "left").where(F.col("_old").isNull() | (F.col("_new") > F.col("_old")))
    changed = store.replace("_merge/changed", changed.select(*KEY, F.col("_new").alias("fetched_at")))
    if changed.isEmpty():
        store.discard("_merge/changed")
        return store.read(panel)
    rebuilt = I.entity_history(landing, codes, dimension, latest.join(changed, KEY, "left_semi"))
    store.merge(panel, rebuilt, changed, KEY)
    store.upsert(sources, changed, KEY)
    store.discard("_merge/changed")
    return store.read(panel)


def history_upsert_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the panel from payloads landed before the cutoff, then merge the later landings."""
    landing, store = load_landing(spark, folder), _store(spark, folder, "merge")
    codes = I.counter_code_list(landing)
    cutoff = F.lit(MERGE_CUTOFF)
    before = landing.history_payloads.where(F.col("landed_at") < cutoff)
    after = landing.history_payloads.where(F.col("landed_at") >= cutoff)
    dimension = store.replace("entity_dimension", I.entity_dimension(landing.market_pages))
    latest = materialize(P.latest_history_docs(before))
    first = store.replace("panel", I.entity_history(landing, codes, dimension, latest))
    store.replace("panel_sources", latest.select(*KEY, "fetched_at"))
    return merge_histories(store, landing, after, codes, dimension).select(*first.columns)


# ---------------------------------------------------------------- restartable ingest

def restartable_ingest(spark: SparkSession, landing: Landing, store: Store, run_id: str,
                       stop_after: int | None = None) -> DataFrame:
    """Ingest run whose steps are skipped on restart once their table is complete.

    Steps write whole tables atomically under a folder of the run; a stop
    between steps leaves finished tables in place and no partial one, so calling
    again with the same ``run_id`` completes the rest. New data take a new id.
    """
    run = f"ingest-{run_id}"
    job = Job(spark, landing)
    steps = [
        ("rejects", lambda: P.payload_rejects(landing.market_pages, landing.match_payloads, landing.history_payloads)),
        ("entity_dimension", lambda: job.dimension),
        ("team_schedule", lambda: job.schedule),
        ("entity_history", lambda: I.entity_history(landing, job.codes, store.read(f"{run}/entity_dimension"), job.latest_histories)),
    ]
    written = 0
    for name, build in steps:
        if store.complete(f"{run}/{name}"):
            continue
        if stop_after is not None and written >= stop_after:
            raise StopRequested(f"stopped before {name}")
        store.replace(f"{run}/{name}", build())
        written += 1
    return store.read(f"{run}/entity_history")


def restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest, stop it after two table writes, start it again; return the final panel."""
    landing, store, run_id = load_landing(spark, folder), _store(spark, folder, "restart"), uuid.uuid4().hex
    try:
        restartable_ingest(spark, landing, store, run_id, stop_after=2)
    except StopRequested:
        pass
    return restartable_ingest(spark, landing, store, run_id)


# ---------------------------------------------------------------- current-payload tables

def payload_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine of every unusable landed row and return it as written."""
    landing, store = load_landing(spark, folder), _store(spark, folder)
    rejects = P.payload_rejects(landing.market_pages, landing.match_payloads, landing.history_payloads)
    return store.replace("payload_rejects", rejects)


def latest_history_payloads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the newest accepted history payload per athlete-season, with the number of its
    landed fetches, as the current-payload table and return it."""
    landing, store = load_landing(spark, folder), _store(spark, folder)
    latest = P.latest_history_payloads(landing.history_payloads)
    return store.replace("current_history_payloads", latest)


def latest_match_payloads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the newest accepted fixtures payload per round as the current-payload table and return it."""
    landing, store = load_landing(spark, folder), _store(spark, folder)
    latest = P.latest_match_payloads(landing.match_payloads)
    return store.replace("current_match_payloads", latest)
