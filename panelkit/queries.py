"""Named queries over a folder of landed tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from panelkit.plans import features as FT
from panelkit.plans import forecast as FC
from panelkit.plans import ingest as I
from panelkit.plans import lineups as LU
from panelkit.plans.context import Job
from panelkit.sources import payloads as P


def _job(spark: SparkSession, folder: str) -> Job:
    return Job.from_folder(spark, folder)


def _current_job(spark: SparkSession, folder: str) -> Job:
    """For forecasts and lineups of current rounds, which finished seasons have no part in."""
    return _job(spark, folder).in_play()


# ---------------------------------------------------------------- landing

def payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    L = _job(spark, folder).landing
    return P.payload_rejects(L.market_pages, L.match_payloads, L.history_payloads)


def latest_history_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return P.latest_history_payloads(_job(spark, folder).landing.history_payloads)


def latest_match_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return P.latest_match_payloads(_job(spark, folder).landing.match_payloads)


def ingest_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    L = _job(spark, folder).landing
    return P.ingest_quality_counts(L.market_pages, L.match_payloads, L.history_payloads)


# ---------------------------------------------------------------- market and fixtures

def market_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return I.market_dimensions(_job(spark, folder).landing.market_pages)


def market_athletes(spark: SparkSession, folder: str) -> DataFrame:
    return I.market_athletes(_job(spark, folder).landing.market_pages)


def entity_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).dimension


def entity_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    return I.entity_dimension_history(_job(spark, folder).landing.market_pages)


def dimension_drops(spark: SparkSession, folder: str) -> DataFrame:
    return I.dimension_drops(_job(spark, folder).landing.market_pages)


def team_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).schedule


def schedule_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    L = _job(spark, folder).landing
    return I.schedule_anomalies(L.match_payloads, L.market_pages)


# ---------------------------------------------------------------- histories

def wanted_histories(spark: SparkSession, folder: str) -> DataFrame:
    L = _job(spark, folder).landing
    return I.wanted_histories(L.market_pages, L.history_payloads)


def history_rounds(spark: SparkSession, folder: str) -> DataFrame:
    return I.history_rounds(_job(spark, folder).landing.history_payloads)


def widen_counters(spark: SparkSession, folder: str) -> DataFrame:
    landing = _job(spark, folder).landing
    rule_codes = [r["code"] for r in landing.scoring_rules.select("code").distinct().collect()]
    return I.widen_counters(landing.history_payloads, rule_codes=rule_codes)


def weight_counters(spark: SparkSession, folder: str) -> DataFrame:
    return I.weight_counters(_job(spark, folder).landing)


def points_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    return I.points_reconciliation(job.history, job.landing.league_seasons, job.landing.scoring_rules)


def counter_codes(spark: SparkSession, folder: str) -> DataFrame:
    return I.counter_codes(_job(spark, folder).landing)


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return I.history_gaps(_job(spark, folder).landing)


def entity_history(spark: SparkSession, folder: str) -> DataFrame:
    return _job(spark, folder).history


def price_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return FT.price_deltas(_job(spark, folder).history)


# ---------------------------------------------------------------- features

def team_round_means(spark: SparkSession, folder: str) -> DataFrame:
    return FT.team_round_means(_job(spark, folder).features)


def matchup_outlook(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder).to_date()
    return FT.matchup_outlook(job.features, job.schedule, job.landing.league_seasons)


def form_going_in(spark: SparkSession, folder: str) -> DataFrame:
    return FT.form_going_in(_job(spark, folder).history)


def model_rows(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    return FT.model_rows(job.features, job.landing.league_seasons).select(*FC.KEY, "split")


def approx_points_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    rows = job.history.where((F.col("played") == 1) & F.col("points").isNotNull()).join(
        job.dimension.select(*I.KEY, "role"), I.KEY, "left")
    q = F.percentile_approx("points", [0.1, 0.5, 0.9], 10000)
    out = rows.groupBy("league_id", "season", "role").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("league_id", "season", "role", "n", F.get("_q", 0).alias("q10"), F.get("_q", 1).alias("q50"),
                      F.get("_q", 2).alias("q90"))


def approx_distinct_athletes(spark: SparkSession, folder: str) -> DataFrame:
    rows = _job(spark, folder).history.where(F.col("played") == 1)
    return rows.groupBy("league_id", "season", "period").agg(
        F.approx_count_distinct("entity_id", 0.01).cast("bigint").alias("athletes"))


# ---------------------------------------------------------------- models

def forecast_points(spark: SparkSession, folder: str) -> DataFrame:
    return _current_job(spark, folder).points


def forecast_points_team_form(spark: SparkSession, folder: str) -> DataFrame:
    """Points forecast with the previous round's team means as further inputs."""
    job = _current_job(spark, folder)
    features, team_means = FT.with_previous_team_means(job.features)
    return FC.forecast_points(features, job.landing.league_seasons, team_means)


def forecast_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _current_job(spark, folder).prices


def forecast_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each athlete is to take the field in the current round, and the points to expect."""
    job = _current_job(spark, folder)
    return FC.forecast_appearances(job.features, job.landing.league_seasons, job.points)


def fit_points_ols(spark: SparkSession, folder: str) -> DataFrame:
    job = _current_job(spark, folder)
    return FC.fit_points_ols(job.features, job.landing.league_seasons)


def scaler_stats(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    return FC.scaler_stats(job.features, job.landing.league_seasons)


def scaled_design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    return FC.scaled_design_matrix(job.features, job.landing.league_seasons)


def target_correlations(spark: SparkSession, folder: str) -> DataFrame:
    job = _job(spark, folder)
    return FC.target_correlations(job.features, job.landing.league_seasons)


def points_predictions(spark: SparkSession, folder: str) -> DataFrame:
    job = _current_job(spark, folder)
    return FC.points_predictions(job.features, job.landing.league_seasons)


def holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    job = _current_job(spark, folder)
    return FC.holdout_metrics(job.features, job.landing.league_seasons)


def holdout_by_role(spark: SparkSession, folder: str) -> DataFrame:
    job = _current_job(spark, folder)
    return FC.holdout_by_role(job.features, job.landing.league_seasons)


def fit_price_slope(spark: SparkSession, folder: str) -> DataFrame:
    job = _current_job(spark, folder)
    return FC.price_model(job.features, job.landing.league_seasons)


def forecast_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    job = _current_job(spark, folder)
    return FC.forecast_snapshot(job.all_features, job.landing.league_seasons, job.points, job.prices)


# ---------------------------------------------------------------- lineups

def formation_quotas(spark: SparkSession, folder: str) -> DataFrame:
    return LU.formation_quotas_report(_job(spark, folder).quotas)


def eligible_candidates(spark: SparkSession, folder: str) -> DataFrame:
    job = _current_job(spark, folder)
    return LU.eligible_candidates(job.quotas, job.pool)


def roles_present(spark: SparkSession, folder: str) -> DataFrame:
    job = _current_job(spark, folder)
    return LU.roles_present(job.quotas, job.pool)


def pick_lineups(spark: SparkSession, folder: str) -> DataFrame:
    return _current_job(spark, folder).lineups


def lineup_bench(spark: SparkSession, folder: str) -> DataFrame:
    job = _current_job(spark, folder)
    return LU.lineup_bench(job.lineups, job.quotas, job.pool)


def role_floor(spark: SparkSession, folder: str) -> DataFrame:
    job = _current_job(spark, folder)
    return LU.role_floor(job.lineups, job.quotas, job.pool)


def lineup_report(spark: SparkSession, folder: str) -> DataFrame:
    job = _current_job(spark, folder)
    return LU.lineup_report(job.lineups, job.quotas, job.pool, job.current_rows, job.dimension)


def lineups_budget_sweep(spark: SparkSession, folder: str) -> DataFrame:
    job = _current_job(spark, folder)
    return LU.lineups_budget_sweep(job.quotas, job.pool)


def lineups_all_formations(spark: SparkSession, folder: str) -> DataFrame:
    job = _current_job(spark, folder)
    return LU.lineups_all_formations(job.quotas, job.pool)


def lineups_by_objective(spark: SparkSession, folder: str) -> DataFrame:
    whole = _job(spark, folder)
    job = whole.in_play(whole.codes)
    return LU.lineups_by_objective(job.features, job.landing.league_seasons)


def lineup_points_range(spark: SparkSession, folder: str) -> DataFrame:
    """How many points each requested lineup may really score, judged by recent forecast errors."""
    job = _current_job(spark, folder)
    return LU.lineup_points_range(job.lineups, job.quotas, job.points, FC.recent_errors(job.features, job.landing.league_seasons))


# ---------------------------------------------------------------- backtests


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows with trailing means, current team and role, fixture side and team means,
    plus the fixtures no athlete row matched (entity_id null)."""
    job = _job(spark, folder)
    return FT.with_unmatched_fixtures(FT.with_team_means(job.features), job.schedule)
