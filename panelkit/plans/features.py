"""Feature table: panel plus trailing means, current team, fixture and team means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.selection import ROLES
from panelkit.operators.windows import entity_window, trailing_mean
from panelkit.plans import ingest
from panelkit.sources.tables import Landing

KEY = ingest.KEY
TRAILING_ROWS = ingest.TRAILING_ROWS
ROLE_LEVELS = ["Lateral", "Zagueiro", "Meia", "Atacante"]  # indicators; Goleiro is the base level


def scout_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("scout_") and not c.endswith(("_mean", "_team"))]


def with_trailing_means(history: DataFrame) -> DataFrame:
    """points_mean and scout_<code>_mean over up to 3 earlier rows; price_mean and mpv_mean over
    this row's and up to 2 earlier opening values."""
    w = entity_window(KEY)
    means = [trailing_mean(c, w, TRAILING_ROWS, inclusive=False).alias(f"{c}_mean")
             for c in ["points", *scout_columns(history)]]
    opening = [
        trailing_mean("price_prev", w, TRAILING_ROWS, inclusive=True).alias("price_mean"),
        trailing_mean("mpv_prev", w, TRAILING_ROWS, inclusive=True).alias("mpv_mean"),
    ]
    return history.select("*", *means, *opening)


def feature_table(landing: Landing, codes: list[str] | None = None, history: DataFrame | None = None,
                  dimension: DataFrame | None = None, schedule: DataFrame | None = None) -> DataFrame:
    """Athlete rows of the panel with trailing means, the athlete's current team and role,
    and that team's fixture in the row's round (opponent_id, is_home).

    Windows run first, on the partitioning the panel already has (athlete-season),
    so they add no shuffle; the dimension joins on the same key and the fixture
    join is the only exchange on a different key.
    """
    if dimension is None:
        dimension = ingest.entity_dimension(landing.market_pages)
    if history is None:
        history = ingest.entity_history(landing, codes, dimension)
    if schedule is None:
        schedule = ingest.team_schedule(landing.match_payloads)
    dim = dimension.select(*KEY, "name", "team_id", "team", "role")
    fixtures = schedule.select("league_id", "season", "period", "team_id", "opponent_id", "is_home")
    return (
        with_trailing_means(history)
        .join(dim, KEY, "left")
        .join(fixtures, ["league_id", "season", "period", "team_id"], "left")
    )


def features_from_documents(landing: Landing, codes: list[str], latest: DataFrame, dimension: DataFrame,
                            schedule: DataFrame) -> DataFrame:
    """The rows of ``feature_table``, built from the newest history documents in one pass."""
    keys, scouts = ["league_id", "season", "period", "team_id"], [f"scout_{c}" for c in codes]
    history = [c for c in [*ingest.HISTORY_BASE_COLUMNS, *scouts] if c not in keys]
    means = [f"{c}_mean" for c in ["points", *scouts, "price", "mpv"]]
    columns = [*keys, *history, *means, "name", "team", "role", *ingest.FIXTURE_COLUMNS]
    return ingest.athlete_rows(landing, codes, columns, dimension, latest, schedule)


def with_unmatched_fixtures(features: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add fixture rows no athlete row matched (entity_id null), completing the full outer
    join of athlete rows and fixtures on league, season, round and team."""
    keys = ["league_id", "season", "period", "team_id"]
    fixtures = schedule.select(*keys, "opponent_id", "is_home")
    unmatched = fixtures.join(features.where(F.col("team_id").isNotNull()).select(*keys), keys, "left_anti")
    return features.unionByName(unmatched, allowMissingColumns=True)


def team_round_means(features: DataFrame) -> DataFrame:
    """Per league, season, round and team: null-skipping means of points, price, mpv and counters."""
    measures = ["points", "price", "mpv", *scout_columns(features)]
    athletes = features.where(F.col("entity_id").isNotNull() & F.col("team_id").isNotNull())
    return athletes.groupBy("league_id", "season", "period", "team_id").agg(
        F.count(F.lit(1)).alias("n_athletes"), *[F.avg(c).alias(f"{c}_team") for c in measures]
    )


def with_team_means(features: DataFrame) -> DataFrame:
    """Attach the team means of the row's round and team (rows without a team get nulls)."""
    return features.join(team_round_means(features).drop("n_athletes"),
                         ["league_id", "season", "period", "team_id"], "left")


def with_previous_team_means(features: DataFrame) -> tuple[DataFrame, list[str]]:
    """Attach the means of the row's team in the round before; returns the names of the new columns.

    The means of the same round are no input for a forecast: they contain its result.
    """
    means = team_round_means(features).drop("n_athletes").withColumn("period", F.col("period") + 1)
    keys = ["league_id", "season", "period", "team_id"]
    return features.join(means, keys, "left"), [c for c in means.columns if c not in keys]


def form_going_in(history: DataFrame) -> DataFrame:
    """Forecast rows of the panel (played is null only there) with last points and trailing means."""
    scouts = scout_columns(history)
    withm = with_trailing_means(history)
    return withm.where(F.col("played").isNull()).select(
        *KEY, "period", "points_prev", "points_mean", *[f"{c}_mean" for c in scouts]
    )


def price_deltas(history: DataFrame) -> DataFrame:
    """points_var = points - mpv_prev and price_var = price - price_prev for every panel row."""
    return history.select(
        *KEY, "period",
        (F.col("points") - F.col("mpv_prev")).alias("points_var"),
        (F.col("price") - F.col("price_prev")).alias("price_var"),
    )


def split_of(period: str, current: str) -> F.Column:
    """'train' for rounds 2..c-3, 'eval' for c-2..c-1, 'test' for c, null otherwise."""
    p, c = F.col(period), F.col(current)
    return (
        F.when(p == c, "test")
        .when((p >= c - 2) & (p <= c - 1), "eval")
        .when((p >= 2) & (p <= c - 3), "train")
    )


def model_rows(features: DataFrame, league_seasons: DataFrame) -> DataFrame:
    """Rows the points model uses in open seasons: played rounds plus every current-round row."""
    open_seasons = league_seasons.where(F.col("current_period").isNotNull()).select(
        "league_id", "season", "current_period"
    )
    rows = features.join(open_seasons, ["league_id", "season"])
    rows = rows.where((F.col("played") == 1) | (F.col("period") == F.col("current_period")))
    return rows.withColumn("split", split_of("period", "current_period"))


def model_features(codes_or_df) -> list[str]:
    """Feature names of the points model, in order."""
    scouts = scout_columns(codes_or_df) if isinstance(codes_or_df, DataFrame) else [f"scout_{c}" for c in codes_or_df]
    return ["points_prev", "points_mean", "price_prev", "price_mean", *[f"{c}_mean" for c in scouts],
            "is_home", *[f"role_{r}" for r in ROLE_LEVELS]]


def with_model_features(rows: DataFrame) -> DataFrame:
    """is_home as 1/0 (null kept) and 0/1 role indicators (null role gives zeros)."""
    return rows.withColumns({
        "is_home": F.col("is_home").cast("double"),
        **{f"role_{r}": F.col("role").eqNullSafe(F.lit(r)).cast("double") for r in ROLE_LEVELS},
    })


def matchup_outlook(features: DataFrame, schedule: DataFrame, league_seasons: DataFrame) -> DataFrame:
    """For every fixture of the current round and every field role, the mean points the opponent has
    so far conceded to that role, against the league's mean (``edge``)."""
    season = ["league_id", "season"]
    current = league_seasons.where(F.col("current_period").isNotNull()).select(*season, "current_period")
    past = features.join(current, season).where(
        F.col("role").isin(*ROLES) & (F.col("played") == 1) & F.col("points").isNotNull()
        & F.col("opponent_id").isNotNull() & (F.col("period") < F.col("current_period")))
    conceded = past.groupBy(*season, "opponent_id", "role").agg(F.count("points").alias("n"), F.sum("points").alias("_sum"))
    by_role = conceded.groupBy(*season, "role").agg((F.sum("_sum") / F.sum("n")).alias("role_mean"))
    fixtures = schedule.join(current, season).where(F.col("period") == F.col("current_period")).select(
        *season, "period", "team_id", "opponent_id", "is_home", F.explode(F.array(*[F.lit(r) for r in ROLES])).alias("role"))
    rows = fixtures.join(conceded, [*season, "opponent_id", "role"], "left").join(by_role, [*season, "role"], "left")
    mean = F.col("_sum") / F.col("n")
    return rows.select(*season, "period", "team_id", "opponent_id", "is_home", "role",
                       F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), mean.alias("points_conceded"), "role_mean",
                       (mean - F.col("role_mean")).alias("edge"))
