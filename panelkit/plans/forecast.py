"""Points and price forecasts per open league-season, and their evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.columns import round_half_even_1
from panelkit.operators import logistic
from panelkit.operators import regression as R
from panelkit.operators.windows import entity_window
from panelkit.plans import features as FT

GROUP = ["league_id", "season"]
KEY = ["league_id", "season", "entity_id", "period"]
STATUS_LEVELS = ["Provável", "Dúvida", "Suspenso", "Contundido"]  # indicators of the appearance model
APPEARANCE_INPUTS = [*[f"status_{s}" for s in STATUS_LEVELS], *[f"role_{r}" for r in FT.ROLE_LEVELS], "recent_share"]


def open_seasons(league_seasons: DataFrame) -> DataFrame:
    return league_seasons.where(F.col("current_period").isNotNull()).select(*GROUP, "current_period")


def training_rows(features: DataFrame, league_seasons: DataFrame) -> DataFrame:
    """Played rows of rounds 2..c-3 with known points, per open league-season."""
    rows = features.join(open_seasons(league_seasons), GROUP)
    return rows.where(
        (F.col("played") == 1) & (F.col("period") >= 2) & (F.col("period") <= F.col("current_period") - 3)
        & F.col("points").isNotNull()
    )


def points_model(features: DataFrame, league_seasons: DataFrame,
                 further: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """One least-squares points model per open league-season. Returns (models, feature names).

    ``further`` names more columns to use as inputs.
    """
    names = [*FT.model_features(features), *(further or [])]
    train = FT.with_model_features(training_rows(features, league_seasons))
    models = R.fit_models(R.summaries(train, GROUP, names, "points"), GROUP, len(names))
    return models, names


def with_points_prediction(rows: DataFrame, models: DataFrame, names: list[str], group: list[str] = GROUP,
                           out: str = "prediction") -> DataFrame:
    """Score rows with their group's model (null when the group has no model or no training rows)."""
    m = models.select(*group, "n", "intercept", "coef", "impute").withColumnRenamed("n", "_model_n")
    scored = FT.with_model_features(rows).join(m, group, "left")
    pred = F.when(F.col("_model_n") > 0, R.predict_expr(names))
    return scored.withColumn(out, pred).drop("_model_n", "intercept", "coef", "impute")


def forecast_points(features: DataFrame, league_seasons: DataFrame, further: list[str] | None = None,
                    models: DataFrame | None = None) -> DataFrame:
    """Unrounded points forecast for every athlete row at the current round of open seasons.

    ``models`` are fitted ones to use; without them, models are fitted to ``features``.
    """
    names = [*FT.model_features(features), *(further or [])]
    if models is None:
        models, names = points_model(features, league_seasons, further)
    current = features.join(open_seasons(league_seasons), GROUP).where(F.col("period") == F.col("current_period"))
    scored = with_points_prediction(current, models, names, out="points_forecast")
    return scored.select(*KEY, "points_forecast")


def fit_points_ols(features: DataFrame, league_seasons: DataFrame) -> DataFrame:
    """Intercept and coefficients of kept features, on unscaled features."""
    models, names = points_model(features, league_seasons)
    terms = F.array(
        F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("coefficient"), F.lit(True).alias("kept")),
        *[F.struct(F.lit(n).alias("term"), F.get("coef", i).alias("coefficient"), F.get("kept", i).alias("kept"))
          for i, n in enumerate(names)],
    )
    return models.where(F.col("n") > 0).select(*GROUP, F.inline(terms)).where("kept").drop("kept")


def scaler_stats(features: DataFrame, league_seasons: DataFrame) -> DataFrame:
    """Train min and max of every model column after mean imputation, per open league-season."""
    names = FT.model_features(features)
    rows = FT.with_model_features(FT.model_rows(features, league_seasons).where(F.col("split") == "train"))
    means = rows.groupBy(*GROUP).agg(*[F.avg(c).alias(f"_m_{c}") for c in names])
    imputed = rows.join(means, GROUP).select(
        *GROUP, *[F.coalesce(F.col(c), F.col(f"_m_{c}"), F.lit(0.0)).alias(c) for c in names], "points"
    )
    cols = [*names, "points"]
    agg = imputed.groupBy(*GROUP).agg(*[F.min(c).alias(f"_min_{c}") for c in cols],
                                      *[F.max(c).alias(f"_max_{c}") for c in cols])
    long = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_min_{c}").cast("double").alias("min"),
                              F.col(f"_max_{c}").cast("double").alias("max")) for c in cols])
    stats = agg.select(*GROUP, F.inline(long))
    all_cols = F.array(*[F.lit(c) for c in cols])
    base = open_seasons(league_seasons).select(*GROUP, F.explode(all_cols).alias("column"))
    return base.join(stats, [*GROUP, "column"], "left")


def scaled_design_matrix(features: DataFrame, league_seasons: DataFrame) -> DataFrame:
    """Model rows with a split: features imputed with train means and min-max scaled with train
    statistics (no clipping), label scaled alike (null on test rows)."""
    names = FT.model_features(features)
    rows = FT.with_model_features(FT.model_rows(features, league_seasons).where(F.col("split").isNotNull()))
    train = rows.where(F.col("split") == "train")
    means = train.groupBy(*GROUP).agg(*[F.avg(c).alias(f"_m_{c}") for c in names])
    imputed_train = train.join(means, GROUP).select(
        *GROUP, *[F.coalesce(F.col(c), F.col(f"_m_{c}"), F.lit(0.0)).alias(c) for c in names], "points")
    ranges = imputed_train.groupBy(*GROUP).agg(
        *[F.min(c).alias(f"_lo_{c}") for c in [*names, "points"]],
        *[F.max(c).alias(f"_hi_{c}") for c in [*names, "points"]],
    )

    def scaled(value, c):
        lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        span = F.when(hi == lo, F.lit(1.0)).otherwise(hi - lo)
        return (value - lo) / span

    out = rows.join(means, GROUP, "left").join(ranges, GROUP, "left")
    feats = F.array(*[scaled(F.coalesce(F.col(c), F.col(f"_m_{c}"), F.lit(0.0)), c) for c in names])
    label = F.when(F.col("split") != "test", scaled(F.col("points"), "points"))
    return out.select(*KEY, "split", feats.alias("features"), label.alias("label"))


def target_correlations(features: DataFrame, league_seasons: DataFrame) -> DataFrame:
    """Pearson r of each feature with points per open league-season and split (train, eval).

    A split without rows keeps its features, with n = 0 and no r.
    """
    names = FT.model_features(features)
    rows = FT.with_model_features(FT.model_rows(features, league_seasons).where(F.col("split").isin("train", "eval")))
    y = F.col("points")
    aggs = []
    for c in names:
        x = F.col(c)
        aggs += [F.regr_count(y, x).alias(f"_n_{c}"), F.regr_sxy(y, x).alias(f"_sxy_{c}"),
                 F.regr_sxx(y, x).alias(f"_sxx_{c}"), F.regr_syy(y, x).alias(f"_syy_{c}")]
    agg = rows.groupBy(*GROUP, "split").agg(*aggs)

    def r_of(c):
        n, sxy, sxx, syy = (F.col(f"_{k}_{c}") for k in ("n", "sxy", "sxx", "syy"))
        return F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))

    long = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_n_{c}").cast("bigint").alias("n"),
                              r_of(c).alias("r")) for c in names])
    cells = F.array(*[F.struct(F.lit(s).alias("split"), F.lit(c).alias("feature")) for s in ("train", "eval") for c in names])
    grid = open_seasons(league_seasons).select(*GROUP, F.inline(cells))
    found = agg.select(*GROUP, "split", F.inline(long))
    return grid.join(found, [*GROUP, "split", "feature"], "left").select(
        *GROUP, "split", "feature", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "r")


def points_predictions(features: DataFrame, league_seasons: DataFrame) -> DataFrame:
    """Eval and current-round model rows with unrounded and half-even rounded predictions."""
    models, names = points_model(features, league_seasons)
    rows = FT.model_rows(features, league_seasons).where(F.col("split").isin("eval", "test"))
    scored = with_points_prediction(rows, models, names)
    return scored.select(
        *KEY, "split", "prediction",
        round_half_even_1(F.col("prediction")).alias("predicted"),
        F.when(F.col("split") != "test", round_half_even_1(F.col("points"))).alias("actual"),
    )


def price_model(features: DataFrame, league_seasons: DataFrame) -> DataFrame:
    """price change on points above threshold: n, slope, intercept per open league-season."""
    rows = training_rows_any(features, league_seasons)
    x = F.col("points") - F.col("mpv_prev")
    y = F.col("price") - F.col("price_prev")
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    fitted = rows.groupBy(*GROUP).agg(
        F.regr_count(ys, xs).alias("n"), F.regr_slope(ys, xs).alias("_slope"),
        F.regr_intercept(ys, xs).alias("_intercept"), F.regr_sxx(ys, xs).alias("_sxx"), F.avg(ys).alias("_ybar"),
    )
    flat = F.col("_sxx") == 0
    models = fitted.select(
        *GROUP, F.col("n").cast("bigint"),
        F.when(F.col("n") > 0, F.when(flat, F.lit(0.0)).otherwise(F.col("_slope"))).alias("slope"),
        F.when(F.col("n") > 0, F.when(flat, F.col("_ybar")).otherwise(F.col("_intercept"))).alias("intercept"),
    )
    return open_seasons(league_seasons).select(*GROUP).join(models, GROUP, "left").select(
        *GROUP, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "slope", "intercept")


def training_rows_any(features: DataFrame, league_seasons: DataFrame) -> DataFrame:
    """Played rows of rounds 2..c-3 (points may be null), per open league-season."""
    rows = features.join(open_seasons(league_seasons), GROUP)
    return rows.where((F.col("played") == 1) & (F.col("period") >= 2) & (F.col("period") <= F.col("current_period") - 3))


def forecast_prices(features: DataFrame, league_seasons: DataFrame, points: DataFrame | None = None,
                    model: DataFrame | None = None) -> DataFrame:
    """price_forecast = price_prev + intercept + slope * (points_forecast - mpv_prev) and
    appreciation = price_forecast - price_mean, for current-round rows.

    ``model`` holds a fitted slope and intercept per league-season; without it, they are fitted to ``features``.
    """
    if points is None:
        points = forecast_points(features, league_seasons)
    if model is None:
        model = price_model(features, league_seasons)
    current = features.join(open_seasons(league_seasons), GROUP).where(F.col("period") == F.col("current_period"))
    rows = current.select(*KEY, "price_prev", "mpv_prev", "price_mean").join(points, KEY, "left").join(model, GROUP, "left")
    price = F.col("price_prev") + F.col("intercept") + F.col("slope") * (F.col("points_forecast") - F.col("mpv_prev"))
    return rows.select(*KEY, price.alias("price_forecast"), (price - F.col("price_mean")).alias("appreciation"))


def holdout_metrics(features: DataFrame, league_seasons: DataFrame) -> DataFrame:
    """MSE and R^2 of the points and price models on train and eval rows (values rounded half-even)."""
    models, names = points_model(features, league_seasons)
    rows = FT.model_rows(features, league_seasons).where(F.col("split").isin("train", "eval"))
    scored = with_points_prediction(rows, models, names)
    pm = price_model(features, league_seasons).select(*GROUP, F.col("slope").alias("_slope"),
                                                       F.col("intercept").alias("_icpt"))
    scored = scored.join(pm, GROUP, "left")
    price_pred = F.col("price_prev") + F.col("_icpt") + F.col("_slope") * (F.col("points") - F.col("mpv_prev"))
    long = scored.select(*GROUP, "split", F.inline(F.array(
        F.struct(F.lit("points").alias("model"), round_half_even_1(F.col("points")).alias("a"),
                 round_half_even_1(F.col("prediction")).alias("p")),
        F.struct(F.lit("price").alias("model"), round_half_even_1(F.col("price")).alias("a"),
                 round_half_even_1(price_pred).alias("p")),
    )))
    metrics = long.groupBy(*GROUP, "model", "split").agg(*R.mse_r2(F.col("a"), F.col("p")))
    cells = F.array(*[F.struct(F.lit(m).alias("model"), F.lit(s).alias("split"))
                      for m in ("points", "price") for s in ("train", "eval")])
    grid = open_seasons(league_seasons).select(*GROUP, F.inline(cells))
    return grid.join(metrics, [*GROUP, "model", "split"], "left").select(
        *GROUP, "model", "split", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "mse", "r2")


def forecast_snapshot(features: DataFrame, league_seasons: DataFrame, points: DataFrame | None = None,
                      prices: DataFrame | None = None) -> DataFrame:
    """Feature rows of open seasons with points and price replaced by forecasts on current-round rows.

    ``features`` may hold fixtures without an athlete; they are kept, without forecasts.
    """
    if points is None:
        points = forecast_points(features, league_seasons)
    if prices is None:
        prices = forecast_prices(features, league_seasons, points)
    rows = features.join(open_seasons(league_seasons), GROUP)
    rows = rows.join(points, KEY, "left").join(prices.drop("appreciation"), KEY, "left")
    current = F.col("period") == F.col("current_period")
    price = F.when(current, F.col("price_forecast")).otherwise(F.col("price"))
    return rows.select(
        *KEY, "status", "role", "team_id",
        F.when(current, F.col("points_forecast")).otherwise(F.col("points")).alias("points"),
        "price_prev", price.alias("price"), "price_mean",
        F.when(current, price - F.col("price_mean")).alias("appreciation"),
    )


def holdout_by_role(features: DataFrame, league_seasons: DataFrame) -> DataFrame:
    """Points-model error on evaluation rounds per open league-season and role (rounded values)."""
    preds = points_predictions(features, league_seasons).where(F.col("split") == "eval")
    roles = features.select(*KEY, "role")
    rows = preds.join(roles, KEY, "left")
    return rows.groupBy(*GROUP, "role").agg(*R.mse_r2(F.col("actual"), F.col("predicted")))


def appearance_rows(features: DataFrame, league_seasons: DataFrame) -> DataFrame:
    """Athlete rows of open seasons with the inputs of the appearance model: status and role as 0/1,
    and the share of up to 3 earlier rows in which the athlete played (0 without any)."""
    earlier = entity_window([*GROUP, "entity_id"]).rowsBetween(-FT.TRAILING_ROWS, -1)
    rows = features.where(F.col("entity_id").isNotNull()).select(*KEY, "status", "role", "played").join(
        open_seasons(league_seasons), GROUP)
    indicators = [F.col(c).eqNullSafe(F.lit(v)).cast("double").alias(f"{c}_{v}")
                  for c, levels in (("status", STATUS_LEVELS), ("role", FT.ROLE_LEVELS)) for v in levels]
    share = F.avg(F.col("played").eqNullSafe(F.lit(1)).cast("double")).over(earlier)
    return rows.select(*KEY, "current_period", "played", *indicators, F.coalesce(share, F.lit(0.0)).alias("recent_share"))


def forecast_appearances(features: DataFrame, league_seasons: DataFrame, points: DataFrame) -> DataFrame:
    """The chance that each athlete takes the field in the current round of an open season, and the
    points to expect given that chance.

    Each league-season has its own logistic model, fitted on all athlete rows of rounds 2..c-3,
    played or not. Without such rows the chance is null.
    """
    rows = appearance_rows(features, league_seasons)
    past = rows.where((F.col("period") >= 2) & (F.col("period") <= F.col("current_period") - 3) & F.col("played").isNotNull())
    models = logistic.fit_logistic(past, GROUP, APPEARANCE_INPUTS, "played")
    current = rows.where(F.col("period") == F.col("current_period")).join(models, GROUP, "left").join(points, KEY, "left")
    chance = logistic.chance(APPEARANCE_INPUTS)
    return current.select(*KEY, chance.alias("play_chance"), (chance * F.col("points_forecast")).alias("expected_points"))


def recent_errors(features: DataFrame, league_seasons: DataFrame) -> DataFrame:
    """Points minus their unrounded prediction for every athlete who played in the two rounds before the current one."""
    models, names = points_model(features, league_seasons)
    rows = FT.model_rows(features, league_seasons).where(F.col("split") == "eval")
    scored = with_points_prediction(rows, models, names)
    return scored.select(*KEY, "role", (F.col("points") - F.col("prediction")).alias("error")).where("error is not null")
