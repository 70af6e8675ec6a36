"""Least squares from distributed factors against numpy on the same rows."""

import numpy as np
from pyspark.sql import functions as F

from panelkit.operators import regression as R
from panelkit.plans import features as FT
from panelkit.plans import forecast as FC
from panelkit.plans.context import Job


def test_fixture_line(spark):
    train = spark.createDataFrame([(1, 0.0, 1.0, 1), (1, 1.0, 3.0, 2), (1, 2.0, 5.0, 2), (1, 3.0, 7.0, 3)],
                                  "g int, x double, y double, p int")
    models = R.fit_models(R.summaries(train, ["g"], ["x"], "y"), ["g"], 1).collect()[0]
    assert abs(models.intercept - 1.0) < 1e-9 and abs(models.coef[0] - 2.0) < 1e-9
    ev = spark.createDataFrame([(1, 4.0, 10.0), (1, 5.0, 10.5)], "g int, x double, y double")
    scored = ev.join(spark.createDataFrame([models]).select("g", "intercept", "coef", "impute"), "g")
    scored = scored.withColumn("pred", R.predict_expr(["x"]))
    got = scored.agg(*R.mse_r2(F.col("y"), F.col("pred"))).collect()[0]
    assert abs(got.mse - 0.625) < 1e-9 and abs(got.r2 + 9.0) < 1e-9


def test_constant_feature_dropped_and_nulls_imputed(spark):
    rows = [(1, 7.0, None if i == 2 else float(i), 2.0 * i + 1.0, 1) for i in range(6)]
    df = spark.createDataFrame(rows, "g int, c double, x double, y double, p int")
    m = R.fit_models(R.summaries(df, ["g"], ["c", "x"], "y"), ["g"], 2).collect()[0]
    assert m.kept == [False, True]
    # numpy on the imputed matrix
    x = np.array([r[2] for r in rows], dtype=float)
    x[np.isnan(x.astype(float))] = np.nanmean(x.astype(float))
    x = np.where(np.isnan(x), np.nanmean(x), x)
    X = np.column_stack([np.ones(6), x])
    beta, *_ = np.linalg.lstsq(X, np.array([r[3] for r in rows]), rcond=None)
    assert abs(m.intercept - beta[0]) < 1e-8 and abs(m.coef[1] - beta[1]) < 1e-8
    assert abs(m.impute[1] - np.mean([0, 1, 3, 4, 5])) < 1e-12


def test_points_model_matches_numpy(spark, sf001):
    job = Job.from_folder(spark, sf001)
    feats = job.features.persist()
    names = FT.model_features(feats)
    train = FT.with_model_features(FC.training_rows(feats, job.landing.league_seasons)).select(
        "league_id", "season", "points", *names).toPandas()
    models, _ = FC.points_model(feats, job.landing.league_seasons)
    current = FC.forecast_points(feats, job.landing.league_seasons)
    pdf = FT.with_model_features(
        feats.join(FC.open_seasons(job.landing.league_seasons), FC.GROUP).where("period = current_period")
    ).select("league_id", "season", "entity_id", *names).toPandas()
    got = current.toPandas().set_index(["league_id", "season", "entity_id"])["points_forecast"]
    for (lg, ss), g in train.groupby(["league_id", "season"]):
        X = g[names].astype(float)
        means = X.mean().fillna(0.0)
        X = X.fillna(means)
        keep = [c for c in names if X[c].max() > X[c].min()]
        A = np.column_stack([np.ones(len(X)), X[keep].to_numpy()])
        beta, *_ = np.linalg.lstsq(A, g["points"].to_numpy(float), rcond=None)
        cur = pdf[(pdf.league_id == lg) & (pdf.season == ss)]
        Xc = cur[names].astype(float).fillna(means)
        pred = beta[0] + Xc[keep].to_numpy() @ beta[1:]
        mine = got.loc[[(lg, ss, e) for e in cur.entity_id]].to_numpy()
        assert np.allclose(mine, pred, atol=1e-6), (lg, ss)
    feats.unpersist()


def test_inputs_that_nearly_repeat_each_other(spark):
    rng = np.random.default_rng(5)
    a = rng.uniform(0, 20, 2000)
    b = a + 1e-5 * rng.normal(size=2000)
    y = 3 + a + 1e5 * (b - a) + 0.1 * rng.normal(size=2000)
    rows = [(1, float(p), float(q), None if i % 7 == 0 else 1.0 + i % 3, float(v)) for i, (p, q, v) in enumerate(zip(a, b, y))]
    df = spark.createDataFrame(rows, "g int, a double, b double, c double, y double").repartition(5)
    m = R.fit_models(R.summaries(df, ["g"], ["a", "b", "c"], "y"), ["g"], 3).first()
    c = np.array([np.nan if r[3] is None else r[3] for r in rows])
    X = np.column_stack([np.ones(2000), a, b, np.where(np.isnan(c), np.nanmean(c), c)])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    error = lambda k: np.mean((y - X @ k) ** 2)
    assert error(np.array([m.intercept, *m.coef])) < error(beta) * (1 + 1e-6) < 0.011


def test_repeated_inputs_share_their_weight(spark):
    rows = [(1, float(i), 2.0 * i, 6.0 * i + 1) for i in range(9)]
    df = spark.createDataFrame(rows, "g int, a double, b double, y double")
    m = R.fit_models(R.summaries(df, ["g"], ["a", "b"], "y"), ["g"], 2).first()
    assert np.allclose([m.intercept, *m.coef], [1.0, 3.0, 1.5])
