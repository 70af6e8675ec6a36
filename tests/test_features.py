"""Window features on a small panel built in the test (values made up)."""

from pyspark.sql import functions as F

from panelkit.plans import features as FT
from panelkit.plans.context import Job
from tests.helpers import landing

PANEL = [
    (1, 1, 2.0, 10.0), (1, 2, 4.0, 11.0), (1, 3, None, 12.0), (1, 4, 9.0, 13.0), (1, 5, None, 17.0),
    (2, 1, 1.0, 5.0), (2, 3, 3.0, 6.0),
]


def _panel(spark):
    df = spark.createDataFrame([(1, 2026, e, p, pts, o) for e, p, pts, o in PANEL],
                               "league_id bigint, season int, entity_id bigint, period int, points double, "
                               "price_prev double")
    return df.withColumns({"mpv_prev": F.lit(1.0), "scout_G": F.col("points")})


def test_trailing_means_count_rows_per_athlete(spark):
    out = {(r.entity_id, r.period): r for r in FT.with_trailing_means(_panel(spark)).collect()}
    assert out[(1, 1)].points_mean is None and out[(1, 1)].price_mean == 10.0
    assert out[(1, 2)].points_mean == 2.0 and out[(1, 2)].price_mean == 10.5
    assert out[(1, 3)].points_mean == 3.0 and out[(1, 3)].price_mean == 11.0
    assert out[(1, 4)].points_mean == 3.0 and out[(1, 4)].price_mean == 12.0
    assert out[(1, 5)].points_mean == 6.5 and out[(1, 5)].price_mean == 14.0
    # athlete 2 never sees athlete 1's rows
    assert out[(2, 1)].points_mean is None and out[(2, 3)].points_mean == 1.0 and out[(2, 3)].price_mean == 5.5
    assert out[(1, 5)].scout_G_mean == 6.5


def test_results_do_not_depend_on_partitioning(spark):
    a = FT.with_trailing_means(_panel(spark)).orderBy("entity_id", "period").collect()
    b = FT.with_trailing_means(_panel(spark).repartition(5)).orderBy("entity_id", "period").collect()
    assert a == b


def test_split_of_rounds(spark):
    df = spark.createDataFrame([(p, 12) for p in range(1, 13)], "period int, c int")
    got = [r.s for r in df.select(FT.split_of("period", "c").alias("s")).orderBy(F.col("period")).collect()]
    assert got == [None] + ["train"] * 8 + ["eval", "eval", "test"]


def test_features_and_panel_come_from_one_pass(spark):
    lookups = {"clubes": {"7": {"id": 7, "nome_fantasia": "Sete"}}, "posicoes": {"5": {"id": 5, "nome": "Atacante"}},
               "status": {"7": {"id": 7, "nome": "Provável"}}}
    athlete = {"atleta_id": 1, "apelido": "Um", "rodada_id": 2, "clube_id": 7, "posicao_id": 5, "status_id": 7}
    played = [{"rodada": n, "status_pre": "Provável", "entrou_em_campo": True, "mpv": "2.5", "preco": {"open": 10 + n},
               "pontos": {"num": n}, "scouts": {"G": n, "XX": "2", "A": "many"}} for n in (1, 2)]
    tables = landing(spark, market=[(1, 200, {**lookups, "atletas": [athlete]})],
                     histories=[(1, 200, {"preco": 13, "mpv": "3", "rodadas": played})])
    job, alone = Job(spark, tables), Job(spark, tables)
    assert job.features.count() == 3 and "history" not in job.__dict__
    expected = alone.history.orderBy("period").collect()
    assert job.history.columns == alone.history.columns and job.history.orderBy("period").collect() == expected
    assert [(r.scout_G, r.scout_A, r.scout_XX) for r in expected] == [(8.0, 0.0, 2.0), (16.0, 0.0, 2.0), (None, None, None)]
