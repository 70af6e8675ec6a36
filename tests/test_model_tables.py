"""Tables around the points model, recomputed with pandas, and the list of wanted histories."""

import numpy as np
import pytest

from panelkit.plans import features as FT
from panelkit.plans import forecast as FC
from panelkit.plans import ingest as I
from panelkit.plans.context import Job
from tests.helpers import landing


@pytest.fixture(scope="module")
def job(spark, tiny):
    return Job.from_folder(spark, tiny)


def test_scaled_design_matrix(job):
    seasons, names = job.landing.league_seasons, FT.model_features(job.features)
    rows = FT.with_model_features(FT.model_rows(job.features, seasons).where("split IS NOT NULL")).select(
        *FC.KEY, "split", "points", *names).toPandas()
    got = {tuple(r[k] for k in FC.KEY): r for r in FC.scaled_design_matrix(job.features, seasons).collect()}
    assert len(got) == len(rows) > 0
    for _, group in rows.groupby(FC.GROUP):
        x = group[names].astype(float)
        train = group["split"] == "train"
        if not train.any():
            continue
        x = x.fillna(x[train].mean()).fillna(0.0)
        low, span = x[train].min(), (x[train].max() - x[train].min()).replace(0.0, 1.0)
        for key, split, expected in zip(group[FC.KEY].itertuples(index=False, name=None), group["split"], ((x - low) / span).to_numpy()):
            assert np.allclose(got[key].features, expected)
            assert split != "test" or got[key].label is None


def test_wanted_histories(spark):
    page = {"clubes": {"a": {"id": 5, "nome_fantasia": "Alfa"}}, "status": {"c": {"id": 7, "nome": "Provável"}},
            "posicoes": {"b": {"id": 1, "nome": "Meia"}, "t": {"id": 6, "nome": "Técnico"}},
            "atletas": [{"atleta_id": a, "apelido": "N", "clube_id": 5, "posicao_id": role, "status_id": 7}
                        for a, role in ((1, 1), (2, 1), (3, 6), (4, 1))]}
    # The second body is deliberately corrupted.
    tables = landing(spark, market=[(1, 200, page)], histories=[(1, 200, {"rodadas": []}), (2, 200, '{"rodadas": ['), (3, 200, {"rodadas": []})])
    wanted = I.wanted_histories(tables.market_pages, tables.history_payloads).collect()
    assert sorted((r.entity_id, r.has_history) for r in wanted) == [(1, True), (2, False), (4, False)]
