"""Event counters widened into columns."""

from panelkit.plans.ingest import widen_counters
from tests.helpers import landing, rows


def test_columns_come_from_the_newest_payloads(spark):
    entry = lambda period, scouts: {"rodada": period, "scouts": scouts}
    body = lambda *entries: {"atleta_id": 7, "preco": 1.0, "mpv": 1.0, "rodadas": list(entries)}
    landed = landing(spark, histories=[(7, 200, body(entry(1, {"OLD": 1}))), (7, 200, body(entry(1, {"G": 2, "A": None}), entry(2, None)))])
    wide = widen_counters(landed.history_payloads)
    assert {c for c in wide.columns if c.startswith("n_")} == {"n_G", "n_A"}
    assert rows(wide, "entity_id", "period", "n_G", "n_A") == [(7, 1, 2.0, 0.0), (7, 2, 0.0, 0.0)]
