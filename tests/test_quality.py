"""Landing quality counts on made-up payload rows: repeats, rejects, superseded and late fetches."""

import datetime as dt

from panelkit.sources import payloads as P

T = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
GOOD = '{"preco": 1.0, "mpv": 1, "rodadas": []}'


def test_quality_counts_and_latest(spark):
    day = dt.timedelta(days=1)
    rows = [
        (1, 2026, 7, T + 7 * day, T + 7 * day, 200, GOOD),          # newest fetch
        (1, 2026, 7, T + 7 * day, T + 7 * day, 200, GOOD),          # exact repeat
        (1, 2026, 7, T, T + 9 * day, 200, GOOD.replace("1.0", "0.5")),  # older fetch landing later
        (1, 2026, 7, T + 8 * day, T + 8 * day, 503, "<html>busy</html>"),  # newer but rejected
        (1, 2026, 8, T, T, 200, None),
    ]
    hist = spark.createDataFrame(rows, "league_id bigint, season int, entity_id bigint, fetched_at timestamp, "
                                       "landed_at timestamp, http_status int, body string")
    empty_market = spark.createDataFrame([], "league_id bigint, season int, snapshot_at timestamp, page int, "
                                             "fetched_at timestamp, http_status int, body string")
    empty_match = spark.createDataFrame([], "league_id bigint, season int, period int, fetched_at timestamp, "
                                            "landed_at timestamp, body string")
    q = P.ingest_quality_counts(empty_market, empty_match, hist).collect()
    assert len(q) == 1
    r = q[0]
    assert (r.landed, r.repeats, r.rejected, r.superseded, r.late) == (5, 1, 2, 1, 1)
    latest = {x.entity_id: x for x in P.latest_history_payloads(hist).collect()}
    assert set(latest) == {7}
    assert latest[7].body == GOOD and latest[7].n_fetches == 3
