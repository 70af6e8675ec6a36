"""Ingest: landed payloads to the athlete dimension, team schedule and athlete panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import clean_number, played_flag, to_double
from panelkit.operators.nested import (
    counter_value,
    discover_codes,
    first_listing,
    has_id,
    lookup_by_id,
    map_to_rows,
)
from panelkit.operators.timelines import with_timelines
from panelkit.sources import payloads as P
from panelkit.sources.rules import order_codes, weight_maps
from panelkit.sources.tables import Landing

COACH = "Técnico"
KEY = P.HISTORY_KEY


# ---------------------------------------------------------------- market pages

def market_dimensions(market_pages: DataFrame) -> DataFrame:
    """Distinct team, role and status lookup rows of every accepted market page."""
    accepted = P.parse_market(market_pages).where(F.col("reason").isNull())
    keep = ["league_id", "season"]
    parts = [
        map_to_rows(accepted, keep, "doc.clubes", {"id": "id", "name": "nome_fantasia"}).withColumn("kind", F.lit("team")),
        map_to_rows(accepted, keep, "doc.posicoes", {"id": "id", "name": "nome"}).withColumn("kind", F.lit("role")),
        map_to_rows(accepted, keep, "doc.status", {"id": "id", "name": "nome"}).withColumn("kind", F.lit("status")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.select(
        F.col("league_id").cast("bigint"), F.col("season").cast("int"), "kind",
        F.col("id").cast("bigint"), F.col("name"),
    ).distinct()


def market_athletes(market_pages: DataFrame) -> DataFrame:
    """One raw row per athlete entry of each accepted page (newest fetch of each page)."""
    pages = P.latest_accepted(P.parse_market(market_pages), P.PAGE_KEY, ["doc"])
    rows = pages.select(*P.PAGE_KEY, F.posexplode("doc.atletas").alias("position", "a"))
    return rows.select(
        F.col("league_id").cast("bigint"), F.col("season").cast("int"), "snapshot_at", F.col("page").cast("int"),
        F.col("position").cast("int"),
        F.col("a.atleta_id").alias("entity_id"), F.col("a.apelido").alias("name"),
        F.col("a.rodada_id").alias("rodada_id"), F.col("a.clube_id").alias("team_id"),
        F.col("a.posicao_id").alias("role_id"), F.col("a.status_id").alias("status_id"),
    )


def _resolved_listings(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Athlete listings of parsed pages with their lookups resolved against the same page."""
    doc = F.col("doc")
    teams, roles, statuses = F.map_values(doc["clubes"]), F.map_values(doc["posicoes"]), F.map_values(doc["status"])
    resolved = F.transform(
        doc["atletas"],
        lambda a: F.struct(
            a["atleta_id"].alias("entity_id"),
            a["apelido"].alias("name"),
            a["clube_id"].alias("team_id"),
            lookup_by_id(teams, a["clube_id"], "nome_fantasia").alias("team"),
            lookup_by_id(roles, a["posicao_id"], "nome").alias("role"),
            lookup_by_id(statuses, a["status_id"], "nome").alias("status"),
            has_id(teams, a["clube_id"]).alias("team_ok"),
            has_id(roles, a["posicao_id"]).alias("role_ok"),
            has_id(statuses, a["status_id"]).alias("status_ok"),
        ),
    )
    return pages.select(*keep, F.posexplode(resolved).alias("position", "a")).select(*keep, "position", "a.*")


def _snapshot_listings(market_pages: DataFrame) -> DataFrame:
    """Resolved athlete listings of the newest snapshot of each league-season."""
    return _resolved_listings(P.latest_market_pages(market_pages), ["league_id", "season", "page"])


DIMENSION_FIELDS = ["name", "team_id", "team", "role", "status"]


def entity_dimension(market_pages: DataFrame) -> DataFrame:
    """Typed athlete dimension from the newest market snapshot of each league-season.

    Athletes whose team, role or status id is missing from the page's lookups are
    dropped; an athlete on several pages is taken from the lowest page number.
    """
    listings = _snapshot_listings(market_pages).where(F.col("team_ok") & F.col("role_ok") & F.col("status_ok"))
    best = listings.groupBy("league_id", "season", "entity_id").agg(
        F.min_by(F.struct(*DIMENSION_FIELDS), F.struct("page", "position")).alias("_a")
    )
    return best.select(
        F.col("league_id").cast("bigint"), F.col("season").cast("int"), F.col("entity_id").cast("bigint"),
        *[F.col(f"_a.{f}").alias(f) for f in DIMENSION_FIELDS],
    )


def entity_dimension_history(market_pages: DataFrame) -> DataFrame:
    """Versions of every athlete's name, team, role and status over all market snapshots.

    Neighbouring snapshots in which nothing changed form one version; snapshots without
    the athlete neither end nor split one. ``valid_to`` is the start of the next version,
    null for the newest.
    """
    pages = P.latest_accepted(P.parse_market(market_pages), P.PAGE_KEY, ["doc"])
    listings = _resolved_listings(pages, P.PAGE_KEY).where(F.col("team_ok") & F.col("role_ok") & F.col("status_ok"))
    states = listings.groupBy(*KEY, "snapshot_at").agg(
        F.min_by(F.struct(*DIMENSION_FIELDS), F.struct("page", "position")).alias("state"))
    in_time = Window.partitionBy(*KEY).orderBy("snapshot_at")
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(in_time))
    numbered = states.withColumn("_changed", changed.cast("int")).withColumn("_version", F.sum("_changed").over(in_time))
    versions = numbered.groupBy(*KEY, "_version").agg(
        F.min("snapshot_at").alias("valid_from"), F.max("snapshot_at").alias("last_seen"),
        F.min_by("state", "snapshot_at").alias("state"))
    return versions.select(
        F.col("league_id").cast("bigint"), F.col("season").cast("int"), F.col("entity_id").cast("bigint"), "valid_from",
        F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("_version")).alias("valid_to"), "last_seen",
        *[F.col("state")[f].alias(f) for f in DIMENSION_FIELDS],
    )


def dimension_drops(market_pages: DataFrame) -> DataFrame:
    """Athletes of the newest snapshots the dimension drops, one row per failed lookup."""
    listings = _snapshot_listings(market_pages)
    kept = listings.where(F.col("team_ok") & F.col("role_ok") & F.col("status_ok")).select(
        "league_id", "season", "entity_id"
    ).distinct()
    failed = listings.select(
        "league_id", "season", "entity_id",
        F.explode(F.array_compact(F.array(
            F.when(~F.col("team_ok"), F.lit("team")),
            F.when(~F.col("role_ok"), F.lit("role")),
            F.when(~F.col("status_ok"), F.lit("status")),
        ))).alias("reason"),
    )
    return failed.join(kept, ["league_id", "season", "entity_id"], "left_anti").distinct().select(
        F.col("league_id").cast("bigint"), F.col("season").cast("int"), F.col("entity_id").cast("bigint"), "reason"
    )


# ---------------------------------------------------------------- fixtures

def _fixture_sides(match_payloads: DataFrame) -> DataFrame:
    """Home and away rows of every match (both ids present) of the newest accepted payloads."""
    latest = P.latest_match_docs(match_payloads)
    matches = latest.select(*P.MATCH_KEY, F.posexplode("doc.partidas").alias("match_pos", "m")).where(
        F.col("m.clube_casa_id").isNotNull() & F.col("m.clube_visitante_id").isNotNull()
    )
    sides = F.array(
        F.struct(F.col("m.clube_casa_id").alias("team_id"), F.col("m.clube_visitante_id").alias("opponent_id"),
                 F.lit(True).alias("is_home")),
        F.struct(F.col("m.clube_visitante_id").alias("team_id"), F.col("m.clube_casa_id").alias("opponent_id"),
                 F.lit(False).alias("is_home")),
    )
    return matches.select(*P.MATCH_KEY, "match_pos", F.inline(sides))


def team_schedule(match_payloads: DataFrame) -> DataFrame:
    """One fixture row per team and round; a home row beats an away row, then the first listed match."""
    sides = _fixture_sides(match_payloads)
    best = sides.groupBy(*P.MATCH_KEY, "team_id").agg(
        F.min_by(F.struct("opponent_id", "is_home"), F.struct(~F.col("is_home"), F.col("match_pos"))).alias("_f")
    )
    return best.select(
        F.col("league_id").cast("bigint"), F.col("season").cast("int"), F.col("period").cast("int"),
        F.col("team_id").cast("bigint"), F.col("_f.opponent_id").cast("bigint").alias("opponent_id"),
        F.col("_f.is_home").alias("is_home"),
    )


def fixtures_to_date(match_payloads: DataFrame, league_seasons: DataFrame) -> DataFrame:
    """Landed fixture payloads of rounds up to the current one (all rounds of closed seasons)."""
    seasons = league_seasons.select("league_id", "season", "current_period")
    reached = match_payloads.join(seasons, ["league_id", "season"]).where(
        F.col("current_period").isNull() | (F.col("period") <= F.col("current_period")))
    return reached.select(*match_payloads.columns)


def schedule_anomalies(match_payloads: DataFrame, market_pages: DataFrame) -> DataFrame:
    """Per round: teams listed in more than one match, known teams missing, and unknown ids."""
    latest = P.latest_match_docs(match_payloads)
    appearances = latest.select(*P.MATCH_KEY, F.posexplode("doc.partidas").alias("match_pos", "m")).select(
        *P.MATCH_KEY, "match_pos",
        F.explode(F.array_compact(F.array_distinct(F.array("m.clube_casa_id", "m.clube_visitante_id")))).alias("team_id"),
    )
    per_team = appearances.groupBy(*P.MATCH_KEY, "team_id").agg(F.count_distinct("match_pos").alias("n"))
    accepted = P.parse_market(market_pages).where(F.col("reason").isNull())
    known = map_to_rows(accepted, ["league_id", "season"], "doc.clubes", {"team_id": "id"}).where(
        F.col("team_id").isNotNull()
    ).distinct()
    rounds = latest.select(*P.MATCH_KEY)
    repeated = per_team.where(F.col("n") > 1).select(*P.MATCH_KEY, "team_id", F.lit("repeated").alias("kind"))
    unknown = per_team.join(known, ["league_id", "season", "team_id"], "left_anti").select(
        *P.MATCH_KEY, "team_id", F.lit("unknown").alias("kind")
    )
    missing = rounds.join(known, ["league_id", "season"]).join(
        per_team.select(*P.MATCH_KEY, "team_id"), [*P.MATCH_KEY, "team_id"], "left_anti"
    ).select(*P.MATCH_KEY, "team_id", F.lit("missing").alias("kind"))
    return repeated.unionByName(unknown).unionByName(missing).select(
        F.col("league_id").cast("bigint"), F.col("season").cast("int"), F.col("period").cast("int"),
        F.col("team_id").cast("bigint"), "kind",
    )


# ---------------------------------------------------------------- histories

def _accepted_history_keys(history_payloads: DataFrame) -> DataFrame:
    return P.parse_histories(history_payloads).where(F.col("reason").isNull()).select(*KEY).distinct()


def wanted_histories(market_pages: DataFrame, history_payloads: DataFrame) -> DataFrame:
    """Non-coach athletes of the dimension and whether an accepted history exists for them."""
    dim = entity_dimension(market_pages).where(~F.col("role").eqNullSafe(F.lit(COACH)))
    have = _accepted_history_keys(history_payloads).withColumn("_have", F.lit(True))
    return dim.join(have, KEY, "left").select(
        *KEY, "role", F.coalesce(F.col("_have"), F.lit(False)).alias("has_history")
    )


def history_rounds(history_payloads: DataFrame) -> DataFrame:
    """One raw row per round entry of the newest accepted history payloads."""
    latest = P.latest_accepted(P.parse_histories(history_payloads), KEY, ["doc"])
    rows = latest.select(*KEY, F.posexplode("doc.rodadas").alias("position", "e"))
    scouts = F.col("e.scouts")
    n_codes = F.coalesce(F.size(F.filter(F.map_values(scouts), lambda v: v.isNotNull())), F.lit(0))
    return rows.select(
        *KEY, F.col("position").cast("int"), F.col("e.rodada").alias("period"),
        F.col("e.status_pre").alias("status"), F.col("e.entrou_em_campo").alias("played_raw"),
        F.col("e.mpv").alias("mpv_raw"), clean_number(F.col("e.mpv")).alias("mpv"),
        to_double(F.col("e.preco.open")).alias("open_price"), to_double(F.col("e.pontos.num")).alias("points"),
        F.when(scouts.isNull(), F.lit(0)).otherwise(n_codes).cast("int").alias("n_codes"),
    )


def _latest_round_entries(history_payloads: DataFrame) -> DataFrame:
    """Round entries of the newest payloads, first listing of a repeated round only."""
    latest = P.latest_history_docs(history_payloads)
    return latest.select(*KEY, F.inline(first_listing(F.col("doc.rodadas"), "rodada")))


def payload_codes(history_payloads: DataFrame) -> list[str]:
    """Counter codes present in any accepted history payload."""
    accepted = P.parse_histories(history_payloads).where(F.col("reason").isNull())
    return discover_codes(accepted.select(F.explode("doc.rodadas.scouts").alias("scouts")))


def counter_code_list(landing: Landing, latest: DataFrame | None = None) -> list[str]:
    """Codes of the scoring rules plus those found in accepted payloads, in column order.

    With ``latest`` from ``latest_history_docs(..., with_codes=True)`` the payload
    codes are read from its ``codes_seen`` column instead of parsing again.
    """
    rule_codes = {r["code"] for r in landing.scoring_rules.select("code").distinct().collect()}
    if latest is None:
        found = payload_codes(landing.history_payloads)
    else:
        seen = latest.select(F.explode("codes_seen").alias("code")).distinct().collect()
        found = sorted(r["code"] for r in seen if r["code"] is not None)
    return order_codes(rule_codes, found)


def widen_counters(history_payloads: DataFrame, codes: list[str] | None = None,
                   rule_codes: list[str] | None = None) -> DataFrame:
    """Sparse counter maps to one raw count column ``n_<code>`` per code (0 when absent).

    Without ``codes``, the codes of the newest payloads are used, ordered like the panel's
    counter columns (``rule_codes`` only decide that order).
    """
    if codes is None:
        found = discover_codes(P.latest_history_docs(history_payloads).select(F.explode("doc.rodadas.scouts").alias("scouts")))
        codes = [c for c in order_codes(rule_codes or [], found) if c in set(found)]
    entries = _latest_round_entries(history_payloads)
    return entries.select(
        *KEY, F.col("rodada").alias("period"),
        *[F.coalesce(counter_value(F.col("scouts"), c), F.lit(0.0)).alias(f"n_{c}") for c in codes],
    )


def weight_counters(landing: Landing) -> DataFrame:
    """Long form: every non-zero count times the weight of the league's rule set."""
    entries = _latest_round_entries(landing.history_payloads)
    counts = entries.select(*KEY, F.col("rodada").alias("period"), F.explode("scouts").alias("code", "count")).where(
        F.col("count").isNotNull() & (F.col("count") != 0))
    seasons = landing.league_seasons.select("league_id", "season", "rule_set_id")
    rules = landing.scoring_rules.select("rule_set_id", "code", "weight")
    joined = counts.join(seasons, ["league_id", "season"], "left").join(rules, ["rule_set_id", "code"], "left")
    return joined.select(
        F.col("league_id").cast("bigint"), F.col("season").cast("int"), F.col("entity_id").cast("bigint"),
        F.col("period").cast("int"), "code", "count", "weight",
        (F.col("count") * F.coalesce(F.col("weight"), F.lit(1.0))).alias("weighted"),
    )


def points_reconciliation(history: DataFrame, league_seasons: DataFrame, scoring_rules: DataFrame) -> DataFrame:
    """Played rounds whose points differ from the weighted events of the league's own rule set.

    The panel's counters are weighted already, so the score is their sum over the codes
    the rule set knows. All three numbers are rounded to hundredths.
    """
    rules = league_seasons.select("league_id", "season", "rule_set_id").join(weight_maps(scoring_rules), "rule_set_id", "left")
    played = history.where((F.col("played") == 1) & F.col("points").isNotNull()).join(
        rules.drop("rule_set_id"), ["league_id", "season"], "left")
    scored = F.lit(0.0)
    for c in history.columns:
        if c.startswith("scout_"):
            known = F.map_contains_key("weights", c.removeprefix("scout_"))
            scored = scored + F.when(known, F.col(c)).otherwise(F.lit(0.0))
    rows = played.select(*KEY, "period", F.round("points", 2).alias("points"), F.round(scored, 2).alias("scored"),
                         F.round(F.col("points") - scored, 2).alias("difference"))
    return rows.where(F.col("difference") != 0)


def counter_codes(landing: Landing) -> DataFrame:
    """Every counter code of the newest payloads, how often it occurs and how many rule sets weight it."""
    latest = P.latest_history_docs(landing.history_payloads)
    counts = latest.select(F.explode("doc.rodadas").alias("e")).select(F.explode("e.scouts").alias("code", "count"))
    per_code = counts.groupBy("code").agg(
        F.count("count").alias("n_rounds"),
        F.sum("count").alias("total"),
    )
    weighted = landing.scoring_rules.groupBy("code").agg(F.count_distinct("rule_set_id").alias("weighted_sets"))
    return per_code.join(weighted, "code", "left").select(
        "code", F.col("n_rounds").cast("bigint"), F.col("total").cast("double"),
        F.coalesce(F.col("weighted_sets"), F.lit(0)).cast("bigint").alias("weighted_sets"),
    )


def history_gaps(landing: Landing) -> DataFrame:
    """Athlete-seasons of open seasons whose record count plus one differs from the current round."""
    latest = P.latest_history_docs(landing.history_payloads)
    seasons = landing.league_seasons.where(F.col("current_period").isNotNull()).select(
        "league_id", "season", "current_period"
    )
    rounds = F.array_distinct(F.col("doc.rodadas.rodada"))
    out = latest.join(seasons, ["league_id", "season"]).select(
        *KEY,
        F.size(rounds).cast("int").alias("n_rounds"),
        (F.size(rounds) + 1).cast("int").alias("count_next"),
        F.array_min(rounds).cast("int").alias("first_round"),
        F.array_max(rounds).cast("int").alias("last_round"),
        F.col("current_period").cast("int"),
    )
    return out.withColumn("gap", F.col("count_next") != F.col("current_period"))


HISTORY_BASE_COLUMNS = [
    "league_id", "season", "entity_id", "period", "status", "played", "points", "points_prev",
    "price_prev", "price", "mpv_prev", "mpv",
]


TRAILING_ROWS = 3
DIMENSION_COLUMNS = ["name", "team_id", "team", "role"]
FIXTURE_COLUMNS = ["opponent_id", "is_home"]


def entity_history(landing: Landing, codes: list[str] | None = None, dimension: DataFrame | None = None,
                   latest: DataFrame | None = None) -> DataFrame:
    """Athlete-by-round panel from the newest accepted history payload of each athlete-season.

    ``latest`` may hold the newest documents already selected (for example a
    checkpoint shared by several steps). One row per listed round (first listing
    of a repeated round) with weighted counters ``scout_<code>``, plus, for open seasons, a forecast row at the
    current round carrying the market price, mpv and status. ``points_prev``
    is the previous row's points; ``price`` and ``mpv`` are the next row's
    opening values. Coaches are left out.
    """
    if codes is None:
        codes = counter_code_list(landing)
    return athlete_rows(landing, codes, [*HISTORY_BASE_COLUMNS, *[f"scout_{c}" for c in codes]], dimension, latest)


def athlete_rows(landing: Landing, codes: list[str], columns: list[str], dimension: DataFrame | None = None,
                 latest: DataFrame | None = None, schedule: DataFrame | None = None) -> DataFrame:
    """The named ``columns`` of the athlete panel: those of the panel itself, trailing means and, with
    ``schedule``, the athlete's current team and role and that team's fixture in the row's round.

    All lookups are joined to the documents, one row per athlete-season, before these become rows.
    """
    if dimension is None:
        dimension = entity_dimension(landing.market_pages)
    if latest is None:
        latest = P.latest_history_docs(landing.history_payloads)
    dim = dimension.select(*KEY, *DIMENSION_COLUMNS, F.col("status").alias("_dim_status"))
    weights = F.array(*[F.coalesce(F.try_element_at("weights", F.lit(c)), F.lit(1.0)) for c in codes])
    seasons = landing.league_seasons.select("league_id", "season", "rule_set_id", "current_period").join(
        weight_maps(landing.scoring_rules), "rule_set_id", "left").select(
        "league_id", "season", "current_period", weights.cast("array<double>").alias("_weights"))
    docs = (
        latest.select(*KEY, "doc").join(dim, KEY, "left")
        .where(~F.col("role").eqNullSafe(F.lit(COACH)))
        .join(seasons, ["league_id", "season"], "left")
    )
    carried = []
    if schedule is not None:
        by_team = schedule.groupBy("league_id", "season", "team_id").agg(F.map_from_entries(F.collect_list(
            F.struct("period", F.struct(*FIXTURE_COLUMNS)))).alias("_fixtures"))
        docs = docs.join(by_team, ["league_id", "season", "team_id"], "left")
        carried = [*DIMENSION_COLUMNS, "_fixtures"]
    # The entry of the forecast row has the shape of a listed one; its place after the last listed entry tells it apart.
    forecast_entry = F.struct(
        F.col("current_period").cast("int").alias("rodada"),
        F.col("_dim_status").alias("status_pre"),
        F.lit(None).cast("string").alias("entrou_em_campo"),
        F.col("doc.mpv").alias("mpv"),
        F.lit(None).cast("map<string,double>").alias("scouts"),
        F.struct(F.col("doc.preco").alias("open")).alias("preco"),
        F.lit(None).cast("struct<num:double>").alias("pontos"),
    )
    listed = docs.select(
        *KEY, "_weights", *carried, first_listing(F.col("doc.rodadas"), "rodada").alias("_listed"),
        F.when(F.col("current_period").isNull(), F.array()).otherwise(F.array(forecast_entry)).alias("_forecast"))
    entries = listed.select(*KEY, "_weights", *carried, F.size("_listed").alias("_n"),
                            F.posexplode(F.concat("_listed", "_forecast")).alias("_pos", "e"))
    fixture = F.try_element_at("_fixtures", F.col("e.rodada"))
    first = F.col("_pos") == 0
    rows = entries.select(
        F.col("league_id").cast("bigint"), F.col("season").cast("int"), F.col("entity_id").cast("bigint"),
        F.col("e.rodada").alias("period"), F.col("e.status_pre").alias("status"),
        F.when(F.col("_pos") < F.col("_n"), played_flag(F.col("e.entrou_em_campo"))).cast("int").alias("played"),
        F.col("e.pontos.num").alias("points"), F.col("e.preco.open").alias("price_prev"),
        clean_number(F.col("e.mpv")).alias("mpv_prev"), F.col("e.scouts").alias("scouts"),
        first.alias("_first"), F.when(first, F.col("_weights")).alias("_weights"),
        *(DIMENSION_COLUMNS if carried else []), *[fixture[c].alias(c) for c in FIXTURE_COLUMNS if carried])
    return with_timelines(rows, codes, TRAILING_ROWS, columns)
