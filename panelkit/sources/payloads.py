"""Declared payload schemas, acceptance rules and latest-fetch selection.

Every landed row is parsed once with ``from_json`` under a declared schema in
PERMISSIVE mode. A type mismatch anywhere fills the corrupt-record column, so
acceptance is a plain column test: no Python per row. Rows are then either
rejected with a reason or accepted; accepted rows compete per key, and the
greatest ``fetched_at`` wins (``landed_at`` never matters, so a late-landing
older fetch can not override a newer one).

Latest-per-key selection is a ``groupBy().agg(max_by(...))``: it is combined
map-side, so a hot league or athlete never funnels all its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.columns import to_double

CORRUPT = "_corrupt"
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}

# Market snapshot page: three id-keyed lookups and the athlete array.
MARKET_SCHEMA = (
    "clubes MAP<STRING, STRUCT<id: BIGINT, nome_fantasia: STRING>>, "
    "posicoes MAP<STRING, STRUCT<id: BIGINT, nome: STRING>>, "
    "status MAP<STRING, STRUCT<id: BIGINT, nome: STRING>>, "
    "atletas ARRAY<STRUCT<atleta_id: BIGINT, apelido: STRING, rodada_id: INT, "
    "clube_id: BIGINT, posicao_id: BIGINT, status_id: BIGINT>>, "
    f"{CORRUPT} STRING"
)

# One round's fixtures. Team ids may be null; the round comes from the key column.
MATCH_SCHEMA = (
    "partidas ARRAY<STRUCT<clube_casa_id: BIGINT, clube_visitante_id: BIGINT>>, "
    f"{CORRUPT} STRING"
)

# One athlete's season history. Only ``rodada`` must be an integer; flags, mpv,
# prices, points and counts are read as text and converted with try_cast so a
# value of an unexpected JSON type never rejects the document. Nested objects are
# parsed with the document where all have the declared shape. Otherwise they are read as
# text too and parsed on their own; one of another shape counts as missing.
_HISTORY_FIELDS = (
    "preco STRING, mpv STRING, "
    "rodadas ARRAY<STRUCT<rodada: INT, status_pre: STRING, entrou_em_campo: STRING, mpv: STRING, "
    "scouts: {scouts}, preco: {preco}, pontos: {pontos}>>, "
    f"{CORRUPT} STRING"
)
HISTORY_SCHEMA = _HISTORY_FIELDS.format(
    scouts="MAP<STRING, STRING>", preco="STRUCT<open: STRING>", pontos="STRUCT<num: STRING>")
LOOSE_HISTORY_SCHEMA = _HISTORY_FIELDS.format(scouts="STRING", preco="STRING", pontos="STRING")
# The same document with prices, points and counts as numbers, which is how nearly all of them are
# written: reading them as text first takes several times as long.
NUMBER_HISTORY_SCHEMA = _HISTORY_FIELDS.format(
    scouts="MAP<STRING, DOUBLE>", preco="STRUCT<open: DOUBLE>", pontos="STRUCT<num: DOUBLE>"
).replace("preco STRING", "preco DOUBLE")

MARKET_KEY = ["league_id", "season"]
PAGE_KEY = ["league_id", "season", "snapshot_at", "page"]
MATCH_KEY = ["league_id", "season", "period"]
HISTORY_KEY = ["league_id", "season", "entity_id"]

REJECT_COLUMNS = ["source", "league_id", "season", "entity_id", "period", "page", "fetched_at", "reason"]


def _with_doc(df: DataFrame, docs: Column) -> DataFrame:
    """Adds ``doc``, the body parsed once (``docs`` is an array of that one document).

    The parse is produced by a one-element generator: filters and projections
    above it read its output and can not inline (and so repeat) the parse.
    """
    return df.select("*", F.explode(docs).alias("doc"))


def _parsed(schema: str, **options: str) -> Column:
    return F.array(F.from_json(F.col("body"), schema, {**JSON_OPTIONS, **options}))


def _one_object(body: Column) -> Column:
    """Whether a body holds one JSON value and nothing after it, which the parser alone does not check."""
    return F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1


def _reason(http_status: Column | None, body: Column, shape_ok: Column) -> Column:
    """'http_error', 'null_body', 'malformed' or null for an accepted row."""
    reason = F.when(body.isNull(), F.lit("null_body")).when(~F.coalesce(shape_ok, F.lit(False)), F.lit("malformed"))
    if http_status is not None:
        reason = F.when(http_status.isNotNull() & (http_status != 200), F.lit("http_error")).otherwise(reason)
    return reason


def parse_market(pages: DataFrame) -> DataFrame:
    """Adds ``doc`` (parsed body) and ``reason`` (null when the page is accepted)."""
    doc = F.col("doc")
    shape_ok = (
        doc.isNotNull()
        & doc[CORRUPT].isNull()
        & doc["clubes"].isNotNull()
        & doc["posicoes"].isNotNull()
        & doc["status"].isNotNull()
        & doc["atletas"].isNotNull()
        & ~F.exists(doc["atletas"], lambda a: a.isNull() | a["atleta_id"].isNull())
        & _one_object(F.col("body"))
    )
    return _with_doc(pages, _parsed(MARKET_SCHEMA)).withColumn(
        "reason", _reason(F.col("http_status"), F.col("body"), shape_ok)
    )


def parse_matches(payloads: DataFrame) -> DataFrame:
    doc = F.col("doc")
    shape_ok = doc.isNotNull() & doc[CORRUPT].isNull() & doc["partidas"].isNotNull() & _one_object(F.col("body"))
    return _with_doc(payloads, _parsed(MATCH_SCHEMA)).withColumn(
        "reason", _reason(None, F.col("body"), shape_ok)
    )


def last_value_wins(m: Column) -> Column:
    """A map whose repeated keys keep only their last value, as JSON readers treat repeated names."""
    entries = F.map_entries(m)
    kept = F.filter(entries, lambda x, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)),
                                                    lambda y: y["key"] == x["key"]))
    return F.when(m.isNull(), m).otherwise(F.map_from_entries(kept))


def _opened(doc: Column) -> Column:
    """A loosely read history document with its nested objects parsed one by one."""
    return doc.withField("rodadas", F.transform(
        doc["rodadas"], lambda e: e.withField("scouts", F.from_json(e["scouts"], "MAP<STRING, STRING>"))
        .withField("preco", F.from_json(e["preco"], "open STRING"))
        .withField("pontos", F.from_json(e["pontos"], "num STRING"))))


def _in_numbers(doc: Column) -> Column:
    """A history document read as text, with prices, points and counts converted (null where they are no numbers)."""
    return doc.withField("preco", to_double(doc["preco"])).withField("rodadas", F.transform(
        doc["rodadas"], lambda e: e.withField("scouts", F.transform_values(e["scouts"], lambda _, count: to_double(count)))
        .withField("preco", F.struct(to_double(e["preco"]["open"]).alias("open")))
        .withField("pontos", F.struct(to_double(e["pontos"]["num"]).alias("num")))))


def parse_histories(payloads: DataFrame, numbers: bool = False, distinct_codes: bool = True) -> DataFrame:
    """Adds ``doc`` (parsed body) and ``reason`` (null when the payload is accepted).

    With ``numbers``, prices, points and counts of ``doc`` are doubles instead of text. A counter
    code that is named twice in one round keeps its last count; without ``distinct_codes`` both
    stay, in order, for readers that settle this themselves.
    """
    doc = F.col("doc")
    loose = F.transform(_parsed(LOOSE_HISTORY_SCHEMA), _opened)
    docs = F.transform(_parsed(HISTORY_SCHEMA), lambda d: F.when(d[CORRUPT].isNull(), d).otherwise(F.get(loose, F.lit(0))))
    if numbers:
        # Documents with anything else in these places are read as text.
        converted = F.transform(docs, _in_numbers)
        docs = F.transform(_parsed(NUMBER_HISTORY_SCHEMA, allowNonNumericNumbers="false"),
                           lambda d: F.when(d[CORRUPT].isNull(), d).otherwise(F.get(converted, F.lit(0))))
    shape_ok = (
        doc.isNotNull()
        & doc[CORRUPT].isNull()
        & doc["rodadas"].isNotNull()
        & ~F.exists(doc["rodadas"], lambda e: e.isNull() | e["rodada"].isNull())
        & _one_object(F.col("body"))
    )

    def repeats(e: Column) -> Column:
        return F.size(F.array_distinct(F.map_keys(e["scouts"]))) < F.size(e["scouts"])

    normalized = F.when(F.exists(doc["rodadas"], repeats), doc.withField("rodadas", F.transform(
        doc["rodadas"], lambda e: F.when(repeats(e), e.withField("scouts", last_value_wins(e["scouts"]))).otherwise(e)
    ))).otherwise(doc)
    # The reason is found first, so that rejects and filters on it leave the rest of the work out.
    judged = _with_doc(payloads, docs).withColumn("reason", _reason(F.col("http_status"), F.col("body"), shape_ok))
    return judged.withColumn("doc", normalized) if distinct_codes else judged


def row_id(cols: list[str]) -> Column:
    """Identity of a landed row: a digest of all its columns, body included."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols], F.col("body"))), 256)


def _distinct_rejects(parsed: DataFrame, source: str, cols: list[str], entity: bool, period: bool, page: bool,
                      with_row_id: bool = False) -> DataFrame:
    """One row per distinct landed row that is rejected (bodies are not shuffled)."""
    rejected = parsed.where(F.col("reason").isNotNull()).select(
        *[F.col(c) for c in cols], row_id(cols).alias("row_id"), "reason",
    ).dropDuplicates(["row_id"])
    extra = [F.concat(F.lit(source + ":"), F.col("row_id")).alias("row_id")] if with_row_id else []
    return rejected.select(
        F.lit(source).alias("source"),
        F.col("league_id").cast("bigint"),
        F.col("season").cast("int"),
        (F.col("entity_id") if entity else F.lit(None)).cast("bigint").alias("entity_id"),
        (F.col("period") if period else F.lit(None)).cast("int").alias("period"),
        (F.col("page") if page else F.lit(None)).cast("int").alias("page"),
        F.col("fetched_at"),
        F.col("reason"),
        *extra,
    )


MARKET_COLS = ["league_id", "season", "snapshot_at", "page", "fetched_at", "http_status"]
MATCH_COLS = ["league_id", "season", "period", "fetched_at", "landed_at"]
HISTORY_COLS = ["league_id", "season", "entity_id", "fetched_at", "landed_at", "http_status"]


def market_rejects(market_pages: DataFrame, with_row_id: bool = False) -> DataFrame:
    return _distinct_rejects(parse_market(market_pages), "market_pages", MARKET_COLS, False, False, True, with_row_id)


def match_rejects(match_payloads: DataFrame, with_row_id: bool = False) -> DataFrame:
    return _distinct_rejects(parse_matches(match_payloads), "match_payloads", MATCH_COLS, False, True, False,
                             with_row_id)


def history_rejects(history_payloads: DataFrame, with_row_id: bool = False) -> DataFrame:
    return _distinct_rejects(parse_histories(history_payloads), "history_payloads", HISTORY_COLS, True, False, False,
                             with_row_id)


def payload_rejects(market_pages: DataFrame, match_payloads: DataFrame, history_payloads: DataFrame) -> DataFrame:
    """Quarantine of every distinct landed row that can not be used, with its reason."""
    return (
        market_rejects(market_pages)
        .unionByName(match_rejects(match_payloads))
        .unionByName(history_rejects(history_payloads))
    )


def latest_accepted(parsed: DataFrame, key: list[str], carry: list[str]) -> DataFrame:
    """Per key, the accepted row with the greatest fetched_at, carrying ``carry`` columns.

    Rows sharing that fetched_at are repeats of one fetch, so any of them is the answer.
    """
    accepted = parsed.where(F.col("reason").isNull())
    picked = accepted.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in carry]), F.col("fetched_at")).alias("_latest")
    )
    return picked.select(*key, *[F.col("_latest")[c].alias(c) for c in carry])


def latest_history_docs(history_payloads: DataFrame, with_codes: bool = False) -> DataFrame:
    """Parsed document of the newest accepted history fetch per athlete-season, with numbers as doubles.

    ``with_codes`` adds ``codes_seen``: the counter codes of every accepted fetch of
    the key (older ones included), gathered in the same aggregation, so discovering
    the code vocabulary needs no second pass over the payloads. These documents are for the
    panel, so a code named twice in one round is still there twice, its last count last.
    """
    parsed = parse_histories(history_payloads, numbers=True, distinct_codes=not with_codes)
    if not with_codes:
        return latest_accepted(parsed, HISTORY_KEY, ["fetched_at", "doc"])
    codes = F.array_distinct(F.flatten(F.transform(
        F.col("doc.rodadas"), lambda e: F.coalesce(F.map_keys(e["scouts"]), F.array().cast("array<string>")))))
    picked = parsed.where(F.col("reason").isNull()).groupBy(*HISTORY_KEY).agg(
        F.max_by(F.struct("fetched_at", "doc"), F.col("fetched_at")).alias("_latest"),
        F.array_distinct(F.flatten(F.collect_set(codes))).alias("codes_seen"),
    )
    return picked.select(*HISTORY_KEY, "_latest.fetched_at", "_latest.doc", "codes_seen")


def latest_match_docs(match_payloads: DataFrame) -> DataFrame:
    """Parsed document of the newest accepted fixtures fetch per league, season and round."""
    return latest_accepted(parse_matches(match_payloads), MATCH_KEY, ["fetched_at", "doc"])


def latest_history_payloads(history_payloads: DataFrame) -> DataFrame:
    """Newest accepted history payload per athlete-season with the number of distinct fetches."""
    parsed = parse_histories(history_payloads)
    digest = F.struct(
        F.col("fetched_at"), F.col("landed_at"), F.col("http_status"),
        F.sha2(F.coalesce(F.col("body"), F.lit("")), 256), F.col("body").isNull(),
    )
    accepted_at = F.when(F.col("reason").isNull(), F.col("fetched_at"))
    out = parsed.groupBy(*HISTORY_KEY).agg(
        F.max_by(F.struct("fetched_at", "landed_at", "body"), accepted_at).alias("_latest"),
        F.max(accepted_at).alias("_accepted_at"),
        F.count_distinct(digest).alias("n_fetches"),
    )
    return out.where(F.col("_accepted_at").isNotNull()).select(
        F.col("league_id").cast("bigint"),
        F.col("season").cast("int"),
        F.col("entity_id").cast("bigint"),
        F.col("_latest.fetched_at").alias("fetched_at"),
        F.col("_latest.landed_at").alias("landed_at"),
        F.col("_latest.body").alias("body"),
        F.col("n_fetches").cast("bigint"),
    )


def latest_match_payloads(match_payloads: DataFrame) -> DataFrame:
    """Newest accepted fixtures payload per league, season and round, with its match count."""
    latest = latest_accepted(parse_matches(match_payloads), MATCH_KEY, ["fetched_at", "body", "doc"])
    return latest.select(
        F.col("league_id").cast("bigint"),
        F.col("season").cast("int"),
        F.col("period").cast("int"),
        "fetched_at",
        "body",
        F.size(F.col("doc.partidas")).cast("int").alias("n_matches"),
    )


def latest_market_pages(market_pages: DataFrame) -> DataFrame:
    """Accepted pages of the newest accepted snapshot of each league-season.

    A page fetched more than once contributes its newest accepted fetch.
    Columns: league_id, season, snapshot_at, page, doc.
    """
    parsed = parse_market(market_pages)
    pages = latest_accepted(parsed, PAGE_KEY, ["fetched_at", "doc"])
    newest = pages.groupBy(*MARKET_KEY).agg(F.max("snapshot_at").alias("_newest"))
    return pages.join(newest, MARKET_KEY).where(F.col("snapshot_at") == F.col("_newest")).drop("_newest", "fetched_at")


def ingest_quality_counts(market_pages: DataFrame, match_payloads: DataFrame, history_payloads: DataFrame) -> DataFrame:
    """Per source, league and season: landed, repeated, rejected, superseded and late rows."""
    from pyspark.sql import Window

    def counts(parsed: DataFrame, source: str, key: list[str], cols: list[str], has_landed: bool) -> DataFrame:
        landed = parsed.groupBy("league_id", "season").agg(F.count(F.lit(1)).alias("landed"))
        distinct = parsed.select(
            *cols,
            F.sha2(F.coalesce(F.col("body"), F.lit("")), 256).alias("_body_sha"),
            F.col("body").isNull().alias("_body_null"),
            F.col("reason"),
        ).dropDuplicates()
        if has_landed:
            fetched_us = F.unix_micros(F.col("fetched_at"))
            later = Window.partitionBy(*key).orderBy(fetched_us).rangeBetween(1, Window.unboundedFollowing)
            late_flag = F.coalesce(F.col("landed_at") > F.min("landed_at").over(later), F.lit(False))
        else:
            late_flag = F.lit(False)
        flagged = distinct.withColumn("_late", late_flag)
        per_key = flagged.groupBy(*key).agg(
            F.count(F.lit(1)).alias("n_distinct"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_rejected"),
            F.count(F.when(F.col("reason").isNull(), 1)).alias("n_accepted"),
            F.count(F.when(F.col("_late"), 1)).alias("n_late"),
        )
        summary = per_key.groupBy("league_id", "season").agg(
            F.sum("n_distinct").alias("distinct"),
            F.sum("n_rejected").alias("rejected"),
            F.sum(F.greatest(F.col("n_accepted") - 1, F.lit(0))).alias("superseded"),
            F.sum("n_late").alias("late"),
        )
        return landed.join(summary, ["league_id", "season"]).select(
            F.lit(source).alias("source"),
            F.col("league_id").cast("bigint"),
            F.col("season").cast("int"),
            F.col("landed").cast("bigint"),
            (F.col("landed") - F.col("distinct")).cast("bigint").alias("repeats"),
            F.col("rejected").cast("bigint"),
            F.col("superseded").cast("bigint"),
            F.col("late").cast("bigint"),
        )

    return (
        counts(parse_market(market_pages), "market_pages", PAGE_KEY, MARKET_COLS, False)
        .unionByName(counts(parse_matches(match_payloads), "match_payloads", MATCH_KEY, MATCH_COLS, True))
        .unionByName(counts(parse_histories(history_payloads), "history_payloads", HISTORY_KEY, HISTORY_COLS, True))
    )
