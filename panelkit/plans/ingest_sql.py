"""Reference SQL (DuckDB) for fixture ingest."""

_ACCEPTED_MATCHES = r"""
acc AS (
    SELECT league_id, season, period, fetched_at, body
    FROM match_payloads
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.partidas') = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(CAST(json_extract(body, '$.partidas') AS JSON[]),
            lambda x: json_type(x) = 'OBJECT'
                 AND coalesce(json_type(x, '$.clube_casa_id'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
                 AND coalesce(json_type(x, '$.clube_visitante_id'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL'))),
          true)
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY league_id, season, period ORDER BY fetched_at DESC) AS rn
        FROM acc
    ) WHERE rn = 1
)
"""

# Newest accepted fixtures payload per league, season and round.
LATEST_MATCH_PAYLOADS_SQL = "WITH " + _ACCEPTED_MATCHES + r"""
SELECT league_id, season, period, fetched_at, body,
       CAST(json_array_length(body, '$.partidas') AS INTEGER) AS n_matches
FROM latest
"""

# One fixture row per team and round: home beats away, then the first listed match.
TEAM_SCHEDULE_SQL = "WITH " + _ACCEPTED_MATCHES + r""",
pos AS (
    SELECT league_id, season, period, body,
           unnest(range(CAST(json_array_length(body, '$.partidas') AS BIGINT))) AS i
    FROM latest
), m AS (
    SELECT league_id, season, period, i,
           TRY_CAST(json_extract_string(body, '$.partidas[' || i || '].clube_casa_id') AS BIGINT) AS home,
           TRY_CAST(json_extract_string(body, '$.partidas[' || i || '].clube_visitante_id') AS BIGINT) AS away
    FROM pos
), sides AS (
    SELECT league_id, season, period, i, home AS team_id, away AS opponent_id, true AS is_home
    FROM m WHERE home IS NOT NULL AND away IS NOT NULL
    UNION ALL
    SELECT league_id, season, period, i, away AS team_id, home AS opponent_id, false AS is_home
    FROM m WHERE home IS NOT NULL AND away IS NOT NULL
)
SELECT league_id, season, period, team_id, opponent_id, is_home FROM (
    SELECT *, row_number() OVER (PARTITION BY league_id, season, period, team_id
                                 ORDER BY is_home DESC, i) AS rn
    FROM sides
) WHERE rn = 1
"""

_ACCEPTED_MARKET = r"""
acc AS (
    SELECT league_id, season, snapshot_at, page, fetched_at, body
    FROM market_pages
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.clubes') = 'OBJECT' AND json_type(body, '$.posicoes') = 'OBJECT'
      AND json_type(body, '$.status') = 'OBJECT' AND json_type(body, '$.atletas') = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(CAST(json_extract(body, '$.atletas') AS JSON[]),
            lambda a: json_type(a) = 'OBJECT'
                 AND coalesce(json_type(a, '$.atleta_id'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
                 AND coalesce(json_type(a, '$.clube_id'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
                 AND coalesce(json_type(a, '$.posicao_id'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
                 AND coalesce(json_type(a, '$.status_id'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
                 AND coalesce(json_type(a, '$.rodada_id'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL'))), true)
      AND coalesce(list_bool_and(list_transform(json_keys(body, '$.clubes'),
            lambda k: coalesce(json_type(json_extract(body, '$.clubes'), '$."' || k || '".id'), 'NULL')
                      IN ('BIGINT', 'UBIGINT', 'NULL'))), true)
      AND coalesce(list_bool_and(list_transform(json_keys(body, '$.posicoes'),
            lambda k: coalesce(json_type(json_extract(body, '$.posicoes'), '$."' || k || '".id'), 'NULL')
                      IN ('BIGINT', 'UBIGINT', 'NULL'))), true)
      AND coalesce(list_bool_and(list_transform(json_keys(body, '$.status'),
            lambda k: coalesce(json_type(json_extract(body, '$.status'), '$."' || k || '".id'), 'NULL')
                      IN ('BIGINT', 'UBIGINT', 'NULL'))), true)
)
"""

# Distinct team, role and status lookups of every accepted market page.
MARKET_DIMENSIONS_SQL = "WITH " + _ACCEPTED_MARKET + r""",
entries AS (
    SELECT league_id, season, 'team' AS kind, json_extract(body, '$.clubes') AS m, 'nome_fantasia' AS field,
           unnest(json_keys(body, '$.clubes')) AS k FROM acc
    UNION ALL
    SELECT league_id, season, 'role', json_extract(body, '$.posicoes'), 'nome',
           unnest(json_keys(body, '$.posicoes')) FROM acc
    UNION ALL
    SELECT league_id, season, 'status', json_extract(body, '$.status'), 'nome',
           unnest(json_keys(body, '$.status')) FROM acc
)
SELECT DISTINCT league_id, season, kind,
       TRY_CAST(json_extract_string(m, '$."' || k || '".id') AS BIGINT) AS id,
       json_extract_string(m, '$."' || k || '".' || field) AS name
FROM entries
"""

_ACCEPTED_HISTORIES = r"""
acc AS (
    SELECT league_id, season, entity_id, fetched_at, landed_at, body
    FROM history_payloads
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.rodadas') = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(CAST(json_extract(body, '$.rodadas') AS JSON[]),
            lambda e: json_type(e) = 'OBJECT'
                      AND coalesce(json_type(e, '$.rodada'), 'NULL') IN ('BIGINT', 'UBIGINT'))), true)
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY league_id, season, entity_id ORDER BY fetched_at DESC) AS rn
        FROM acc
    ) WHERE rn = 1
)
"""

# Newest accepted history payload per athlete-season and its number of distinct landed rows.
LATEST_HISTORY_PAYLOADS_SQL = "WITH " + _ACCEPTED_HISTORIES + r""",
fetches AS (
    SELECT league_id, season, entity_id, count(*) AS n_fetches FROM (
        SELECT DISTINCT league_id, season, entity_id, fetched_at, landed_at, http_status, body
        FROM history_payloads
    ) GROUP BY ALL
)
SELECT l.league_id, l.season, l.entity_id, l.fetched_at, l.landed_at, l.body, f.n_fetches
FROM latest l JOIN fetches f USING (league_id, season, entity_id)
"""

# Record count plus one against the current round, per athlete-season of open seasons.
HISTORY_GAPS_SQL = "WITH " + _ACCEPTED_HISTORIES + r""",
rounds AS (
    SELECT l.league_id, l.season, l.entity_id, s.current_period,
           list_distinct(list_transform(CAST(json_extract(l.body, '$.rodadas') AS JSON[]),
                         lambda e: CAST(json_extract(e, '$.rodada') AS INTEGER))) AS r
    FROM latest l JOIN league_seasons s USING (league_id, season)
    WHERE s.current_period IS NOT NULL
)
SELECT league_id, season, entity_id,
       CAST(len(r) AS INTEGER) AS n_rounds, CAST(len(r) + 1 AS INTEGER) AS count_next,
       list_min(r) AS first_round, list_max(r) AS last_round, current_period,
       len(r) + 1 <> current_period AS gap
FROM rounds
"""
