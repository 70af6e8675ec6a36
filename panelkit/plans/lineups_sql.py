"""Reference SQL (DuckDB) for scenario validation and quotas."""

# One row per distinct scenario: validity, first failing rule and per-role quotas.
FORMATION_QUOTAS_SQL = r"""
WITH s AS (
    SELECT DISTINCT ON (scenario_id) scenario_id, league_id, season, as_of_period, formation, budget
    FROM lineup_scenarios ORDER BY scenario_id
), f AS (
    SELECT s.*, ls.current_period,
           regexp_replace(s.formation, '^\s+|\s+$', '', 'g') AS ftrim
    FROM s LEFT JOIN league_seasons ls USING (league_id, season)
), p AS (
    SELECT *,
           coalesce(regexp_full_match(ftrim, '[0-9]+-[0-9]+-[0-9]+'), false) AS shaped,
           TRY_CAST(regexp_extract(ftrim, '^([0-9]+)-([0-9]+)-([0-9]+)$', 1) AS INTEGER) AS d,
           TRY_CAST(regexp_extract(ftrim, '^([0-9]+)-([0-9]+)-([0-9]+)$', 2) AS INTEGER) AS m,
           TRY_CAST(regexp_extract(ftrim, '^([0-9]+)-([0-9]+)-([0-9]+)$', 3) AS INTEGER) AS a
    FROM f
), r AS (
    SELECT *,
           coalesce(shaped AND d BETWEEN 3 AND 5 AND m IS NOT NULL AND a IS NOT NULL, false) AS ok,
           CASE WHEN NOT coalesce(shaped AND d BETWEEN 3 AND 5 AND m IS NOT NULL AND a IS NOT NULL, false)
                THEN 'formation'
                WHEN budget IS NULL THEN 'budget'
                WHEN as_of_period IS DISTINCT FROM current_period THEN 'stale' END AS reason
    FROM p
)
SELECT scenario_id,
       reason IS NULL AS valid,
       reason,
       CASE WHEN ok THEN 1 END AS goleiro,
       CASE WHEN ok THEN CASE d WHEN 3 THEN 3 WHEN 4 THEN 2 WHEN 5 THEN 3 END END AS zagueiro,
       CASE WHEN ok THEN CASE d WHEN 3 THEN 0 WHEN 4 THEN 2 WHEN 5 THEN 2 END END AS lateral,
       CASE WHEN ok THEN m END AS meia,
       CASE WHEN ok THEN a END AS atacante
FROM r
"""
