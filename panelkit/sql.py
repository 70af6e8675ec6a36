"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each statement reads the landed tables as views named after them. They are used
by the tests to check the Spark jobs.
"""

from __future__ import annotations

from panelkit.plans.lineups_sql import FORMATION_QUOTAS_SQL
from panelkit.plans.ingest_sql import (
    HISTORY_GAPS_SQL,
    LATEST_HISTORY_PAYLOADS_SQL,
    LATEST_MATCH_PAYLOADS_SQL,
    MARKET_DIMENSIONS_SQL,
    TEAM_SCHEDULE_SQL,
)


def reference_sql() -> dict[str, str]:
    return {
        "formation_quotas": FORMATION_QUOTAS_SQL,
        "latest_match_payloads": LATEST_MATCH_PAYLOADS_SQL,
        "team_schedule": TEAM_SCHEDULE_SQL,
        "market_dimensions": MARKET_DIMENSIONS_SQL,
        "latest_history_payloads": LATEST_HISTORY_PAYLOADS_SQL,
        "history_gaps": HISTORY_GAPS_SQL,
    }
