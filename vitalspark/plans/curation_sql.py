"""SQL that states what the revision history holds, for DuckDB views named like the tables."""

from __future__ import annotations

from vitalspark.plans.expected_sql import PANEL_COLUMNS

_NAMES = [c for c, _ in PANEL_COLUMNS]
_WATCHED = _NAMES[_NAMES.index("status") : _NAMES.index("schooling") + 1]
_CHANGES = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _WATCHED)

PANEL_REVISION_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM indicator_panel WHERE country IS NOT NULL AND area_code IS NOT NULL AND year IS NOT NULL)
SELECT record_id, country, area_code, year, (row_number() OVER w)::INT AS version_no, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to,
       CASE WHEN row_number() OVER w = 1 THEN [] ELSE list_filter([{_CHANGES}], lambda x: x IS NOT NULL) END AS changed_columns
FROM v WINDOW w AS (PARTITION BY country, area_code, year ORDER BY received_at, record_id)
"""
