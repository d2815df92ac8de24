"""SQL that states what the jobs in ``national`` return, for DuckDB views named like the tables."""

from __future__ import annotations

from vitalspark.plans.expected_sql import PANEL_COLUMNS
from vitalspark.plans.national import INDICATORS, STEADY

_GDP = r"regexp_replace(regexp_replace(gdp, '[$#,]', '', 'g'), '^\s+|\s+$', '', 'g')"
_AMOUNT = (
    f"CASE WHEN regexp_full_match({_GDP}, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?') "
    f"AND abs(TRY_CAST({_GDP} AS DOUBLE)) < 2147483648 THEN floor(abs(TRY_CAST({_GDP} AS DOUBLE))) END"
)
_value = lambda c: _AMOUNT if c == "gdp" else f"CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END"
_VALUES = ", ".join(f"{_value(c)} AS {c}" for c in INDICATORS)
_COLUMNS = ", ".join({"area_code": "code AS area_code", "country": "place AS country", "status": "c.status"}.get(c, f"r.{c}") for c, _ in PANEL_COLUMNS)

HARMONISE_PANEL_SQL = f"""
WITH a AS (SELECT area_code AS code, country AS place, lower(trim(area_code)) AS folded FROM area_registry),
placed AS (
  SELECT p.*, coalesce(e.code, f.code) AS code, coalesce(e.place, f.place) AS place
  FROM indicator_panel p LEFT JOIN a e ON e.code = p.area_code
  LEFT JOIN (SELECT folded, min(code) AS code, min(place) AS place FROM a GROUP BY folded HAVING count(*) = 1) f
    ON f.folded = lower(trim(p.area_code)) AND e.code IS NULL
),
r AS (
  SELECT * FROM placed
  WHERE code IS NOT NULL AND year IS NOT NULL AND (country IS NULL OR lower(trim(country)) = lower(trim(place)))
  QUALIFY row_number() OVER (PARTITION BY code, year ORDER BY received_at DESC, record_id DESC) = 1
)
SELECT {_COLUMNS} FROM r LEFT JOIN countries c ON c.country = r.place
"""

_mean = lambda c: f"sum(w * {c}) FILTER (WHERE w > 0 AND {c} IS NOT NULL) / sum(w) FILTER (WHERE w > 0 AND {c} IS NOT NULL) AS {c}"
BUILD_COUNTRY_YEAR_TABLE_SQL = f"""
WITH h AS ({HARMONISE_PANEL_SQL}),
v AS (SELECT area_code, country, year, status, {_VALUES} FROM h),
s AS (SELECT area_code, CASE WHEN NOT isnan(population_share) THEN population_share END AS w FROM area_registry)
SELECT country, year, min(status) AS status, count(*) AS n_areas, {", ".join(map(_mean, INDICATORS))}
FROM v LEFT JOIN s USING (area_code) GROUP BY country, year
"""

# The nearest present values on both sides, found by joining each gap with all years of its area.
_near = lambda c, side, order: f"arg_{order}({c}, o.year) FILTER (WHERE o.year {side} g.year AND {c} IS NOT NULL)"
_year = lambda c, side, order: f"{order}(o.year) FILTER (WHERE o.year {side} g.year AND {c} IS NOT NULL)"


def _line(c: str) -> str:
    a, b, ta, tb = _near(c, "<=", "max"), _near(c, ">=", "min"), _year(c, "<=", "max"), _year(c, ">=", "min")
    return f"CASE WHEN {ta} = {tb} OR {tb} IS NULL THEN {a} WHEN {ta} IS NULL THEN {b} ELSE {a} + ({b} - {a}) * (g.year - {ta}) / ({tb} - {ta}) END AS {c}"


_filled = lambda c: f"(count({c}) FILTER (WHERE o.year = g.year) = 0 AND count({c}) > 0)::INT"
COMPLETE_AREA_SERIES_SQL = f"""
WITH h AS ({HARMONISE_PANEL_SQL}),
o AS (SELECT area_code, country, year, {_VALUES} FROM h WHERE year BETWEEN 2000 AND 2015),
g AS (SELECT area_code, country, y::INT AS year FROM (SELECT DISTINCT area_code, country FROM o), range(2000, 2016) t(y))
SELECT g.area_code, g.year, g.country, bool_or(o.year = g.year) AS is_recorded, {", ".join(map(_line, INDICATORS))},
       {" + ".join(map(_filled, INDICATORS))} AS n_filled
FROM g JOIN o USING (area_code) GROUP BY g.area_code, g.year, g.country
"""

_breaks = lambda c: f"""
SELECT area_code, year, record_id, '{c}' AS col_name, v AS value, m AS area_median, 0.6745 * (v - m) / d AS score FROM (
  SELECT *, median(abs(v - m)) OVER (PARTITION BY area_code) AS d FROM (
    SELECT *, median(v) OVER (PARTITION BY area_code) AS m FROM (SELECT area_code, year, record_id, CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END AS v FROM h)))
WHERE d > 0 AND 0.6745 * abs(v - m) > 3.5 * d"""
FLAG_IMPLAUSIBLE_VALUES_SQL = f"WITH h AS ({HARMONISE_PANEL_SQL}) {' UNION ALL '.join(map(_breaks, STEADY))}"


def _figures_of(records: str) -> str:
    return BUILD_COUNTRY_YEAR_TABLE_SQL.replace("FROM indicator_panel p", f"FROM {records} p")


def _current_of(records: str) -> str:
    return HARMONISE_PANEL_SQL.replace("FROM indicator_panel p", f"FROM {records} p")


REFRESH_COUNTRY_YEAR_TABLE_SQL = f"""
WITH early AS (SELECT * FROM indicator_panel WHERE received_at < TIMESTAMP '2010-01-01'),
old AS ({_current_of("early")}), new AS ({_current_of("indicator_panel")}),
moved AS (
  SELECT n.country, n.year, count(*) FILTER (WHERE o.record_id IS NULL) AS n_added, count(o.record_id) AS n_replaced
  FROM new n LEFT JOIN old o ON o.area_code = n.area_code AND o.year = n.year
  WHERE o.record_id IS DISTINCT FROM n.record_id GROUP BY n.country, n.year
)
SELECT m.country, m.year, n_added, n_replaced, a.n_areas, b.life_expectancy AS life_before, a.life_expectancy AS life_after
FROM moved m JOIN ({_figures_of("indicator_panel")}) a ON a.country = m.country AND a.year = m.year
LEFT JOIN ({_figures_of("early")}) b ON b.country = m.country AND b.year = m.year
"""
