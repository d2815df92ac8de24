"""Plain SQL statements of what the jobs compute, for DuckDB over the same
tables registered as views under their names.

They state each result independently of the Spark plans (no shared code),
and the test suite compares every job that has one with its statement.
Statements that are the same per column are spelled out from the panel's
column list.
"""

from __future__ import annotations

# The raw panel's columns and DuckDB types, in table order.
PANEL_COLUMNS = [
    ("record_id", "BIGINT"),
    ("country", "VARCHAR"),
    ("area_code", "VARCHAR"),
    ("year", "INTEGER"),
    ("status", "VARCHAR"),
    ("life_expectancy", "DOUBLE"),
    ("adult_mortality", "INTEGER"),
    ("infant_deaths", "INTEGER"),
    ("alcohol", "DOUBLE"),
    ("percentage_expenditure", "DOUBLE"),
    ("hepatitis_b", "INTEGER"),
    ("measles", "INTEGER"),
    ("bmi", "DOUBLE"),
    ("under_five_deaths", "INTEGER"),
    ("polio", "INTEGER"),
    ("total_expenditure", "DOUBLE"),
    ("diphtheria", "INTEGER"),
    ("hiv_aids", "DOUBLE"),
    ("gdp", "VARCHAR"),
    ("population", "DOUBLE"),
    ("thinness_1_19_years", "DOUBLE"),
    ("thinness_5_9_years", "DOUBLE"),
    ("income_composition_of_resources", "DOUBLE"),
    ("schooling", "DOUBLE"),
    ("received_at", "TIMESTAMP"),
    ("batch_file", "VARCHAR"),
    ("remarks", "VARCHAR"),
]


def _missing(name: str, kind: str) -> str:
    if kind == "DOUBLE":
        return f"({name} IS NULL OR isnan({name}))"
    return f"{name} IS NULL"


TABLE_SHAPE_SQL = f"""
SELECT count(*)::BIGINT AS n_rows, {len(PANEL_COLUMNS)}::INTEGER AS n_cols FROM indicator_panel
"""

MISSING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS col_name, count(*) FILTER (WHERE {_missing(c, k)})::BIGINT AS n_missing FROM indicator_panel"
    for c, k in PANEL_COLUMNS
    if c != "population"
)

# After zero-filling only text and timestamp columns can still be missing.
MISSING_COUNTS_AFTER_FILL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS col_name, "
    + (
        f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT"
        if k in ("VARCHAR", "TIMESTAMP")
        else "(count(*) * 0)::BIGINT"
    )
    + " AS n_missing FROM indicator_panel"
    for c, k in PANEL_COLUMNS
    if c != "population"
)

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS col_name, {i}::INTEGER AS ordinal, "
    f"'{ {'BIGINT': 'bigint', 'INTEGER': 'int', 'DOUBLE': 'double', 'VARCHAR': 'string', 'TIMESTAMP': 'timestamp_ntz'}[k] }' AS dtype, "
    f"count(*) FILTER (WHERE NOT {_missing(c, k)})::BIGINT AS n_present, "
    f"count(*) FILTER (WHERE {_missing(c, k)})::BIGINT AS n_missing FROM indicator_panel"
    for i, (c, k) in enumerate(PANEL_COLUMNS)
)

DISTINCT_VALUES_SQL = """
SELECT DISTINCT 'country' AS col_name, country AS value FROM indicator_panel
UNION
SELECT DISTINCT 'status', status FROM indicator_panel
"""

VALUE_COUNTS_COUNTRY_SQL = """
SELECT country, count(*)::BIGINT AS n_rows FROM indicator_panel GROUP BY country
"""

VALUE_COUNTS_STATUS_SQL = """
SELECT status, count(*)::BIGINT AS n_rows FROM indicator_panel GROUP BY status
"""

PERIOD_COVERAGE_SQL = """
SELECT year, count(*)::BIGINT AS n_rows, count(*) >= 150 AS meets_threshold
FROM indicator_panel GROUP BY year
"""

PREVIEW_ROWS_SQL = """
SELECT * FROM indicator_panel ORDER BY record_id LIMIT 20
"""

GLOBAL_STATS_SQL = """
SELECT avg(CASE WHEN life_expectancy IS NULL OR isnan(life_expectancy) THEN 0 ELSE life_expectancy END) AS mean_life,
       min(year) AS min_year, max(year) AS max_year
FROM indicator_panel
"""

COUNTRY_YEAR_MEAN_SQL = """
SELECT country, year, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE life_expectancy IS NOT NULL AND NOT isnan(life_expectancy))::BIGINT AS n_valid,
       avg(life_expectancy) FILTER (WHERE life_expectancy IS NOT NULL AND NOT isnan(life_expectancy)) AS mean_life
FROM indicator_panel GROUP BY country, year
"""

YEAR_STATUS_MEAN_SQL = """
SELECT year, status,
       count(*) FILTER (WHERE life_expectancy IS NOT NULL AND NOT isnan(life_expectancy))::BIGINT AS n_valid,
       avg(life_expectancy) FILTER (WHERE life_expectancy IS NOT NULL AND NOT isnan(life_expectancy)) AS mean_life
FROM indicator_panel
WHERE status IN ('Developed', 'Developing') AND year IS NOT NULL
GROUP BY year, status
"""

PERIOD_TREND_SQL = """
WITH f AS (
  SELECT year, CASE WHEN life_expectancy IS NULL OR isnan(life_expectancy) THEN 0 ELSE life_expectancy END AS v
  FROM indicator_panel WHERE year IS NOT NULL
)
SELECT year, count(*)::BIGINT AS n_rows, avg(v) AS mean_life, (SELECT avg(v) FROM f) AS overall_mean
FROM f GROUP BY year
"""

YEAR_STATUS_REPORT_SQL = """
WITH f AS (
  SELECT year, status, CASE WHEN life_expectancy IS NULL OR isnan(life_expectancy) THEN 0 ELSE life_expectancy END AS v
  FROM indicator_panel WHERE year IS NOT NULL
)
SELECT year,
       sum(v) FILTER (WHERE status = 'Developed') AS life_sum_developed,
       sum(v) FILTER (WHERE status = 'Developing') AS life_sum_developing,
       count(*)::BIGINT AS n_rows, avg(v) AS mean_life, (SELECT avg(v) FROM f) AS overall_mean
FROM f GROUP BY year
"""

HISTOGRAM_YEAR_SQL = """
WITH v AS (SELECT year::DOUBLE AS v FROM indicator_panel WHERE year IS NOT NULL),
b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
bins AS (SELECT range::INTEGER AS bin FROM range(10)),
c AS (SELECT least(floor((v - lo) / ((hi - lo) / 10))::INTEGER, 9) AS bin, count(*) AS n FROM v, b GROUP BY 1)
SELECT bins.bin, lo + bins.bin * (hi - lo) / 10 AS bin_lo,
       CASE WHEN bins.bin = 9 THEN hi ELSE lo + (bins.bin + 1) * (hi - lo) / 10 END AS bin_hi,
       coalesce(c.n, 0)::BIGINT AS n
FROM bins CROSS JOIN b LEFT JOIN c ON c.bin = bins.bin
"""

HISTOGRAM_LIFE_EXPECTANCY_SQL = HISTOGRAM_YEAR_SQL.replace(
    "SELECT year::DOUBLE AS v FROM indicator_panel WHERE year IS NOT NULL",
    "SELECT CASE WHEN life_expectancy IS NULL OR isnan(life_expectancy) THEN 0 ELSE life_expectancy END AS v FROM indicator_panel",
)

CORR_PAIR_SCHOOLING_LIFE_SQL = """
WITH p AS (
  SELECT schooling AS x, life_expectancy AS y FROM indicator_panel
  WHERE schooling IS NOT NULL AND NOT isnan(schooling) AND life_expectancy IS NOT NULL AND NOT isnan(life_expectancy)
)
SELECT count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS corr
FROM p
"""

PER_COUNTRY_LIFE_TREND_SQL = """
WITH p AS (
  SELECT country, year::DOUBLE AS x, life_expectancy AS y FROM indicator_panel
  WHERE country IS NOT NULL AND year IS NOT NULL AND life_expectancy IS NOT NULL AND NOT isnan(life_expectancy)
)
SELECT country, count(*)::BIGINT AS n,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM p GROUP BY country
"""

DUPLICATE_AND_REVISION_REPORT_SQL = """
WITH k AS (
  SELECT year, country, area_code, count(*) AS rows, count(DISTINCT record_id) AS recs
  FROM indicator_panel GROUP BY year, country, area_code
)
SELECT year, sum(rows)::BIGINT AS n_rows, sum(recs)::BIGINT AS n_records, (sum(rows) - sum(recs))::BIGINT AS n_repeats,
       count(*) FILTER (WHERE country IS NOT NULL AND area_code IS NOT NULL AND year IS NOT NULL)::BIGINT AS n_keys,
       count(*) FILTER (WHERE country IS NOT NULL AND area_code IS NOT NULL AND year IS NOT NULL AND recs > 1)::BIGINT
         AS n_revised_keys
FROM k GROUP BY year
"""

AREA_REFERENCE_CHECK_SQL = """
SELECT area_code, count(*)::BIGINT AS n_rows FROM indicator_panel
WHERE area_code IS NOT NULL AND area_code NOT IN (SELECT area_code FROM area_registry)
GROUP BY area_code
"""

COUNTRY_YEAR_COVERAGE_GAPS_SQL = """
SELECT c.country, y.range::INTEGER AS year, c.status
FROM countries c CROSS JOIN range(2000, 2016) y
WHERE NOT EXISTS (SELECT 1 FROM indicator_panel p WHERE p.country = c.country AND p.year = y.range)
"""

REGION_YEAR_LIFE_MEAN_SQL = """
SELECT c.region, p.year, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE p.life_expectancy IS NOT NULL AND NOT isnan(p.life_expectancy))::BIGINT AS n_valid,
       avg(p.life_expectancy) FILTER (WHERE p.life_expectancy IS NOT NULL AND NOT isnan(p.life_expectancy)) AS mean_life
FROM indicator_panel p JOIN countries c ON p.country = c.country
WHERE p.year IS NOT NULL GROUP BY c.region, p.year
"""

AREA_TYPE_LIFE_SUMMARY_SQL = """
SELECT a.area_type, p.status, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE p.life_expectancy IS NOT NULL AND NOT isnan(p.life_expectancy))::BIGINT AS n_valid,
       avg(p.life_expectancy) FILTER (WHERE p.life_expectancy IS NOT NULL AND NOT isnan(p.life_expectancy)) AS mean_life
FROM indicator_panel p JOIN area_registry a ON p.area_code = a.area_code
GROUP BY a.area_type, p.status
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (
  SELECT year, floor(epoch(received_at - make_timestamp(year + 1, 1, 1, 0, 0, 0)) / 86400)::INTEGER AS delay
  FROM indicator_panel WHERE year IS NOT NULL
)
SELECT year, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE delay >= 365)::BIGINT AS n_late,
       max(delay) AS max_delay_days, quantile_disc(delay, 0.5)::INTEGER AS median_delay_days
FROM d GROUP BY year
"""

# Money text to a non-negative integer: strip symbols, trim, accept a decimal
# number, absolute value truncated, NULL above 2147483647.
_GDP_TEXT = "trim(regexp_replace(gdp, '[$#,]', '', 'g'), ' \t\n\r')"
_GDP_IS_NUMBER = f"regexp_full_match({_GDP_TEXT}, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')"
_GDP_MAGNITUDE = f"abs(TRY_CAST({_GDP_TEXT} AS DOUBLE))"
GDP_CLEAN_EXPR = (
    f"CASE WHEN {_GDP_IS_NUMBER} AND {_GDP_MAGNITUDE} <= 2147483647 THEN floor({_GDP_MAGNITUDE})::INTEGER END"
)

CLEAN_GDP_AMOUNT_SQL = f"""
SELECT record_id, gdp, {GDP_CLEAN_EXPR} AS gdp_clean FROM indicator_panel
"""

GDP_PARSE_FAILURES_SQL = f"""
SELECT gdp, CASE WHEN {_GDP_IS_NUMBER} THEN 'too_large' ELSE 'not_a_number' END AS reason, count(*)::BIGINT AS n_rows
FROM indicator_panel WHERE gdp IS NOT NULL AND ({GDP_CLEAN_EXPR}) IS NULL
GROUP BY 1, 2
"""

LOG_TRANSFORM_TARGET_SQL = """
SELECT record_id, life_expectancy,
       CASE WHEN life_expectancy IS NOT NULL AND NOT isnan(life_expectancy) AND life_expectancy > -1
            THEN ln(1 + life_expectancy) END AS log_rate
FROM indicator_panel
"""

LABEL_ENCODE_COUNTRY_SQL = """
SELECT country, (dense_rank() OVER (ORDER BY country) - 1)::INTEGER AS code, n_rows
FROM (SELECT country, count(*)::BIGINT AS n_rows FROM indicator_panel WHERE country IS NOT NULL GROUP BY country)
"""

LABEL_ENCODE_STATUS_SQL = """
WITH d AS (
  SELECT status, (row_number() OVER (ORDER BY status) - 1)::INTEGER AS status_code
  FROM (SELECT DISTINCT status FROM indicator_panel WHERE status IS NOT NULL)
)
SELECT p.record_id, p.status, d.status_code FROM indicator_panel p LEFT JOIN d ON p.status = d.status
"""

DEDUPE_PANEL_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY country, area_code, year ORDER BY received_at DESC, record_id DESC) AS rn
  FROM indicator_panel WHERE country IS NOT NULL AND area_code IS NOT NULL AND year IS NOT NULL
) WHERE rn = 1
"""

VALIDATE_PANEL_ROWS_SQL = f"""
WITH f AS (
  SELECT p.record_id,
         p.country IS NULL OR c.country IS NULL AS unknown_country,
         p.area_code IS NULL OR a.area_code IS NULL AS unknown_area,
         a.area_code IS NOT NULL AND p.country IS NOT NULL AND p.country <> a.country AS area_country_mismatch,
         p.year IS NULL OR p.year NOT BETWEEN 2000 AND 2015 AS bad_year,
         p.status IS NULL OR p.status NOT IN ('Developed', 'Developing') AS bad_status,
         p.life_expectancy IS NULL OR isnan(p.life_expectancy) AS missing_label,
         p.gdp IS NOT NULL AND ({GDP_CLEAN_EXPR.replace('gdp', 'p.gdp')}) IS NULL AS bad_gdp
  FROM indicator_panel p
  LEFT JOIN countries c ON p.country = c.country
  LEFT JOIN area_registry a ON p.area_code = a.area_code
)
SELECT DISTINCT record_id, rule FROM (
  SELECT record_id, 'unknown_country' AS rule FROM f WHERE unknown_country
  UNION ALL SELECT record_id, 'unknown_area' FROM f WHERE unknown_area
  UNION ALL SELECT record_id, 'area_country_mismatch' FROM f WHERE area_country_mismatch
  UNION ALL SELECT record_id, 'bad_year' FROM f WHERE bad_year
  UNION ALL SELECT record_id, 'bad_status' FROM f WHERE bad_status
  UNION ALL SELECT record_id, 'missing_label' FROM f WHERE missing_label
  UNION ALL SELECT record_id, 'bad_gdp' FROM f WHERE bad_gdp
)
"""

BATCH_INGEST_AUDIT_SQL = f"""
WITH v AS ({VALIDATE_PANEL_ROWS_SQL})
SELECT p.batch_file, count(*)::BIGINT AS n_rows, count(DISTINCT p.record_id)::BIGINT AS n_records,
       count(DISTINCT p.record_id) FILTER (WHERE p.record_id IN (SELECT record_id FROM v))::BIGINT AS n_failed_records,
       min(p.received_at) AS first_received, max(p.received_at) AS last_received
FROM indicator_panel p GROUP BY p.batch_file
"""

# Rows with a status text are the rows of the model table that get a status code.
TRAIN_TEST_SPLIT_SQL = """
SELECT record_id,
       CASE WHEN ('0x' || substr(md5('42:' || record_id::VARCHAR), 1, 8))::BIGINT % 100 < 70
            THEN 'train' ELSE 'test' END AS split
FROM indicator_panel WHERE status IS NOT NULL
"""

FILL_MISSING_ZERO_SQL = "SELECT " + ", ".join(
    (
        f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 ELSE {c} END AS {c}"
        if k == "DOUBLE"
        else f"coalesce({c}, 0)::{k} AS {c}"
        if k in ("INTEGER", "BIGINT")
        else c
    )
    for c, k in PANEL_COLUMNS
) + " FROM indicator_panel"


_DROPPED = {"population", "country", "area_code", "received_at", "batch_file", "remarks"}


def _prepared(c: str, k: str) -> str:
    if c == "status":
        return "d.status_code"
    if c == "gdp":
        return f"coalesce({GDP_CLEAN_EXPR.replace('gdp', 'p.gdp')}, 0) AS gdp"
    if k == "DOUBLE":
        return f"CASE WHEN p.{c} IS NULL OR isnan(p.{c}) THEN 0 ELSE p.{c} END AS {c}"
    return f"coalesce(p.{c}, 0)::{k} AS {c}"


PREPARE_MODEL_TABLE_SQL = (
    "WITH d AS (SELECT status, (row_number() OVER (ORDER BY status) - 1)::INTEGER AS status_code "
    "FROM (SELECT DISTINCT status FROM indicator_panel WHERE status IS NOT NULL)) "
    "SELECT "
    + ", ".join(_prepared(c, k) for c, k in PANEL_COLUMNS if c not in _DROPPED)
    + ", CASE WHEN p.life_expectancy IS NULL OR isnan(p.life_expectancy) THEN ln(1) "
    "ELSE ln(1 + p.life_expectancy) END AS log_rate "
    "FROM indicator_panel p LEFT JOIN d ON p.status = d.status"
)

STREAM_YEARLY_TREND_SQL = """
SELECT year,
       count(*) FILTER (WHERE life_expectancy IS NOT NULL AND NOT isnan(life_expectancy))::BIGINT AS n_valid,
       avg(life_expectancy) FILTER (WHERE life_expectancy IS NOT NULL AND NOT isnan(life_expectancy)) AS mean_life
FROM indicator_panel WHERE year IS NOT NULL GROUP BY year
"""

STREAM_MISSING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS col_name, count(*) FILTER (WHERE {_missing(c, k)})::BIGINT AS n_missing FROM indicator_panel"
    for c, k in PANEL_COLUMNS
)

STREAM_MONTHLY_ARRIVALS_SQL = """
SELECT date_trunc('month', received_at) AS month_start, country, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE year <= year(received_at) - 2)::BIGINT AS n_late
FROM indicator_panel GROUP BY 1, 2
"""

_NUMERIC = [(c, k) for c, k in PANEL_COLUMNS if k in ("BIGINT", "INTEGER", "DOUBLE")]

SELECT_NUMERIC_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS col_name, {i}::INTEGER AS ordinal, "
    f"'{ {'BIGINT': 'bigint', 'INTEGER': 'int', 'DOUBLE': 'double'}[k] }' AS dtype"
    for i, (c, k) in enumerate(PANEL_COLUMNS)
    if k in ("BIGINT", "INTEGER", "DOUBLE")
)


def _clean(c: str, k: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if k == "DOUBLE" else f"{c}::DOUBLE"


DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    (
        f"SELECT '{c}' AS col_name, count({c})::BIGINT AS n, NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, "
        f"NULL::DOUBLE AS min_num, NULL::DOUBLE AS max_num, min({c}) AS min_text, max({c}) AS max_text "
        f"FROM indicator_panel"
    )
    if k == "VARCHAR"
    else (
        f"SELECT '{c}', count(v)::BIGINT, avg(v), CASE WHEN count(v) >= 2 THEN stddev_samp(v) END, min(v), max(v), "
        f"NULL::VARCHAR, NULL::VARCHAR FROM (SELECT {_clean(c, k)} AS v FROM indicator_panel)"
    )
    for c, k in PANEL_COLUMNS
    if k != "TIMESTAMP"
)

_PAIR_CORR = (
    "SELECT {sel} count(*)::BIGINT AS n, CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 "
    "THEN {value} END AS corr FROM (SELECT {keys}{x} AS x, {y} AS y FROM {source}) WHERE x IS NOT NULL AND y IS NOT NULL"
)

# Numeric columns of the model table without record_id, in table order.
_MODEL_NUMERIC = [
    "status_code" if c == "status" else c for c, _ in PANEL_COLUMNS if c not in _DROPPED and c != "record_id"
] + ["log_rate"]


def _corr_with(target: str) -> str:
    return "\nUNION ALL\n".join(
        _PAIR_CORR.format(
            sel=f"'{c}' AS col_name,",
            value="1.0" if c == target else "greatest(-1.0, least(1.0, corr(x, y)))",
            keys="",
            x=f"{c}::DOUBLE",
            y=target,
            source=f"({PREPARE_MODEL_TABLE_SQL})",
        )
        for c in _MODEL_NUMERIC
    )


CORR_WITH_TARGET_SQL = _corr_with("life_expectancy")
CORR_WITH_LOG_TARGET_SQL = _corr_with("log_rate")

_RAW_NUMERIC = [(c, k) for c, k in _NUMERIC if c != "record_id"]

CORR_MATRIX_SQL = "\nUNION ALL\n".join(
    _PAIR_CORR.format(
        sel=f"'{a}' AS col_a, '{b}' AS col_b,",
        value="1.0" if a == b else "greatest(-1.0, least(1.0, corr(x, y)))",
        keys="",
        x=_clean(a, ka),
        y=_clean(b, kb),
        source="indicator_panel",
    )
    for a, ka in _RAW_NUMERIC
    for b, kb in _RAW_NUMERIC
)

PIVOT_SUM_BY_STATUS_CODE_SQL = f"""
SELECT year, status_code, sum(life_expectancy) AS life_sum, count(*)::BIGINT AS n_rows
FROM ({PREPARE_MODEL_TABLE_SQL}) WHERE status_code IS NOT NULL GROUP BY year, status_code
"""

SPLIT_PROFILE_SQL = f"""
WITH m AS (
  SELECT *, CASE WHEN ('0x' || substr(md5('42:' || record_id::VARCHAR), 1, 8))::BIGINT % 100 < 70
                 THEN 'train' ELSE 'test' END AS split
  FROM ({PREPARE_MODEL_TABLE_SQL}) WHERE status_code IS NOT NULL
),
s AS (
  SELECT split, 'life_expectancy' AS label, life_expectancy AS v FROM m
  UNION ALL SELECT split, 'log_rate', log_rate FROM m
)
SELECT split, label, count(v)::BIGINT AS n, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev,
       min(v) AS min_value, max(v) AS max_value
FROM s GROUP BY split, label
"""

COUNTRY_NAME_VARIANTS_SQL = """
SELECT p.country, c.country AS listed_country, count(*)::BIGINT AS n_rows
FROM indicator_panel p
JOIN countries c ON lower(trim(p.country, ' \t\n\r')) = lower(trim(c.country, ' \t\n\r'))
WHERE p.country <> c.country
GROUP BY p.country, c.country
"""

_MEASURES = [(c, GDP_CLEAN_EXPR if c == "gdp" else c) for c, k in PANEL_COLUMNS if c == "gdp" or k in ("INTEGER", "DOUBLE") and c != "year"]
INDICATOR_YEARLY_TRENDS_SQL = f"""
WITH v AS ({" UNION ALL ".join(f"SELECT '{c}' AS col_name, year, ({x})::DOUBLE AS v FROM indicator_panel WHERE year IS NOT NULL" for c, x in _MEASURES)}),
p AS (SELECT col_name, year, CASE WHEN NOT isnan(v) THEN v END AS v FROM v),
o AS (SELECT col_name, avg(v) AS overall_mean FROM p GROUP BY col_name)
SELECT col_name, year, count(v)::BIGINT AS n_valid, avg(v) AS mean_value, overall_mean FROM p JOIN o USING (col_name) GROUP BY col_name, year, overall_mean
"""
