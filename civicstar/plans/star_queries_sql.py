"""Reference SQL (DuckDB dialect) for the jobs in ``civicstar.plans.star_queries``.

Each constant computes, from the star tables registered as views, the rows of
the job of the same name with its default parameters.
"""

_FAMILY = (
    "(indicator_code LIKE '%SDG_17_60%' OR indicator_code LIKE '%ISOC_CIEGI_AC%' "
    "OR indicator_code LIKE '%URB_CLMA%' OR indicator_code LIKE '%HLTH_RS_BDS1%')"
)

GEO_JOIN_SQL = """
SELECT f.geo_code, f.year, f.indicator_code, f.value, f.flag, g.geo_name, g.country_code
FROM fact_measurements f JOIN dim_geo g ON f.geo_code = g.geo_code
"""

PREFIX_MATCH_SQL = """
SELECT f.geo_code, f.year, f.indicator_code, f.value, f.flag, i.indicator_code AS matched_code
FROM fact_measurements f JOIN dim_indicator i ON f.indicator_code LIKE i.indicator_code || '%'
"""

FAMILY_FILTER_SQL = f"SELECT * FROM dim_indicator WHERE {_FAMILY}"

RECENT_FACTS_SQL = "SELECT * FROM fact_measurements WHERE year >= 2018"

FACT_CATEGORIES_SQL = """
SELECT indicator_code,
  CASE WHEN contains(indicator_code, 'SDG_17_60') THEN 'Internet'
       WHEN contains(indicator_code, 'ISOC_CIEGI') THEN 'E-Gov'
       WHEN contains(indicator_code, 'URB_CLMA') THEN 'Unemployment'
       WHEN contains(indicator_code, 'HLTH_RS') THEN 'HospitalBeds'
       ELSE 'Other' END AS category
FROM dim_indicator
"""

STAR_SLICE_SQL = f"""
SELECT g.geo_name, f.year, i.domain, i.indicator_name, f.value
FROM fact_measurements f
JOIN dim_indicator i ON f.indicator_code = i.indicator_code
JOIN dim_geo g ON f.geo_code = g.geo_code
WHERE f.year = 2020 AND f.indicator_code IN (SELECT indicator_code FROM dim_indicator WHERE {_FAMILY})
"""

INDICATOR_PIVOT_SQL = f"""
SELECT g.geo_name, i.indicator_name, avg(f.value) AS value
FROM fact_measurements f
JOIN dim_indicator i ON f.indicator_code = i.indicator_code
JOIN dim_geo g ON f.geo_code = g.geo_code
WHERE f.year = 2020 AND f.value IS NOT NULL AND g.geo_name IS NOT NULL AND i.indicator_name IS NOT NULL
  AND f.indicator_code IN (SELECT indicator_code FROM dim_indicator WHERE {_FAMILY})
GROUP BY g.geo_name, i.indicator_name
"""

INDICATOR_SEARCH_SQL = """
SELECT indicator_code, indicator_name, unit FROM dim_indicator
WHERE domain IN ('URB', 'SDG', 'ISOC')
  AND (contains(indicator_name, 'internet') OR contains(indicator_name, 'transport'))
"""

_YEARLY = """
yearly AS (
  SELECT geo_code, indicator_code, year, avg(value) AS value FROM fact_measurements
  WHERE geo_code IS NOT NULL AND indicator_code IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL
  GROUP BY geo_code, indicator_code, year
)
"""

LATEST_VALUE_SQL = (
    "WITH"
    + _YEARLY
    + """
SELECT geo_code, indicator_code, max(year) AS year, arg_max(value, year) AS value
FROM yearly GROUP BY geo_code, indicator_code
"""
)

NEAREST_YEAR_SQL = (
    "WITH"
    + _YEARLY
    + """
SELECT geo_code, indicator_code, 2020 AS target_year,
  arg_min(year, abs(year - 2020) * 10000 + year) AS source_year,
  arg_min(value, abs(year - 2020) * 10000 + year) AS value
FROM yearly WHERE abs(year - 2020) <= 1
GROUP BY geo_code, indicator_code
"""
)

FILL_FORWARD_BACKWARD_SQL = (
    "WITH"
    + _YEARLY
    + """,
r AS (SELECT * FROM yearly WHERE year BETWEEN 2008 AND 2024),
s AS (SELECT DISTINCT geo_code, indicator_code FROM r),
grid AS (SELECT s.geo_code, s.indicator_code, y.year::INT AS year FROM s, range(2008, 2025) y(year))
SELECT g.geo_code, g.indicator_code, g.year,
  coalesce(
    (SELECT value FROM r WHERE r.geo_code = g.geo_code AND r.indicator_code = g.indicator_code
       AND r.year <= g.year ORDER BY r.year DESC LIMIT 1),
    (SELECT value FROM r WHERE r.geo_code = g.geo_code AND r.indicator_code = g.indicator_code
       AND r.year >= g.year ORDER BY r.year LIMIT 1)) AS value,
  NOT EXISTS (SELECT 1 FROM r WHERE r.geo_code = g.geo_code AND r.indicator_code = g.indicator_code
       AND r.year = g.year) AS filled
FROM grid g
"""
)

INDICATOR_TREND_SQL = (
    "WITH"
    + _YEARLY
    + """
SELECT geo_code, indicator_code, year, value,
  lag(year) OVER w AS prev_year, lag(value) OVER w AS prev_value,
  value - lag(value) OVER w AS change
FROM yearly WINDOW w AS (PARTITION BY geo_code, indicator_code ORDER BY year)
"""
)

COUNTRY_ROLLUP_SQL = (
    "WITH"
    + _YEARLY
    + """,
places AS (
  SELECT substring(geo_code, 1, 2) AS country_code, indicator_code, year,
    count(*) AS places, avg(value) AS place_mean
  FROM yearly WHERE length(geo_code) > 2 GROUP BY ALL
),
national AS (
  SELECT geo_code AS country_code, indicator_code, year, value AS national_value
  FROM yearly WHERE length(geo_code) = 2
)
SELECT coalesce(p.country_code, n.country_code) AS country_code,
  coalesce(p.indicator_code, n.indicator_code) AS indicator_code,
  coalesce(p.year, n.year) AS year,
  coalesce(p.places, 0) AS places, p.place_mean, n.national_value
FROM places p FULL JOIN national n
  ON p.country_code = n.country_code AND p.indicator_code = n.indicator_code AND p.year = n.year
"""
)

COVERAGE_FILTER_SQL = f"""
WITH req AS (SELECT DISTINCT indicator_code FROM dim_indicator WHERE {_FAMILY}),
p AS (
  SELECT geo_code, count(DISTINCT indicator_code) AS present FROM fact_measurements
  WHERE geo_code IS NOT NULL AND value IS NOT NULL AND indicator_code IN (SELECT indicator_code FROM req)
  GROUP BY geo_code
)
SELECT geo_code, present, (SELECT count(*) FROM req) AS required FROM p
WHERE 100 * present >= 70 * (SELECT count(*) FROM req)
"""

GEO_COUNTRY_SQL = """
SELECT geo_code, substring(geo_code, 1, 2) AS country,
  (substring(geo_code, 1, 2) IS NOT DISTINCT FROM country_code
   AND substring(geo_code, 1, 2) IS NOT DISTINCT FROM iso_code) AS matches_stored
FROM dim_geo
"""

CLEAN_NAMES_SQL = r"""
SELECT geo_code, geo_name,
  regexp_replace(split_part(geo_name, '(', 1), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS clean_name
FROM dim_geo
"""

TABLE_COUNTS_SQL = """
SELECT 'fact_measurements' AS table_name, count(*) AS n, count(*) = 0 AS is_empty FROM fact_measurements
UNION ALL SELECT 'dim_geo', count(*), count(*) = 0 FROM dim_geo
UNION ALL SELECT 'dim_indicator', count(*), count(*) = 0 FROM dim_indicator
"""

NULL_COUNT_SQL = "SELECT count(*) AS n FROM fact_measurements WHERE value IS NULL"

FLAG_SHARE_SQL = """
SELECT indicator_code, year, flag, count(*) AS rows,
  count(*) / sum(count(*)) OVER (PARTITION BY indicator_code, year) AS share
FROM fact_measurements GROUP BY indicator_code, year, flag
"""

GEO_VOLUME_SQL = """
SELECT g.geo_name, count(*) AS cnt
FROM fact_measurements f JOIN dim_geo g ON f.geo_code = g.geo_code GROUP BY g.geo_name
"""

TOP_VOLUME_SQL = GEO_VOLUME_SQL + " ORDER BY cnt DESC, geo_name ASC NULLS LAST LIMIT 5"

REPEATED_FACT_KEYS_SQL = """
SELECT geo_code, year, indicator_code, count(*) AS n, count(DISTINCT value) AS "values",
  count(*) FILTER (WHERE value IS NULL) AS null_values
FROM fact_measurements GROUP BY geo_code, year, indicator_code HAVING count(*) > 1
"""

KEY_VIOLATIONS_SQL = """
SELECT CASE WHEN geo_code IS NULL THEN 'pk_null' ELSE 'pk_repeat' END AS "check",
  'dim_geo' AS table_name, 'geo_code' AS column_name, geo_code AS key_value, count(*) AS n
FROM dim_geo GROUP BY geo_code HAVING geo_code IS NULL OR count(*) > 1
UNION ALL
SELECT CASE WHEN year IS NULL THEN 'pk_null' ELSE 'pk_repeat' END, 'dim_time', 'year', year::VARCHAR, count(*)
FROM dim_time GROUP BY year HAVING year IS NULL OR count(*) > 1
UNION ALL
SELECT CASE WHEN indicator_code IS NULL THEN 'pk_null' ELSE 'pk_repeat' END, 'dim_indicator',
  'indicator_code', indicator_code, count(*)
FROM dim_indicator GROUP BY indicator_code HAVING indicator_code IS NULL OR count(*) > 1
UNION ALL
SELECT 'fk_missing', 'fact_measurements', 'geo_code', geo_code, count(*) FROM fact_measurements
WHERE geo_code IS NOT NULL AND geo_code NOT IN (SELECT geo_code FROM dim_geo WHERE geo_code IS NOT NULL)
GROUP BY geo_code
UNION ALL
SELECT 'fk_missing', 'fact_measurements', 'year', year::VARCHAR, count(*) FROM fact_measurements
WHERE year IS NOT NULL AND year NOT IN (SELECT year FROM dim_time WHERE year IS NOT NULL)
GROUP BY year
UNION ALL
SELECT 'fk_missing', 'fact_measurements', 'indicator_code', indicator_code, count(*) FROM fact_measurements
WHERE indicator_code IS NOT NULL
  AND indicator_code NOT IN (SELECT indicator_code FROM dim_indicator WHERE indicator_code IS NOT NULL)
GROUP BY indicator_code
"""

VALIDATE_STAR_SQL = (
    """
SELECT 'facts' AS "check", NULL::VARCHAR AS subject, count(*) AS n FROM fact_measurements
UNION ALL SELECT 'places', NULL, count(*) FROM dim_geo
UNION ALL SELECT 'indicators', NULL, count(*) FROM dim_indicator
UNION ALL SELECT 'no_facts', NULL, CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM fact_measurements
UNION ALL SELECT 'null_values', NULL, count(*) FROM fact_measurements WHERE value IS NULL
UNION ALL SELECT 'top_volume', geo_name, cnt FROM ("""
    + TOP_VOLUME_SQL
    + ")"
)
