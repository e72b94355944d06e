"""Reference SQL (DuckDB dialect) for the response jobs in ``civicstar.plans.enrichment``."""

from civicstar.plans.ingest_sql import LOAD_SDMX_FILES_SQL

AQI_READINGS_SQL = """
WITH a AS (
  SELECT response_id, query_name, fetched_at, body, json_valid(body) AS ok_json
  FROM api_responses WHERE service = 'aqi'
),
p AS (
  SELECT response_id, query_name, fetched_at,
    CASE WHEN ok_json THEN json_extract_string(body, '$.status') END AS status,
    CASE WHEN ok_json THEN json_type(body, '$.data.aqi') END AS kind,
    CASE WHEN ok_json THEN json_extract_string(body, '$.data.aqi') END AS aqi_text
  FROM a
)
SELECT response_id, query_name, fetched_at, aqi_text FROM p
WHERE status = 'ok' AND kind IS NOT NULL AND kind <> 'NULL' AND aqi_text IS NOT NULL
"""

LATEST_RESPONSES_SQL = """
SELECT service, query_name,
  arg_max(response_id, (fetched_at, response_id)) AS response_id,
  max(fetched_at) AS fetched_at,
  arg_max(body, (fetched_at, response_id)) AS body
FROM api_responses GROUP BY service, query_name
"""

AQI_LOOKUP_SQL = (
    "WITH readings AS ("
    + AQI_READINGS_SQL
    + r"""),
latest AS (
  SELECT query_name, arg_max(response_id, (fetched_at, response_id)) AS response_id
  FROM api_responses WHERE service = 'aqi' GROUP BY query_name
),
places AS (
  SELECT DISTINCT geo_name, geo_code,
    regexp_replace(split_part(geo_name, '(', 1), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS clean_name
  FROM dim_geo
)
SELECT p.geo_code, p.geo_name, l.response_id, r.aqi_text
FROM places p JOIN latest l ON l.query_name = p.clean_name
LEFT JOIN readings r ON r.response_id = l.response_id
"""
)

AQI_FACTS_SQL = (
    "WITH lookup AS ("
    + AQI_LOOKUP_SQL
    + """)
SELECT geo_code, 2025 AS year, 'API_AQICN_AQI' AS indicator_code, aqi_text::DOUBLE AS value,
  'real-time' AS flag
FROM lookup WHERE regexp_full_match(aqi_text, '[0-9]+')
"""
)

AMENITY_COUNTS_SQL = """
WITH rules(category, k, v) AS (VALUES
  ('park', 'leisure', 'park'), ('library', 'amenity', 'library'), ('hospital', 'amenity', 'hospital'),
  ('coworking', 'amenity', 'coworking_space'), ('charging', 'amenity', 'charging_station')),
tags AS (
  SELECT area_name, element_type, element_id, unnest(tags) AS t FROM map_elements
),
hits AS (
  SELECT area_name, category, count(DISTINCT (element_type, element_id)) AS n
  FROM tags JOIN rules ON t.key = rules.k AND t.value = rules.v
  GROUP BY area_name, category
),
areas AS (SELECT DISTINCT area_name FROM map_elements)
SELECT a.area_name, r.category, coalesce(h.n, 0) AS n
FROM areas a CROSS JOIN (SELECT DISTINCT category FROM rules) r
LEFT JOIN hits h ON h.area_name IS NOT DISTINCT FROM a.area_name AND h.category = r.category
"""

AMENITY_RESPONSE_COUNTS_SQL = r"""
WITH m AS (
  SELECT response_id, query_name, fetched_at, body, json_valid(body) AS ok
  FROM api_responses WHERE service = 'map'
),
e AS (
  SELECT *,
    CASE WHEN ok AND json_type(body, '$.elements') = 'ARRAY' THEN json_extract(body, '$.elements[*]') END AS els
  FROM m
),
t AS (
  SELECT *,
    list_transform(
      list_filter(coalesce(els, []),
        lambda x: coalesce(json_type(x, '$.tags') = 'OBJECT' AND list_contains(json_keys(x, '$.tags'), 'total'), false)),
      lambda x: json_extract_string(x, '$.tags.total')) AS totals
  FROM e
)
SELECT response_id, query_name, fetched_at,
  CASE WHEN NOT ok THEN NULL
       WHEN coalesce(list_bool_or(list_transform(totals,
              lambda x: x IS NULL OR NOT regexp_full_match(x, '-?[0-9]+'))), false) THEN NULL
       WHEN len(totals) = 0 THEN 0
       ELSE totals[-1]::BIGINT END AS count
FROM t
"""

# The stored facts followed by every export fact of a fresh load of the exports.
STAR_INCREMENTAL_LOAD_SQL = (
    "SELECT geo_code, year, indicator_code, value, flag FROM fact_measurements UNION ALL SELECT * FROM ("
    + LOAD_SDMX_FILES_SQL
    + ")"
)

ORACLES = {
    "amenity_response_counts": AMENITY_RESPONSE_COUNTS_SQL,
    "star_incremental_load": STAR_INCREMENTAL_LOAD_SQL,
    "aqi_readings": AQI_READINGS_SQL,
    "latest_responses": LATEST_RESPONSES_SQL,
    "aqi_lookup": AQI_LOOKUP_SQL,
    "aqi_facts": AQI_FACTS_SQL,
    "aqi_stream_ingest": AQI_FACTS_SQL,
    "enrich_air_quality": AQI_FACTS_SQL,
    "amenity_counts": AMENITY_COUNTS_SQL,
}
