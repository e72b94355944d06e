"""Reference SQL (DuckDB dialect) for the ingestion jobs in ``civicstar.plans.ingest``.

The statements bind column roles per line straight from each line's header,
row by row, and state the loading rules as plainly as SQL allows.  Lists are
1-based in DuckDB, as are the positions used here.
"""

_RESERVED = (
    "['STRUCTURE', 'STRUCTURE_ID', 'STRUCTURE_NAME', 'freq', 'Time frequency', 'unit', "
    "'Unit of measure', 'geo', 'Geopolitical entity (reporting)', 'Geopolitical entity (declaring)', "
    "'cities', 'TIME_PERIOD', 'Time', 'OBS_VALUE', 'Observation value', 'OBS_FLAG', "
    "'Observation status (Flag) V2 structure', 'CONF_STATUS', 'Confidentiality status (flag)', "
    "'dataflow', 'Sex']"
)
_DECIMAL = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"

# One row per export line (copies of a line count once), with its roles.
_EXPORT_OBS = f"""
WITH raw AS (
  SELECT DISTINCT ON (file_path, row_no) file_path, row_no, header, cells
  FROM sdmx_rows
  WHERE ends_with(regexp_extract(file_path, '[^/]*$'), '_page_linear_2_0.csv')
),
r AS (
  SELECT *,
    upper(split_part(regexp_extract(file_path, '[^/]*$'), '_page_', 1)) AS dataset_id,
    coalesce(list_position(list_transform(header, lambda h: h IN ('geo', 'cities')), true), 0) AS place_pos,
    coalesce(list_position(list_transform(header, lambda h: contains(h, 'Geopolitical')), true), 0) AS name_pos,
    coalesce(list_position(header, 'TIME_PERIOD'), 0) AS time_pos,
    coalesce(list_position(header, 'OBS_VALUE'), 0) AS value_pos,
    coalesce(list_position(header, 'OBS_FLAG'), 0) AS flag_pos,
    coalesce(list_position(header, 'unit'), 0) AS unit_pos,
    list_filter(range(1, len(header) + 1),
      lambda i: NOT contains(header[i], ' ') AND NOT list_contains({_RESERVED}, header[i])) AS dim_pos
  FROM raw
),
o AS (
  SELECT *,
    CASE WHEN place_pos > 0 THEN coalesce(cells[place_pos], '') ELSE '' END AS place,
    CASE WHEN value_pos > 0 THEN coalesce(cells[value_pos], '') ELSE '' END AS value_text,
    CASE WHEN time_pos > 0 THEN coalesce(cells[time_pos], '') ELSE '' END AS period,
    place_pos > 0 AND time_pos > 0 AND value_pos > 0 AS bindable,
    dataset_id || array_to_string(
      list_transform(dim_pos, lambda i: '_' || coalesce(nullif(cells[i], ''), 'nan')), '') AS indicator_code
  FROM r
),
obs AS (
  SELECT *,
    CASE WHEN regexp_full_match(substring(period, 1, 4), '[0-9]+') THEN substring(period, 1, 4)::INT END AS year,
    CASE WHEN regexp_full_match(value_text, {_DECIMAL}) THEN value_text::DOUBLE END AS value,
    CASE WHEN flag_pos > 0 THEN nullif(coalesce(cells[flag_pos], ''), '') END AS flag
  FROM o
)
"""

_EXPORT_FACTS_WHERE = "bindable AND place <> '' AND year IS NOT NULL AND value_text <> '' AND value IS NOT NULL"

LOAD_SDMX_FILES_SQL = (
    _EXPORT_OBS
    + f"SELECT place AS geo_code, year, indicator_code, value, flag FROM obs WHERE {_EXPORT_FACTS_WHERE}"
)

LOAD_COUNTS_SQL = (
    _EXPORT_OBS
    + f"""SELECT file_path, count(*) AS lines, count(*) FILTER (WHERE {_EXPORT_FACTS_WHERE}) AS facts
FROM obs WHERE bindable GROUP BY file_path"""
)

SDMX_LAYOUTS_SQL = (
    _EXPORT_OBS
    + """SELECT header, count(DISTINCT file_path) AS files, count(*) AS lines, bool_or(bindable) AS bindable
FROM obs GROUP BY header"""
)

BUILD_DIM_TIME_SQL = (
    _EXPORT_OBS.rstrip()
    + r""",
sheets AS (
  SELECT s.*,
    coalesce(list_position(list_transform(header, lambda h: coalesce(contains(lower(h), 'city') OR contains(lower(h), 'geo')
      OR contains(lower(h), 'country'), false)), true), 0) AS place_pos,
    coalesce(list_position(list_transform(header, lambda h: coalesce(contains(lower(h), 'year')
      OR contains(lower(h), 'time'), false)), true), 0) AS time_pos
  FROM sheet_rows s WHERE NOT starts_with(regexp_extract(file_path, '[^/]*$'), '~$')
),
sheet_years AS (
  SELECT CASE WHEN regexp_full_match(substring(cells[time_pos], 1, 4), '[0-9]+')
    THEN substring(cells[time_pos], 1, 4)::INT END AS year
  FROM sheets WHERE place_pos > 0 AND time_pos > 0
)
SELECT DISTINCT year FROM (
  SELECT year FROM obs WHERE bindable AND year IS NOT NULL
  UNION ALL SELECT year FROM sheet_years WHERE year IS NOT NULL
)
"""
)

YEARS_UNPIVOT_SQL = f"""
WITH rows AS (
  SELECT * FROM series_years WHERE trim(coalesce(country_code, '')) <> ''
),
long AS (
  UNPIVOT rows ON COLUMNS('^yr_[0-9]{{4}}$') INTO NAME year_column VALUE cell
)
SELECT file_path, series_code, series_name, country_code, country_name,
  substring(year_column, 4)::INT AS year, cell::DOUBLE AS value
FROM long WHERE regexp_full_match(cell, {_DECIMAL})
"""

LOAD_YEARS_WIDE_SQL = f"""
SELECT country_code AS geo_code, year, series_code AS indicator_code, value, NULL::VARCHAR AS flag
FROM ({YEARS_UNPIVOT_SQL})
"""

# Sheet rows of real workbooks with their roles, kind, place and year.
_SHEET_LINES = r"""
WITH s AS (
  SELECT *,
    coalesce(list_position(list_transform(header, lambda h: coalesce(contains(lower(h), 'city') OR contains(lower(h), 'geo')
      OR contains(lower(h), 'country'), false)), true), 0) AS place_pos,
    coalesce(list_position(list_transform(header, lambda h: coalesce(contains(lower(h), 'year')
      OR contains(lower(h), 'time'), false)), true), 0) AS time_pos,
    coalesce(list_position(list_transform(header, lambda h: coalesce(contains(lower(h), 'value')
      OR contains(lower(h), 'score'), false)), true), 0) AS value_pos
  FROM sheet_rows WHERE NOT starts_with(regexp_extract(file_path, '[^/]*$'), '~$')
),
lines AS (
  SELECT *,
    CASE WHEN place_pos = 0 OR time_pos = 0 THEN 'ignored' WHEN value_pos > 0 THEN 'long' ELSE 'wide' END AS kind,
    CASE WHEN place_pos > 0 THEN nullif(cells[place_pos], '') END AS place,
    CASE WHEN time_pos > 0 AND regexp_full_match(substring(cells[time_pos], 1, 4), '[0-9]+')
      THEN substring(cells[time_pos], 1, 4)::INT END AS year,
    'EXCEL_' || regexp_extract(file_path, '[^/]*$') || '_' || sheet AS code_base
  FROM s
)
"""


def _code(raw: str) -> str:
    return f"upper(replace(replace({raw}, ' ', '_'), '.xlsx', ''))"


SHEET_FACTS_LONG_SQL = (
    _SHEET_LINES
    + f"""SELECT place AS geo_code, year, {_code('code_base')} AS indicator_code,
  CASE WHEN coalesce(cells[value_pos], '') = '' THEN NULL ELSE cells[value_pos]::DOUBLE END AS value,
  NULL::VARCHAR AS flag
FROM lines
WHERE kind = 'long' AND place IS NOT NULL AND year IS NOT NULL
  AND (coalesce(cells[value_pos], '') = '' OR regexp_full_match(cells[value_pos], {_DECIMAL}))"""
)

SHEET_FACTS_WIDE_SQL = (
    _SHEET_LINES
    + f""",
cols AS (
  SELECT lines.*, unnest(list_filter(range(1, len(header) + 1), lambda i: i <> place_pos AND i <> time_pos)) AS col_pos
  FROM lines WHERE kind = 'wide'
)
SELECT place AS geo_code, year,
  {_code("code_base || '_' || coalesce(header[col_pos], '')")} AS indicator_code,
  CASE WHEN coalesce(cells[col_pos], '') = '' THEN NULL ELSE cells[col_pos]::DOUBLE END AS value,
  NULL::VARCHAR AS flag
FROM cols
WHERE place IS NOT NULL AND year IS NOT NULL
  AND (coalesce(cells[col_pos], '') = '' OR regexp_full_match(cells[col_pos], {_DECIMAL}))"""
)

SHEET_INDICATORS_SQL = (
    _SHEET_LINES
    + f""",
wide_cols AS (
  SELECT lines.*, unnest(list_filter(range(1, len(header) + 1), lambda i: i <> place_pos AND i <> time_pos)) AS col_pos
  FROM lines WHERE kind = 'wide' AND year IS NOT NULL
),
cand AS (
  SELECT {_code('code_base')} AS indicator_code, sheet || ' (' || file_path || ')' AS indicator_name,
    file_path, sheet, sheet_no, value_pos AS col_pos
  FROM lines WHERE kind = 'long'
  UNION ALL
  SELECT {_code("code_base || '_' || coalesce(header[col_pos], '')")}, header[col_pos],
    file_path, sheet, sheet_no, col_pos
  FROM wide_cols
),
firsts AS (
  SELECT indicator_code,
    arg_min(struct_pack(n := indicator_name, d := file_path || ' - ' || sheet), (file_path, sheet_no, col_pos)) AS f
  FROM cand GROUP BY indicator_code
)
SELECT indicator_code, f.n AS indicator_name, f.d AS dataset_name, 'N/A' AS unit, 'EXCEL' AS domain
FROM firsts"""
)

SHEET_ROLES_SQL = (
    _SHEET_LINES
    + """SELECT file_path, sheet, min(sheet_no) AS sheet_no,
  arg_min(CASE WHEN place_pos > 0 THEN header[place_pos] END, row_no) AS place_col,
  arg_min(CASE WHEN time_pos > 0 THEN header[time_pos] END, row_no) AS time_col,
  arg_min(CASE WHEN value_pos > 0 THEN header[value_pos] END, row_no) AS value_col,
  arg_min(kind, row_no) AS kind
FROM lines GROUP BY file_path, sheet"""
)

SDMX_FILE_ROLES_SQL = (
    _EXPORT_OBS.rstrip()
    + f""",
lab AS (
  SELECT *,
    list_transform(dim_pos, lambda i: CASE WHEN i < len(header) AND contains(header[i + 1], ' ')
      AND NOT list_contains({_RESERVED}, header[i + 1]) THEN i + 1 ELSE i END) AS label_pos,
    coalesce(list_position(header, 'STRUCTURE_NAME'), 0) AS sname_pos
  FROM obs
),
per_file AS (
  SELECT file_path,
    arg_min(struct_pack(header := header, dataset_id := dataset_id, place_pos := place_pos, name_pos := name_pos,
      dim_pos := dim_pos, label_pos := label_pos, flag_pos := flag_pos, unit_pos := unit_pos,
      bindable := bindable), row_no) AS r,
    coalesce(arg_min(CASE WHEN sname_pos > 0 THEN coalesce(cells[sname_pos], '') END, row_no),
      'Unknown Dataset') AS dataset_name
  FROM lab GROUP BY file_path
)
SELECT file_path, r.dataset_id AS dataset_id, split_part(r.dataset_id, '_', 1) AS domain,
  CASE WHEN r.place_pos > 0 THEN r.header[r.place_pos] END AS place_column,
  CASE WHEN r.name_pos > 0 THEN r.header[r.name_pos] END AS name_column,
  list_transform(r.dim_pos, lambda i: r.header[i]) AS dimensions,
  list_transform(r.label_pos, lambda i: r.header[i]) AS labels,
  r.flag_pos > 0 AS has_flag, r.unit_pos > 0 AS has_unit, r.bindable AS bindable, dataset_name
FROM per_file
"""
)

BUILD_DIM_INDICATOR_SQL = (
    _EXPORT_OBS.rstrip()
    + f""",
lab AS (
  SELECT *,
    list_transform(dim_pos, lambda i: CASE WHEN i < len(header) AND contains(header[i + 1], ' ')
      AND NOT list_contains({_RESERVED}, header[i + 1]) THEN i + 1 ELSE i END) AS label_pos,
    coalesce(list_position(header, 'STRUCTURE_NAME'), 0) AS sname_pos
  FROM obs
),
names AS (
  SELECT file_path,
    coalesce(arg_min(CASE WHEN sname_pos > 0 THEN coalesce(cells[sname_pos], '') END, row_no),
      'Unknown Dataset') AS dataset_name
  FROM lab GROUP BY file_path
),
firsts AS (
  SELECT indicator_code,
    arg_min(struct_pack(
      label_text := array_to_string(list_transform(label_pos, lambda i: coalesce(nullif(cells[i], ''), 'nan')), ' - '),
      unit := CASE WHEN unit_pos > 0 THEN coalesce(cells[unit_pos], '') ELSE 'N/A' END,
      domain := split_part(dataset_id, '_', 1),
      file_path := file_path), (file_path, row_no)) AS f
  FROM lab WHERE bindable GROUP BY indicator_code
)
SELECT indicator_code,
  CASE WHEN trim(f.label_text, ' -') = '' THEN n.dataset_name
       ELSE n.dataset_name || ': ' || trim(f.label_text, ' -') END AS indicator_name,
  n.dataset_name, f.unit, f.domain
FROM firsts JOIN names n ON n.file_path = f.file_path
"""
)

BUILD_DIM_GEO_SQL = (
    _EXPORT_OBS.rstrip()
    + ",\n"
    + _SHEET_LINES.strip().replace("WITH s AS", "s AS", 1)
    + """,
cand AS (
  SELECT place AS geo_code,
    CASE WHEN name_pos > 0 THEN coalesce(cells[name_pos], '') ELSE place END AS geo_name,
    0 AS o_rank, file_path AS o_file, 0 AS o_sheet, row_no AS o_row
  FROM obs WHERE bindable AND place <> ''
  UNION ALL
  SELECT place, place, 1, file_path, sheet_no, row_no
  FROM lines WHERE kind <> 'ignored' AND place IS NOT NULL AND year IS NOT NULL
)
SELECT geo_code, arg_min(geo_name, (o_rank, o_file, o_sheet, o_row)) AS geo_name,
  substring(geo_code, 1, 2) AS country_code, substring(geo_code, 1, 2) AS iso_code
FROM cand GROUP BY geo_code
"""
)

LOAD_REJECTS_SQL = (
    _EXPORT_OBS.rstrip()
    + ",\n"
    + _SHEET_LINES.strip().replace("WITH s AS", "s AS", 1)
    + f""",
sheet_vals AS (
  SELECT file_path, sheet, row_no, header, cells,
    unnest(CASE WHEN kind = 'long' THEN [value_pos]
      ELSE list_filter(range(1, len(header) + 1), lambda i: i <> place_pos AND i <> time_pos) END) AS col_pos
  FROM lines WHERE kind <> 'ignored' AND place IS NOT NULL AND year IS NOT NULL
)
SELECT 'csv' AS source, file_path, NULL::VARCHAR AS sheet, row_no::BIGINT AS row_no, NULL::VARCHAR AS column_name,
  CASE WHEN place = '' THEN 'blank_place' WHEN year IS NULL THEN 'bad_period' ELSE 'bad_value' END AS reason
FROM obs WHERE bindable AND (place = '' OR year IS NULL OR (value_text <> '' AND value IS NULL))
UNION ALL
SELECT 'sheet', file_path, sheet, row_no, NULL,
  CASE WHEN place IS NULL THEN 'blank_place' ELSE 'bad_period' END
FROM lines WHERE kind <> 'ignored' AND (place IS NULL OR year IS NULL)
UNION ALL
SELECT 'sheet', file_path, sheet, row_no, header[col_pos], 'bad_value'
FROM sheet_vals
WHERE coalesce(cells[col_pos], '') <> '' AND NOT regexp_full_match(cells[col_pos], {_DECIMAL})
"""
)

LOAD_WORKBOOKS_SQL = f"SELECT * FROM ({SHEET_FACTS_LONG_SQL}) UNION ALL SELECT * FROM ({SHEET_FACTS_WIDE_SQL})"


def _with_source(sql: str, anchor: str, rank: int) -> str:
    """``sql`` with the source rank and the line's file path added after the ``anchor`` column."""
    if anchor not in sql:
        raise ValueError(f"column {anchor!r} not found")
    return sql.replace(anchor, f"{anchor}, {rank} AS source_rank, file_path AS src_path", 1)


UNION_SOURCES_SQL = (
    f"SELECT * FROM ({_with_source(LOAD_SDMX_FILES_SQL, 'value, flag', 0)}) UNION ALL "
    f"SELECT * FROM ({_with_source(SHEET_FACTS_LONG_SQL, 'NULL::VARCHAR AS flag', 1)}) UNION ALL "
    f"SELECT * FROM ({_with_source(SHEET_FACTS_WIDE_SQL, 'NULL::VARCHAR AS flag', 1)})"
)

LOAD_STAR_SQL = f"SELECT geo_code, year, indicator_code, value, flag FROM ({UNION_SOURCES_SQL})"

ORACLES = {
    "load_sdmx_files": LOAD_SDMX_FILES_SQL,
    "load_workbooks": LOAD_WORKBOOKS_SQL,
    "build_dim_geo": BUILD_DIM_GEO_SQL,
    "build_dim_indicator": BUILD_DIM_INDICATOR_SQL,
    "sheet_indicators": SHEET_INDICATORS_SQL,
    "load_rejects": LOAD_REJECTS_SQL,
    "sdmx_file_roles": SDMX_FILE_ROLES_SQL,
    "load_years_wide": LOAD_YEARS_WIDE_SQL,
    "load_star": LOAD_STAR_SQL,
    "union_sources": UNION_SOURCES_SQL,
    "load_counts": LOAD_COUNTS_SQL,
    "sdmx_layouts": SDMX_LAYOUTS_SQL,
    "build_dim_time": BUILD_DIM_TIME_SQL,
    "years_unpivot": YEARS_UNPIVOT_SQL,
    "sheet_facts_long": SHEET_FACTS_LONG_SQL,
    "sheet_facts_wide": SHEET_FACTS_WIDE_SQL,
    "sheet_roles": SHEET_ROLES_SQL,
}
