"""Reference SQL (DuckDB dialect) for the ranking and its intermediate tables.

Each constant computes, straight from the star tables registered as views,
what the job of the same name in ``civicstar.plans.scoring`` returns.  Tests
run both and compare; the SQL states the rules row by row, the jobs are the
scalable plans.
"""

# Scored pairs: every fact with each family indicator its code is LIKE-prefixed
# by, joined to its named place, since 2018, with its category.
_PAIRS = """
WITH pairs AS (
  SELECT g.geo_name, g.country_code, f.year, i.indicator_code AS code, f.value
  FROM fact_measurements f
  JOIN dim_indicator i ON f.indicator_code LIKE i.indicator_code || '%'
  JOIN dim_geo g ON f.geo_code = g.geo_code
  WHERE (i.indicator_code LIKE '%SDG_17_60%' OR i.indicator_code LIKE '%ISOC_CIEGI_AC%'
         OR i.indicator_code LIKE '%URB_CLMA%' OR i.indicator_code LIKE '%HLTH_RS_BDS1%')
    AND f.year >= 2018 AND f.value IS NOT NULL AND g.geo_name IS NOT NULL
),
"""

_PAIRS_EXACT = _PAIRS.replace(
    "f.indicator_code LIKE i.indicator_code || '%'", "f.indicator_code = i.indicator_code"
)

_CATEGORIES = """
cat AS (
  SELECT geo_name, country_code, year, value,
    CASE WHEN contains(code, 'SDG_17_60') THEN 'Internet'
         WHEN contains(code, 'ISOC_CIEGI') THEN 'E-Gov'
         WHEN contains(code, 'URB_CLMA') THEN 'Unemployment'
         WHEN contains(code, 'HLTH_RS') THEN 'HospitalBeds'
         ELSE 'Other' END AS category
  FROM pairs
),
"""

_WIDE = """
wide AS (
  SELECT geo_name, country_code,
    avg(value) FILTER (WHERE category = 'Internet') AS Internet,
    avg(value) FILTER (WHERE category = 'E-Gov') AS E_Gov,
    avg(value) FILTER (WHERE category = 'Unemployment') AS Unemployment,
    avg(value) FILTER (WHERE category = 'HospitalBeds') AS HospitalBeds,
    avg(value) FILTER (WHERE category = 'Other') AS Other
  FROM cat GROUP BY geo_name, country_code
)
"""

_COUNTRY_FILLED = """,
cfill AS (
  SELECT geo_name, country_code,
    coalesce(Internet, avg(Internet) OVER (PARTITION BY country_code)) AS Internet,
    coalesce(E_Gov, avg(E_Gov) OVER (PARTITION BY country_code)) AS E_Gov,
    coalesce(Unemployment, avg(Unemployment) OVER (PARTITION BY country_code)) AS Unemployment,
    coalesce(HospitalBeds, avg(HospitalBeds) OVER (PARTITION BY country_code)) AS HospitalBeds,
    coalesce(Other, avg(Other) OVER (PARTITION BY country_code)) AS Other
  FROM wide
)
"""

_GLOBAL_FILLED = """,
gfill AS (
  SELECT geo_name, country_code,
    coalesce(Internet, avg(Internet) OVER ()) AS Internet,
    coalesce(E_Gov, avg(E_Gov) OVER ()) AS E_Gov,
    coalesce(Unemployment, avg(Unemployment) OVER ()) AS Unemployment,
    coalesce(HospitalBeds, avg(HospitalBeds) OVER ()) AS HospitalBeds,
    coalesce(Other, avg(Other) OVER ()) AS Other
  FROM cfill
)
"""


def _minmax(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN NULL "
        f"WHEN max({col}) OVER () = min({col}) OVER () THEN 0.0 "
        f"ELSE ({col} - min({col}) OVER ()) / (max({col}) OVER () - min({col}) OVER ()) END AS {col}"
    )


_SCALED = (
    """,
scaled AS (
  SELECT geo_name, country_code,
    """
    + ",\n    ".join(_minmax(c) for c in ["Internet", "E_Gov", "Unemployment", "HospitalBeds", "Other"])
    + """
  FROM gfill
)
"""
)

_SCORES = """,
scores AS (
  SELECT geo_name, country_code,
    CASE WHEN count(Internet) OVER () > 0 AND count(E_Gov) OVER () > 0
         THEN 0.4 * Internet + 0.4 * E_Gov - 0.2 * coalesce(Unemployment, 0.0)
         ELSE 0.0 END AS Smart_Score,
    0.5 * coalesce(HospitalBeds, 0.0) AS QoL_Score
  FROM scaled
)
"""

_WIDE_COLS = "geo_name, country_code, Internet, E_Gov, Unemployment, HospitalBeds, Other"

CATEGORY_PIVOT_SQL = _PAIRS + _CATEGORIES + _WIDE + f"SELECT {_WIDE_COLS} FROM wide"
FILL_COUNTRY_MEAN_SQL = (
    _PAIRS + _CATEGORIES + _WIDE + _COUNTRY_FILLED + f"SELECT {_WIDE_COLS} FROM cfill"
)
FILL_GLOBAL_MEAN_SQL = (
    _PAIRS
    + _CATEGORIES
    + _WIDE
    + _COUNTRY_FILLED
    + _GLOBAL_FILLED
    + f"SELECT {_WIDE_COLS} FROM gfill"
)
MINMAX_SCALE_SQL = (
    _PAIRS
    + _CATEGORIES
    + _WIDE
    + _COUNTRY_FILLED
    + _GLOBAL_FILLED
    + _SCALED
    + f"SELECT {_WIDE_COLS} FROM scaled"
)
_RANKED = _PAIRS + _CATEGORIES + _WIDE + _COUNTRY_FILLED + _GLOBAL_FILLED + _SCALED + _SCORES
SMART_SCORE_SQL = _RANKED + "SELECT geo_name, country_code, Smart_Score FROM scores"
QOL_SCORE_SQL = _RANKED + "SELECT geo_name, country_code, QoL_Score FROM scores"
SCORE_PLACES_SQL = (
    _RANKED
    + "SELECT geo_name, Smart_Score, QoL_Score FROM scores "
    + "ORDER BY QoL_Score DESC, geo_name, country_code"
)
TOP_SCORES_SQL = SCORE_PLACES_SQL + " LIMIT 10"

# Filled, scaled category values of each place beside its two scores.
SCORE_BREAKDOWN_SQL = (
    _RANKED
    + f"SELECT s.{_WIDE_COLS.replace(', ', ', s.')}, c.Smart_Score, c.QoL_Score "
    + "FROM scaled s JOIN scores c "
    + "ON s.geo_name = c.geo_name AND s.country_code IS NOT DISTINCT FROM c.country_code"
)


def _window_ranking(first: int, last: int) -> str:
    """The ranking over facts of years first..last, with each place's position."""
    return (
        _RANKED.replace("f.year >= 2018", f"f.year BETWEEN {first} AND {last}")
        + "SELECT geo_name, country_code, QoL_Score AS qol, "
        + "row_number() OVER (ORDER BY QoL_Score DESC, geo_name, country_code NULLS FIRST) AS rank "
        + "FROM scores"
    )


# Positions in the 2018-2020 and the 2021-2024 rankings, side by side per place.
SCORE_STABILITY_SQL = f"""
SELECT coalesce(e.geo_name, l.geo_name) AS geo_name,
       coalesce(e.country_code, l.country_code) AS country_code,
       e.rank AS early_rank, l.rank AS late_rank, e.rank - l.rank AS rank_change,
       e.qol AS early_qol, l.qol AS late_qol
FROM ({_window_ranking(2018, 2020)}) e
FULL JOIN ({_window_ranking(2021, 2024)}) l
  ON e.geo_name = l.geo_name AND e.country_code IS NOT DISTINCT FROM l.country_code
"""
SCORE_PLACES_EXACT_SQL = SCORE_PLACES_SQL.replace(_PAIRS, _PAIRS_EXACT)


def _zscore(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN NULL "
        f"WHEN stddev_pop({col}) OVER () = 0 THEN 0.0 "
        f"ELSE ({col} - avg({col}) OVER ()) / stddev_pop({col}) OVER () END AS {col}"
    )


def _clip(col: str) -> str:
    lo = f"(avg({col}) OVER () - 3 * stddev_pop({col}) OVER ())"
    hi = f"(avg({col}) OVER () + 3 * stddev_pop({col}) OVER ())"
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE greatest({lo}, least({hi}, {col})) END AS {col}"


_CATS = ["Internet", "E_Gov", "Unemployment", "HospitalBeds", "Other"]

ZSCORE_SCALE_SQL = (
    _PAIRS
    + _CATEGORIES
    + _WIDE
    + "SELECT geo_name, country_code, "
    + ", ".join(_zscore(c) for c in _CATS)
    + " FROM wide"
)
CLIP_OUTLIERS_SQL = (
    _PAIRS
    + _CATEGORIES
    + _WIDE
    + "SELECT geo_name, country_code, "
    + ", ".join(_clip(c) for c in _CATS)
    + " FROM wide"
)
INVERT_METRICS_SQL = (
    _PAIRS
    + _CATEGORIES
    + _WIDE
    + _COUNTRY_FILLED
    + _GLOBAL_FILLED
    + _SCALED
    + "SELECT geo_name, country_code, Internet, E_Gov, 1.0 - Unemployment AS Unemployment, "
    + "HospitalBeds, Other FROM scaled"
)
MEAN_SCORE_SQL = (
    _PAIRS
    + _CATEGORIES
    + _WIDE
    + ",\nz AS (SELECT geo_name, country_code, "
    + ", ".join(_zscore(c) for c in _CATS)
    + " FROM wide)\n"
    + "SELECT geo_name, country_code, "
    + "(coalesce(Internet, 0) + coalesce(E_Gov, 0) + coalesce(-Unemployment, 0)) / "
    + "nullif((Internet IS NOT NULL)::INT + (E_Gov IS NOT NULL)::INT + (Unemployment IS NOT NULL)::INT, 0) "
    + "AS score FROM z"
)

_PANEL = """
panel AS (
  SELECT geo_name, country_code, year,
    avg(value) FILTER (WHERE category = 'Internet') AS Internet,
    avg(value) FILTER (WHERE category = 'E-Gov') AS E_Gov,
    avg(value) FILTER (WHERE category = 'Unemployment') AS Unemployment,
    avg(value) FILTER (WHERE category = 'HospitalBeds') AS HospitalBeds,
    avg(value) FILTER (WHERE category = 'Other') AS Other
  FROM cat GROUP BY geo_name, country_code, year
)
"""

COUNTRY_YEAR_PANEL_SQL = (
    _PAIRS
    + _CATEGORIES
    + _PANEL
    + "SELECT geo_name, country_code, year, Internet, E_Gov, Unemployment, HospitalBeds, Other FROM panel"
)
FILL_COUNTRY_YEAR_MEAN_SQL = (
    _PAIRS
    + _CATEGORIES
    + _PANEL
    + "SELECT geo_name, country_code, year, "
    + ", ".join(
        f"coalesce({c}, avg({c}) OVER (PARTITION BY country_code, year)) AS {c}" for c in _CATS
    )
    + " FROM panel"
)
