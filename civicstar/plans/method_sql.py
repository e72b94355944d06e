"""Reference SQL (DuckDB dialect) for the documented composite indices in ``civicstar.plans.method``.

Each index is the weighted mean of min-max scaled components over the
components a place has; a component is the mean of the facts whose code
contains its token.  The SQL is built from the same component lists the jobs
use, so tokens and weights are stated once.
"""

from civicstar.functions.categories import QUALITY_OF_LIFE, SMART_ECONOMY, Component


def _index_sql(components: list[Component], name: str) -> str:
    raw = ",\n    ".join(
        f"avg(value) FILTER (WHERE contains(indicator_code, '{c.token}')) AS {c.name}" for c in components
    )
    any_present = " OR ".join(f"{c.name} IS NOT NULL" for c in components)
    scaled = ",\n    ".join(
        f"CASE WHEN {c.name} IS NULL THEN NULL "
        f"WHEN max({c.name}) OVER () = min({c.name}) OVER () THEN 0.0 "
        f"ELSE ({c.name} - min({c.name}) OVER ()) / (max({c.name}) OVER () - min({c.name}) OVER ()) END AS {c.name}"
        for c in components
    )
    num = " + ".join(
        f"coalesce({'(1 - ' + c.name + ')' if c.inverted else c.name} * {c.weight}, 0)" for c in components
    )
    den = " + ".join(f"CASE WHEN {c.name} IS NOT NULL THEN {c.weight} ELSE 0 END" for c in components)
    return f"""
WITH f AS (
  SELECT g.geo_name, g.country_code, m.indicator_code, m.value
  FROM fact_measurements m JOIN dim_geo g ON m.geo_code = g.geo_code
  WHERE m.year >= 2018 AND m.value IS NOT NULL AND g.geo_name IS NOT NULL
),
raw AS (
  SELECT geo_name, country_code,
    {raw}
  FROM f GROUP BY geo_name, country_code
),
present AS (SELECT * FROM raw WHERE {any_present}),
scaled AS (
  SELECT geo_name, country_code,
    {scaled}
  FROM present
)
SELECT geo_name, country_code,
  CASE WHEN ({den}) > 0 THEN ({num}) / ({den}) END AS {name}
FROM scaled
"""


SMART_ECONOMY_INDEX_SQL = _index_sql(SMART_ECONOMY, "smart_economy")
QUALITY_OF_LIFE_INDEX_SQL = _index_sql(QUALITY_OF_LIFE, "quality_of_life")
