"""Scoring categories, indicator families and composite-index specifications."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Indicator families that the ranking scores, as LIKE patterns ('_' matches any
# one character, so SDG_17560_X is kept too).
FAMILY_PATTERNS = ["%SDG_17_60%", "%ISOC_CIEGI_AC%", "%URB_CLMA%", "%HLTH_RS_BDS1%"]

# Category of an indicator code: the first literal, case-sensitive substring
# found wins; no match is 'Other'.
CATEGORY_RULES = [
    ("SDG_17_60", "Internet"),
    ("ISOC_CIEGI", "E-Gov"),
    ("URB_CLMA", "Unemployment"),
    ("HLTH_RS", "HospitalBeds"),
]
OTHER = "Other"
# Wide-table columns, in order, and the category each holds.
CATEGORY_COLUMNS = [
    ("Internet", "Internet"),
    ("E_Gov", "E-Gov"),
    ("Unemployment", "Unemployment"),
    ("HospitalBeds", "HospitalBeds"),
    ("Other", "Other"),
]
CATEGORY_NAMES = [c for c, _ in CATEGORY_COLUMNS]


def family_filter(code: Column, patterns: list[str] = FAMILY_PATTERNS) -> Column:
    """True when ``code`` is LIKE any family pattern."""
    cond = F.lit(False)
    for p in patterns:
        cond = cond | code.like(p)
    return cond


def category_of(code: Column, rules: list[tuple[str, str]] = CATEGORY_RULES) -> Column:
    """Category of an indicator code by the first matching literal substring."""
    expr = F.lit(OTHER)
    for token, name in reversed(rules):
        expr = F.when(F.instr(code, token) > 0, F.lit(name)).otherwise(expr)
    return expr


@dataclass(frozen=True)
class Component:
    """One component of a composite index: facts whose code contains ``token``."""

    name: str
    token: str
    weight: float
    inverted: bool = False


# Smart-economy index: weighted mean of scaled components; unemployment is
# lower-is-better and therefore inverted.
SMART_ECONOMY = [
    Component("internet", "SDG_17_60", 0.30),
    Component("e_gov", "ISOC_CIEGI_AC", 0.20),
    Component("education", "URB_CEDUC", 0.20),
    Component("unemployment", "URB_CLMA", 0.20, inverted=True),
    Component("coworking", "API_OSM_COWORKING", 0.10),
]
# Quality-of-life index; the environment share (30%) is split evenly between
# air quality (inverted: a lower index is better air) and green areas.
QUALITY_OF_LIFE = [
    Component("health", "HLTH_RS_BDS1", 0.20),
    Component("air_quality", "API_AQICN_AQI", 0.15, inverted=True),
    Component("green", "GREEN", 0.15),
    Component("mobility", "URB_CTRAN", 0.20),
    Component("social", "URB_CPOP1", 0.15),
    Component("leisure", "TOUR_OCC_NIM", 0.15),
]
