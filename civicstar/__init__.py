"""civicstar: a Spark warehouse and scoring engine for comparing places on public statistics.

Raw statistical exports, workbook sheets, years-as-columns extracts and stored web
responses are loaded into a four-table star schema (places, years, indicators,
measurements).  The star is audited, its gaps are filled, its indicators are
normalised and places are ranked by weighted composite scores.  Every step is a
DataFrame transformation, so the same code runs on a laptop and on a cluster.
"""

from civicstar.star import Star, read_star

__all__ = ["Star", "read_star"]
