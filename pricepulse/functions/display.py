"""Display formatting of headline figures (JVM-side string functions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shown where a figure is unavailable.
MISSING = "—"


def count_text(col: Column | str) -> Column:
    """'1,234' with comma thousands separators."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.format_number(c, 0), F.lit(MISSING))


def currency_text(col: Column | str, symbol: str = "£") -> Column:
    """'£1,234', rounded to whole pounds."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.concat(F.lit(symbol), F.format_number(F.bround(c, 0), 0)), F.lit(MISSING))


def percent_text(col: Column | str) -> Column:
    """A fraction shown as a percentage with one decimal: '12.3%'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.format_string("%.1f%%", F.bround(c * 100, 1)), F.lit(MISSING))
