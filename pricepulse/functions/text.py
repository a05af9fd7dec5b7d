"""Text cleaning and labelling expressions (all JVM-side, no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every white-space character of the Basic Multilingual Plane by Unicode's
# definition (Python's str.isspace), which includes the no-break space U+00A0
# that Spark's plain trim() keeps.
WHITESPACE = "".join(chr(c) for c in range(0x10000) if chr(c).isspace())


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, no-break space included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def clean_code(col: Column | str) -> Column:
    """Trimmed and upper-cased text; NULL stays NULL, empty stays empty."""
    return F.upper(strip_ws(col))


# Readable labels of the property type codes.
PROPERTY_TYPE_LABELS = {
    "D": "Detached (D)",
    "S": "Semi-detached (S)",
    "T": "Terraced (T)",
    "F": "Flat / Maisonette (F)",
    "O": "Other (O)",
}


def label_property_type(col: Column | str) -> Column:
    """Label of a trimmed property type code; unknown codes pass through."""
    code = strip_ws(col)
    lookup = F.create_map(*[F.lit(x) for kv in PROPERTY_TYPE_LABELS.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, code), code)
