"""Normalisation of categorical text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a value: ASCII white space and the
# no-break space U+00A0.
WHITESPACE_CLASS = "[ \\t\\n\\r\\f\\u000B\\u00A0]"


def clean_value(col: Column | str) -> Column:
    """Trim white space (including U+00A0) from both ends and lower-case.

    NULL stays NULL; an all-space value becomes the empty string.
    """
    c = F.col(col) if isinstance(col, str) else col
    pattern = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
    return F.lower(F.regexp_replace(c, pattern, ""))
