"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of text fields: space and tab.
BLANK_CHARS = " \t"


def trim_to_null(col: Column | str) -> Column:
    """Strip surrounding spaces and tabs; an empty result becomes null.

    This is what a CSV reader with whitespace trimming and ``nullValue=""``
    does to a field, applied to columns that arrive already typed.
    """
    return F.nullif(F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(BLANK_CHARS)), F.lit(""))


def normalize_code(col: Column | str, unknown: str) -> Column:
    """Trim and lower-case a code; a null code becomes ``unknown``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(F.btrim(c, F.lit(BLANK_CHARS))), F.lit(unknown))
