"""Normal forms of free text (titles and tags).

The normal form is: Unicode NFC, outer white space removed, inner runs of
white space made one space, lower case; NULL when nothing is left. Spark has
no Unicode normalization function, so NFC is a vectorized pandas UDF that only
touches non-ASCII values; everything else runs in the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC of each string (NULL stays NULL)."""
    def one(v):
        if v is None or not isinstance(v, str) or v.isascii():
            return v
        return unicodedata.normalize("NFC", v)
    return values.map(one)


# Marked non-deterministic only so the optimizer evaluates it once per row
# instead of copying it into every filter pushed below the projection.
_nfc_once = nfc.asNondeterministic()


def normal_form(text: Column) -> Column:
    """NFC, trimmed, inner white space collapsed, lower-cased; NULL if empty."""
    trimmed = F.regexp_replace(_nfc_once(text), r"^\s+|\s+$", "")
    collapsed = F.lower(F.regexp_replace(trimmed, r"\s+", " "))
    return F.when(collapsed == "", F.lit(None).cast("string")).otherwise(collapsed)
