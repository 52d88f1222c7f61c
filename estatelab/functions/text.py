"""Text helpers: name folding and strict number parsing.

Spark has no Unicode normalization function, so folding a name (trim,
NFC, case fold) runs as a vectorized pandas UDF.  Callers apply it to the
*distinct* spellings of a column and join the result back, so Python touches
each spelling once rather than every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# A plain decimal number: optional sign, digits with an optional fraction,
# or a bare fraction.  No exponent, no thousands separators.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
NAN_PATTERN = r"(?i)^nan$"


def fold_name_py(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().casefold()


@pandas_udf(StringType())
def fold_name(values: pd.Series) -> pd.Series:
    """Trimmed, NFC-normalized, case-folded form of a name; null stays null."""
    return values.map(fold_name_py, na_action="ignore")


def fold_ascii(c: Column) -> Column:
    """Trim and lower-case in the JVM (enough for ASCII names such as regions)."""
    return F.lower(F.trim(c))


def is_decimal(text: Column) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return F.coalesce(F.trim(text).rlike(DECIMAL_PATTERN), F.lit(False))


def is_nan_text(text: Column) -> Column:
    return F.coalesce(F.trim(text).rlike(NAN_PATTERN), F.lit(False))


def decimal_value(text: Column) -> Column:
    """The trimmed text as a double when it is a plain decimal number, else null."""
    return F.when(is_decimal(text), F.trim(text).try_cast("double"))


def is_whole(value: Column) -> Column:
    """True for a finite whole number (no overflow for very large values)."""
    return F.coalesce((value % F.lit(1.0)) == F.lit(0.0), F.lit(False))
