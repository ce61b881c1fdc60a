"""Text normalisation for matching instrument names.

Spark has no Unicode normalisation function, so NFC runs as a vectorised pandas UDF; whitespace
folding and lower-casing stay in built-in expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.columns import col_of


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each string; nulls stay null."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def name_key(c: str | Column) -> Column:
    """A name for equality matching: NFC, white-space runs folded to one space, trimmed,
    lower-cased. Case and spacing stop mattering; accents still do."""
    folded = F.regexp_replace(nfc(col_of(c)), r"(?U)\s+", " ")
    return F.lower(F.trim(folded))
