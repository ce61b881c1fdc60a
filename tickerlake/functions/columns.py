"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
None depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.schema import ASSET_TYPES, SEARCH_ALPHABET

_MICROS_PER_DAY = 86_400_000_000


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_type(c: str | Column) -> Column:
    """An asset type as a caller or provider wrote it, trimmed and lower-cased."""
    return F.lower(F.trim(col_of(c)))


def is_asset_type(c: str | Column, types: Iterable[str] = ASSET_TYPES) -> Column:
    """True when ``c`` (already normalised) is one of ``types``; null input gives null."""
    return col_of(c).isin(list(types))


def epoch_seconds_to_ntz(c: str | Column) -> Column:
    """Epoch seconds read as UTC, given as the UTC wall-clock timestamp without time zone."""
    return F.timestamp_add("SECOND", col_of(c), _epoch_ntz())


def to_catalog_ntz(c: str | Column, data_type: T.DataType) -> Column:
    """A first-trade date as a catalog timestamp: epoch seconds or an existing timestamp."""
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return epoch_seconds_to_ntz(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        x = col_of(c)
        return F.when(~F.isnan(x), epoch_seconds_to_ntz(x.try_cast(T.LongType())))
    if isinstance(data_type, T.TimestampType):
        return F.timestamp_add("MICROSECOND", F.unix_micros(col_of(c)), _epoch_ntz())
    return col_of(c).cast(T.TimestampNTZType())


def nan_to_null_long(c: str | Column) -> Column:
    """A whole-number double as a long; NaN, null and values a long cannot hold become null."""
    x = col_of(c)
    return F.when(~F.isnan(x), x.try_cast(T.LongType()))


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(col_of(c)) / F.lit(_MICROS_PER_DAY)).cast(T.IntegerType())
    return F.date_from_unix_date(days)


def empty_to_null(c: str | Column) -> Column:
    return F.nullif(col_of(c), F.lit(""))


def is_search_term(c: str | Column, max_length: int | None = None, min_length: int = 1) -> Column:
    """True for strings of ``min_length``..``max_length`` characters over the search alphabet.
    Without ``max_length``, terms of any length count.

    This is exact membership in the generated term space, so hits can be matched to the
    generated terms with a filter instead of a join against millions of generated rows.
    """
    x = col_of(c)
    length = F.length(x)
    return (
        (length >= min_length if max_length is None else length.between(min_length, max_length))
        & (F.translate(x, SEARCH_ALPHABET, "") == F.lit(""))
    )


def terms_before_length(n: int) -> int:
    """How many generated terms are shorter than ``n`` characters."""
    base = len(SEARCH_ALPHABET)
    return sum(base**k for k in range(1, n))


def term_index(c: str | Column, max_length: int) -> Column:
    """Position of a search term in the generated enumeration (shorter terms first, then in
    alphabet order), or null when the term is not in the space of length ``max_length``."""
    x = col_of(c)
    base = len(SEARCH_ALPHABET)
    n = F.length(x)
    acc: Column = F.lit(0).cast(T.LongType())
    for i in range(1, max_length + 1):
        digit = (F.instr(F.lit(SEARCH_ALPHABET), F.substring(x, i, 1)) - 1).cast(T.LongType())
        acc = F.when(n >= i, acc * base + digit).otherwise(acc)
    offset: Column = F.lit(None).cast(T.LongType())
    for k in range(max_length, 0, -1):
        offset = F.when(n == k, F.lit(terms_before_length(k))).otherwise(offset)
    return F.when(is_search_term(x, max_length), offset + acc)
