"""Merging the fetch modules into catalog rows, and the row-level steps around it.

Quote-type and quote rows are full-outer-joined on ``(symbol, exchange, type)``; profiles then
attach by ``symbol``. Join keys are coalesced and null keys never match, so a symbol whose
sources disagree on exchange or type gets two partial rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.schema import PARTITION_COLUMNS

MERGE_KEYS = ("symbol", "exchange", "type")


def outer_merge(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "full", suffix: str = "_right"
) -> DataFrame:
    """Join with coalesced ``keys``; a non-key column present on both sides gets ``suffix`` on
    the right."""
    clash = [c for c in right.columns if c in left.columns and c not in keys]
    if clash:
        right = right.withColumnsRenamed({c: c + suffix for c in clash})
    return left.join(right, list(keys), how)


def merge_type_quotes(quote_type: DataFrame, quotes: DataFrame) -> DataFrame:
    """Full outer join of normalised quote-type and quote rows on symbol, exchange and type."""
    return outer_merge(quote_type, quotes, MERGE_KEYS, "full")


def merge_profile(merged: DataFrame, profile: DataFrame, how: str = "full") -> DataFrame:
    """Attaches profile rows by symbol to every merged row of that symbol.

    With the default full join, profile-only symbols become rows with null exchange and type;
    a catalog later drops them. When only typed rows are wanted, ``how="left"`` gives the same
    rows without building them.
    """
    return outer_merge(merged, profile, ["symbol"], how)


def filter_type(rows: DataFrame, requested: DataFrame) -> DataFrame:
    """Rows whose type is one under which their symbol was requested.

    ``requested`` holds ``(symbol, type)`` pairs. Matching the pair, not the type alone, drops a
    symbol requested as ``etf`` that resolved as ``equity`` even when other symbols were
    requested as ``equity``. Null types never match.
    """
    pairs = requested.select("symbol", "type")
    return rows.join(pairs, ["symbol", "type"], "left_semi").select(*rows.columns)


def as_of_column(as_of: dt.date | str | Column | None) -> Column:
    """The load date: a date, an ISO date string, a column, or today in the session time zone."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    if isinstance(as_of, dt.date):
        return F.lit(as_of.isoformat()).cast("date")
    return F.lit(str(as_of)).cast("date")


def stamp_added(rows: DataFrame, as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Distinct rows with ``added`` set to the load date."""
    return rows.distinct().withColumn("added", as_of_column(as_of))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Whole-row distinct; nulls equal nulls."""
    return rows.distinct()


def sort_by_symbol(rows: DataFrame) -> DataFrame:
    """Rows in ascending symbol order, by code point (UTF-8 byte order)."""
    return rows.orderBy(F.col("symbol").asc_nulls_first())


def cluster_sort(rows: DataFrame, partition_columns: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """Rows ordered by partition columns, then symbol, nulls first: the order the catalog's
    files keep (within a ``type/market/exchange`` folder that is exchange, then symbol)."""
    return rows.orderBy(*[F.col(c).asc_nulls_first() for c in (*partition_columns, "symbol")])
