"""Projections of raw provider responses onto catalog names and types.

Provider responses have loose, changing schemas, so every projection tolerates absent columns:
renames skip names that are not there, and :func:`conform_schema` fills absent catalog columns
with typed nulls. An empty response is then an ordinary zero-row frame that still joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.columns import empty_to_null, nan_to_null_long, to_catalog_ntz
from tickerlake.schema import CATALOG_SCHEMA

# Provider fields a catalog never stores: the officer list, a misspelt duplicate of
# industry_disp, and the epoch first-trade date that the quote-type module already supplies.
PROFILE_DROPPED = ("company_officers", "industry_dips", "first_trade_date_epoch_utc")
# Internal identifiers of the quote-type module.
QUOTE_TYPE_DROPPED = ("uuid", "message_board_id", "time_zone_short_name")
# Quote fields a catalog keeps, in provider names.
QUOTE_FIELDS = (
    "currency",
    "exchange",
    "market",
    "exchange_data_delayed_by",
    "full_exchange_name",
    "symbol",
    "quote_type",
)
# Bookkeeping columns of every response table, dropped before responses are merged.
RESPONSE_BOOKKEEPING = ("run_id", "fetched_at")


def _lower_type(df: DataFrame) -> DataFrame:
    if "type" in df.columns:
        return df.withColumn("type", F.lower(F.col("type")))
    return df


def normalize_lookup(hits: DataFrame) -> DataFrame:
    """Search hits as ``symbol, name, exchange, type``; the provider's type keeps its case."""
    renamed = hits.withColumnsRenamed({"shortName": "name", "quoteType": "type"})
    return renamed.select(*[c for c in ("symbol", "name", "exchange", "type") if c in renamed.columns])


def normalize_profile(profile: DataFrame) -> DataFrame:
    """The summary-profile module without the fields a catalog drops; all else unchanged."""
    return profile.drop(*PROFILE_DROPPED)


def normalize_quote_type(quote_type: DataFrame) -> DataFrame:
    """The quote-type module in catalog names: ``type`` lower-cased, ``timezone``, and
    ``first_trade_date`` as a UTC timestamp without time zone."""
    df = quote_type.withColumnsRenamed(
        {
            "quote_type": "type",
            "time_zone_full_name": "timezone",
            "first_trade_date_epoch_utc": "first_trade_date",
        }
    )
    if "first_trade_date" in df.columns:
        dtype = df.schema["first_trade_date"].dataType
        df = df.withColumn("first_trade_date", to_catalog_ntz("first_trade_date", dtype))
    return _lower_type(df).drop(*QUOTE_TYPE_DROPPED)


def normalize_quotes(quotes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The quote fields a catalog needs, renamed, with ``type`` lower-cased and currency case
    kept (``GBp`` is pence, ``GBP`` pounds); ``keep`` columns ride along."""
    kept = quotes.select(*[c for c in quotes.columns if c in QUOTE_FIELDS or c in keep])
    renamed = kept.withColumnsRenamed(
        {
            "quote_type": "type",
            "full_exchange_name": "exchange_name",
            "exchange_data_delayed_by": "exchange_data_delay",
        }
    )
    return _lower_type(renamed)


def _conform_column(df: DataFrame, field: T.StructField) -> Column:
    if field.name not in df.columns:
        return F.lit(None).cast(field.dataType).alias(field.name)
    source = df.schema[field.name].dataType
    c = F.col(field.name)
    if source == field.dataType:
        return c
    if isinstance(field.dataType, T.LongType) and isinstance(source, (T.DoubleType, T.FloatType)):
        return nan_to_null_long(c).alias(field.name)
    if isinstance(field.dataType, T.TimestampNTZType):
        return to_catalog_ntz(c, source).alias(field.name)
    return c.try_cast(field.dataType).alias(field.name)


def conform_schema(
    df: DataFrame,
    schema: T.StructType = CATALOG_SCHEMA,
    overrides: Mapping[str, Column] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rows of ``df`` with exactly the columns and types of ``schema``, then ``keep``.

    Present columns are cast (NaN becomes null when a double becomes a long, epoch seconds
    become a timestamp); absent ones are typed nulls; ``overrides`` supply expressions for
    chosen columns; ``keep`` names extra columns passed through unchanged. An empty input
    gives zero rows of the same schema.
    """
    overrides = overrides or {}
    cols = []
    for field in schema.fields:
        if field.name in overrides:
            cols.append(overrides[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(_conform_column(df, field))
    return df.select(*cols, *keep)


def catalog_rows(merged: DataFrame, added: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Merged module rows as catalog rows: an empty market becomes null, NaN employee counts
    null, and ``added`` the load date; ``keep`` columns ride along."""
    overrides = {"added": added}
    if "market" in merged.columns:
        overrides["market"] = empty_to_null("market")
    return conform_schema(merged, CATALOG_SCHEMA, overrides, keep)
