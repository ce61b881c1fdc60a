"""Views of whole instruments and issuers, put together from the append-only catalog."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.text import name_key
from tickerlake.operators.groups import shared_value_groups
from tickerlake.operators.spread import numbered
from tickerlake.schema import MAX_KEYS_PER_REQUEST, MODULE_COLUMNS
from tickerlake.sources.tables import Sources, read_source, read_sources

# Columns that one source fills together, in the order in which a record shows them.
NAMES = ("short_name", "long_name", "underlying_symbol", "timezone", "gmt_off_set_milliseconds", "first_trade_date")
TRADING = ("currency", "market", "exchange_data_delay", "exchange_name")
COMPANY = MODULE_COLUMNS["profile"]


def _latest(columns: Sequence[str], also: Sequence[str] = ()) -> Column:
    """The latest-added row that has any of ``columns``, as a struct with ``also``; ties go to the greatest values."""
    present = reduce(lambda a, b: a | b, (F.col(c).isNotNull() for c in columns))
    return F.max(F.when(present, F.struct("added", *columns, *also)))


def instrument_master(catalog: DataFrame) -> DataFrame:
    """One record for each ``(type, symbol)``: its latest names, trading data and company data.

    Each of the three groups comes whole from one row, so an old address never stands beside a new
    city. An exchange is known even where no other trading data is. Everything is found by one
    aggregate that combines rows before the shuffle.
    """
    found = catalog.groupBy("type", "symbol").agg(
        _latest(NAMES).alias("names"), _latest(TRADING, ["exchange"]).alias("trading"), _latest(COMPANY).alias("company"),
        _latest(["exchange"]).alias("listed"), F.min("added").alias("first_added"), F.max("added").alias("last_added"),
    )
    return found.select(
        "type", "symbol", *(F.col(f"names.{c}") for c in NAMES), *(F.col(f"trading.{c}") for c in TRADING),
        F.when(F.col("trading").isNull(), F.col("listed.exchange")).otherwise(F.col("trading.exchange")).alias("exchange"),
        *(F.col(f"company.{c}") for c in COMPANY), "first_added", "last_added",
    )


def instrument_master_job(spark: SparkSession, folder: str) -> DataFrame:
    return instrument_master(read_source(spark, folder, "catalog_rows"))


def issuer_groups(catalog: DataFrame) -> DataFrame:
    """Each equity symbol with its issuer, the smallest symbol of those that share a company name or
    a website, and the issuer's number of listings.

    Former names count. Case and spacing don't matter; blank names and websites link nothing.
    """
    equity = catalog.where(F.col("type") == "equity")
    values = [equity.select("symbol", F.lit(c).alias("kind"), F.col(c).alias("text")).distinct() for c in ("long_name", "website")]
    keyed = values[0].unionByName(values[1]).withColumn("text", name_key("text"))
    value = F.when(F.col("text") != "", F.concat_ws(":", "kind", "text"))
    grouped = shared_value_groups(keyed.select(F.col("symbol").alias("member"), value.alias("value")))
    return grouped.select(F.col("member").alias("symbol"), F.col("first").alias("issuer"), F.col("size").alias("listings"))


def issuer_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return issuer_groups(read_source(spark, folder, "catalog_rows"))


def refetch_plan(catalog: DataFrame, sources: Sources, max_keys: int = MAX_KEYS_PER_REQUEST) -> DataFrame:
    """Requests of ``max_keys`` symbols for everything stored that a fetch module never answered.

    One row for each request of a module: its number from 1 and its symbols, in order.
    """
    stored = catalog.select("symbol").distinct()
    modules = {"quote_type": sources.quote_type, "summary_profile": sources.profile, "quotes": sources.quotes}
    missing = [stored.join(m.select("symbol"), "symbol", "left_anti").select(F.lit(n).alias("module"), "symbol") for n, m in modules.items()]
    placed = numbered(missing[0].unionByName(missing[1]).unionByName(missing[2]), "symbol", within="module")
    request = F.ceil(F.col("number") / max_keys).cast("int")
    return placed.groupBy("module", request.alias("request")).agg(F.sort_array(F.collect_list("symbol")).alias("symbols"))


def refetch_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    return refetch_plan(read_source(spark, folder, "catalog_rows"), read_sources(spark, folder))
