"""Ingest through a live provider that answers in parts.

The provider is a set of functions from keys to answers. For a service that is called over a network,
:func:`tickerlake.sources.providers.fetch_with` turns a plain function into one of them: Spark's tasks
then send the requests, each of at most 500 keys. Every call's answers are stored before the next call,
so that a lost executor or a second look at the answers asks nobody again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.operators.merge import as_of_column
from tickerlake.operators.normalize import catalog_rows
from tickerlake.operators.responses import Fetch, retry_until_complete
from tickerlake.operators.search import new_symbols
from tickerlake.operators.terms import search_terms
from tickerlake.plans.enrich import AsOf, merged_rows
from tickerlake.schema import ASSET_TYPES, DEFAULT_QUERY_LENGTH, PROFILE_SCHEMA, QUOTE_TYPE_SCHEMA, QUOTES_SCHEMA
from tickerlake.session import materialize
from tickerlake.sinks.catalog_writer import delta_append, open_catalog
from tickerlake.sinks.export import JSON_READ_OPTIONS, JSON_WRITE_OPTIONS
from tickerlake.sources.tables import Sources

# What a fetch answers: one row for each row of a module, its body as a JSON object.
ANSWER_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("symbol", "module", "body")])
MODULE_SCHEMAS = {"quote_type": QUOTE_TYPE_SCHEMA, "profile": PROFILE_SCHEMA, "quotes": QUOTES_SCHEMA}


@dataclass(frozen=True)
class Service:
    """A provider's four kinds of request.

    ``search`` answers the rows ``(type, term)`` with ``(type, symbol)``; ``validate`` answers symbols
    with ``(symbol, valid)``. ``modules`` (quote type and profile together) and ``quotes`` get the number
    of the call and the symbols still missing, and answer in :data:`ANSWER_SCHEMA`; they may leave
    symbols out, which are then asked for again.
    """

    search: Callable[[DataFrame], DataFrame]
    validate: Callable[[DataFrame], DataFrame]
    modules: Fetch
    quotes: Fetch


@dataclass(frozen=True)
class ProviderIngest:
    """The appended rows, and ``(fetch, symbol)`` for every symbol that a fetch never answered."""

    appended: DataFrame
    unanswered: DataFrame


def packed(rows: DataFrame, module: str) -> DataFrame:
    """Rows of a module as answers."""
    return rows.select("symbol", F.lit(module).alias("module"), F.to_json(F.struct("*"), JSON_WRITE_OPTIONS).alias("body"))


def unpacked(answers: DataFrame, module: str) -> DataFrame:
    """The rows of a module that answers hold, with the module's declared schema."""
    body = F.from_json("body", MODULE_SCHEMAS[module], JSON_READ_OPTIONS)
    return answers.where(F.col("module") == module).select(body.alias("row")).select("row.*")


def provider_ingest(
    spark: SparkSession,
    service: Service,
    catalog_path: str,
    query_length: int = DEFAULT_QUERY_LENGTH,
    types: Sequence[str] = ASSET_TYPES,
    as_of: AsOf = None,
) -> ProviderIngest:
    """Searches all terms, validates what is new, fetches its data and appends the new catalog rows.

    Each fetch makes at most four calls and asks only for symbols it has no answer for yet. Symbols that
    stay unanswered are reported and are looked up again by the next ingest, as nothing of them is
    stored unless the other fetch answered.
    """
    catalog = open_catalog(spark, catalog_path)
    requests = search_terms(spark, query_length).select(F.explode(F.array(*map(F.lit, types))).alias("type"), "term")
    found = materialize(service.search(requests).select("type", "symbol").distinct())
    new = materialize(new_symbols(found, catalog))
    valid = materialize(service.validate(new.select("symbol").distinct()).where("valid").select("symbol").distinct())
    modules, without_modules = retry_until_complete(valid, service.modules)
    quotes, without_quotes = retry_until_complete(valid, service.quotes)
    answers = Sources(found, valid, unpacked(modules, "quote_type"), unpacked(quotes, "quotes"), unpacked(modules, "profile"))
    wanted = new.join(valid, "symbol", "left_semi")
    rows = catalog_rows(merged_rows(wanted, answers), as_of_column(as_of))
    unanswered = without_modules.select(F.lit("modules").alias("fetch"), "symbol").unionByName(without_quotes.select(F.lit("quotes").alias("fetch"), "symbol"))
    return ProviderIngest(delta_append(rows, catalog_path), unanswered)
