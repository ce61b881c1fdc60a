"""Search hits: matching terms, first hit per key, distinct and new symbols.

Search hits are the largest input. Every operator here filters and projects first and then
aggregates with a map-side partial step, so a symbol returned for a large share of all terms
(one hot key) is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.columns import is_search_term, normalized_type
from tickerlake.schema import ASSET_TYPES, DEFAULT_QUERY_LENGTH
from tickerlake.sources.catalog import stored_keys


def typed_hits(hits: DataFrame, types: Iterable[str] = ASSET_TYPES) -> DataFrame:
    """Hits with ``requested_type`` trimmed and lower-cased, keeping only the chosen types."""
    t = normalized_type("requested_type")
    return hits.withColumn("requested_type", t).where(F.col("requested_type").isin(list(types)))


def lookup_search(
    hits: DataFrame,
    query_length: int = DEFAULT_QUERY_LENGTH,
    types: Iterable[str] = ASSET_TYPES,
    terms: DataFrame | None = None,
) -> DataFrame:
    """The recorded hits of a set of terms for the chosen asset types.

    By default the terms are the whole generated space of ``query_length``; membership in it is
    a predicate on the term, so no term table is built or joined. Caller-supplied ``terms`` (a
    frame with a ``term`` column) are matched exactly with a semi-join.
    """
    found = typed_hits(hits, types)
    if terms is None:
        found = found.where(is_search_term("term", query_length))
    else:
        found = found.join(terms.select("term").distinct(), "term", "left_semi").select(*found.columns)
    return found.select("term", "requested_type", "symbol", "exchange", "shortName", "quoteType")


def distinct_symbols(hits: DataFrame, types: Iterable[str] = ASSET_TYPES) -> DataFrame:
    """Distinct ``(type, symbol)`` of hits, type being the requested one."""
    return (
        typed_hits(hits, types)
        .select(F.col("requested_type").alias("type"), "symbol")
        .distinct()
    )


def new_symbols(candidates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Candidates ``(type, symbol)`` with no stored row of the same type and symbol.

    The exchange is ignored: a symbol stored on one exchange is known on all of them, while a
    symbol stored as ``etf`` is still new as ``equity``.
    """
    return candidates.join(stored_keys(catalog), ["type", "symbol"], "left_anti").select(
        *candidates.columns
    )


def first_per_key(
    hits: DataFrame,
    keys: tuple[str, ...] = ("symbol", "exchange"),
    order: tuple[str, ...] = ("fetched_at", "response_rank", "term", "name", "type"),
) -> DataFrame:
    """The first-arriving hit per ``(symbol, exchange)``, nulls of the winner kept.

    Hits are projected as ``name = shortName`` and ``type = quoteType``. The winner is the
    smallest hit in ``order``, nulls first; a single ``min`` over a struct of the order columns
    returns its values, so nothing is filled in from other hits.
    """
    projected = hits.withColumnsRenamed({"shortName": "name", "quoteType": "type"})
    winner = projected.groupBy(*keys).agg(F.min(F.struct(*order)).alias("first"))
    return winner.select(*keys, F.col("first.name").alias("name"), F.col("first.type").alias("type"))
