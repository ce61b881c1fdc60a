"""Discovery and enrichment: from search hits to the new, valid, merged catalog rows.

The dataflow, of which only the wanted keys are stored on the way::

    candidates (type, symbol)  from hits of the chosen terms and types
    new        candidates with no stored row of that type and symbol
    wanted     new candidates whose symbol is valid
    modules    each module's current answer for the wanted symbols
    merged     quote_type FULL JOIN quotes ON (symbol, exchange, type), LEFT JOIN profile
    rows       merged rows of a wanted (symbol, type), as distinct catalog rows with ``added``

Keys are reduced (distinct, novelty, validity) before any module is touched, and the reduced
key set is checkpointed, so the hits are read once whatever number of joins use it. The type filter
is applied to both merge inputs rather than after the merge: a row of another type either meets
a row of that same type, which is dropped too, or stays unmatched and is dropped, so the result
is the same while the joins see fewer rows. Profile-only rows have no type and can never pass
the filter, so the profile is left-joined instead of full-joined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators.merge import (
    as_of_column,
    filter_type,
    merge_profile,
    merge_type_quotes,
)
from tickerlake.operators.normalize import (
    RESPONSE_BOOKKEEPING,
    catalog_rows,
    normalize_profile,
    normalize_quote_type,
    normalize_quotes,
)
from tickerlake.operators.responses import answers_for, filter_valid
from tickerlake.operators.search import lookup_search, new_symbols
from tickerlake.schema import ASSET_TYPES, DEFAULT_QUERY_LENGTH
from tickerlake.session import materialize
from tickerlake.sources.catalog import read_catalog
from tickerlake.sources.tables import Sources, read_source, read_sources

AsOf = dt.date | str | Column | None


def found_symbols(
    hits: DataFrame,
    query_length: int = DEFAULT_QUERY_LENGTH,
    types: Iterable[str] = ASSET_TYPES,
    terms: DataFrame | None = None,
) -> DataFrame:
    """Distinct ``(type, symbol)`` found by the chosen terms under the chosen asset types."""
    found = lookup_search(hits, query_length, types, terms)
    return found.select(F.col("requested_type").alias("type"), "symbol").distinct()


def wanted_symbols(candidates: DataFrame, sources: Sources, catalog: DataFrame) -> DataFrame:
    """Candidate ``(type, symbol)`` pairs that are not stored under that type and are valid.

    The result is checkpointed. It is small next to the hits it comes from and every module
    join reads it; materialised once, the hits are scanned once and the joins after it are
    planned from its measured size.
    """
    new = new_symbols(candidates.select("type", "symbol").distinct(), catalog)
    return materialize(filter_valid(new, sources.validations))


def merged_rows(wanted: DataFrame, sources: Sources) -> DataFrame:
    """The current module answers of the wanted symbols, merged, restricted to wanted types."""
    keys = wanted.select("symbol")
    quote_type = normalize_quote_type(answers_for(sources.quote_type, keys)).drop(*RESPONSE_BOOKKEEPING)
    quotes = normalize_quotes(answers_for(sources.quotes, keys))
    profile = normalize_profile(answers_for(sources.profile, keys)).drop(*RESPONSE_BOOKKEEPING)
    typed = merge_type_quotes(filter_type(quote_type, wanted), filter_type(quotes, wanted))
    return merge_profile(typed, profile, how="left")


def enrich(candidates: DataFrame, sources: Sources, catalog: DataFrame, as_of: AsOf = None) -> DataFrame:
    """New, valid, enriched catalog rows for candidate ``(type, symbol)`` pairs; writes nothing."""
    wanted = wanted_symbols(candidates, sources, catalog)
    return catalog_rows(merged_rows(wanted, sources), as_of_column(as_of)).distinct()


def discover_and_enrich(
    sources: Sources,
    catalog: DataFrame,
    query_length: int = DEFAULT_QUERY_LENGTH,
    types: Iterable[str] = ASSET_TYPES,
    as_of: AsOf = None,
    terms: DataFrame | None = None,
) -> DataFrame:
    """Turns search terms into the new, validated, enriched catalog rows of the chosen types.

    Terms default to every string of length 1..``query_length`` over the search alphabet.
    """
    candidates = found_symbols(sources.hits, query_length, types, terms)
    return enrich(candidates, sources, catalog, as_of)


def discover_and_enrich_job(
    spark: SparkSession,
    folder: str,
    query_length: int = DEFAULT_QUERY_LENGTH,
    types: Iterable[str] = ASSET_TYPES,
    as_of: AsOf = None,
    catalog_path: str | None = None,
) -> DataFrame:
    """Discovery over the source tables in ``folder`` against the catalog at ``catalog_path``
    (by default the folder's ``catalog_rows`` table)."""
    sources = read_sources(spark, folder)
    catalog = read_catalog(spark, catalog_path) if catalog_path else read_source(spark, folder, "catalog_rows")
    return discover_and_enrich(sources, catalog, query_length, types, as_of)
