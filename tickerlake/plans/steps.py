"""Single dataflow steps run over a folder of source tables.

Each job reads the tables it needs with their declared schemas and applies one operator, so a
step can be inspected, tested or scheduled on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession

from tickerlake.functions.columns import is_search_term, normalized_type, term_index
from tickerlake.operators import merge, normalize, responses, search, terms
from tickerlake.operators.normalize import RESPONSE_BOOKKEEPING
from tickerlake.sources.catalog import read_catalog, read_catalog_types
from tickerlake.sources.tables import read_source


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_source(spark, folder, name)


def _valid_keys(spark: SparkSession, folder: str) -> DataFrame:
    return responses.valid_symbols(_table(spark, folder, "validations"))


def _merge_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    quote_type = normalize.normalize_quote_type(_table(spark, folder, "quote_type_responses"))
    quotes = normalize.normalize_quotes(_table(spark, folder, "quote_responses"))
    return quote_type.drop(*RESPONSE_BOOKKEEPING), quotes


# ---------------------------------------------------------------- scans


def catalog_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored catalog with its declared schema (empty if the location is missing)."""
    return read_catalog(spark, f"{folder.rstrip('/')}/catalog_rows.parquet")


def catalog_scan_by_type_job(spark: SparkSession, folder: str, asset_type: str = "equity") -> DataFrame:
    return read_catalog_types(spark, f"{folder.rstrip('/')}/catalog_rows.parquet", [asset_type])


# ---------------------------------------------------------------- keys and search


def input_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return terms.input_keys(_table(spark, folder, "ingest_requests"))


def lookup_search_job(spark: SparkSession, folder: str, query_length: int = 2) -> DataFrame:
    return search.lookup_search(_table(spark, folder, "lookup_hits"), query_length)


def distinct_symbols_job(spark: SparkSession, folder: str) -> DataFrame:
    return search.distinct_symbols(_table(spark, folder, "lookup_hits"))


def new_symbols_job(spark: SparkSession, folder: str) -> DataFrame:
    found = search.distinct_symbols(_table(spark, folder, "lookup_hits"))
    return search.new_symbols(found, _table(spark, folder, "catalog_rows"))


def first_per_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return search.first_per_key(_table(spark, folder, "lookup_hits"))


def normalize_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_lookup(_table(spark, folder, "lookup_hits"))


# ---------------------------------------------------------------- validation and fetch


def filter_valid_job(spark: SparkSession, folder: str) -> DataFrame:
    found = _table(spark, folder, "lookup_hits").select("symbol").distinct()
    return responses.filter_valid(found, _table(spark, folder, "validations"))


def pending_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    return responses.pending_keys(_valid_keys(spark, folder), _table(spark, folder, "quote_responses"))


def fetch_modules_both(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The quote-type and the summary-profile answers for the valid symbols."""
    return responses.fetch_modules(
        _valid_keys(spark, folder),
        _table(spark, folder, "quote_type_responses"),
        _table(spark, folder, "profile_responses"),
    )


def fetch_modules_job(spark: SparkSession, folder: str) -> DataFrame:
    return fetch_modules_both(spark, folder)[0]


def fetch_quotes_job(spark: SparkSession, folder: str) -> DataFrame:
    return responses.fetch_quotes(_valid_keys(spark, folder), _table(spark, folder, "quote_responses"))


def union_attempts_job(spark: SparkSession, folder: str) -> DataFrame:
    return responses.union_attempts(
        [_table(spark, folder, "quote_type_responses"), _table(spark, folder, "quote_responses")]
    )


def union_modules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both stored modules, each already the union of its attempts (one per ``run_id``)."""
    modules = responses.union_modules(
        [
            {"quote_type": _table(spark, folder, "quote_type_responses")},
            {"summary_profile": _table(spark, folder, "profile_responses")},
        ]
    )
    return responses.label_modules(modules, ["symbol", "run_id", "fetched_at"])


# ---------------------------------------------------------------- normalisation and merge


def normalize_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_profile(_table(spark, folder, "profile_responses"))


def normalize_quote_type_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_quote_type(_table(spark, folder, "quote_type_responses"))


def normalize_quotes_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_quotes(_table(spark, folder, "quote_responses"))


def conform_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.conform_schema(_table(spark, folder, "profile_responses"))


def merge_type_quotes_job(spark: SparkSession, folder: str) -> DataFrame:
    return merge.merge_type_quotes(*_merge_inputs(spark, folder))


def merge_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    profile = normalize.normalize_profile(_table(spark, folder, "profile_responses")).drop(
        *RESPONSE_BOOKKEEPING
    )
    return merge.merge_profile(merge.merge_type_quotes(*_merge_inputs(spark, folder)), profile)


def filter_type_job(spark: SparkSession, folder: str) -> DataFrame:
    requested = _table(spark, folder, "lookup_hits").select(
        "symbol", normalized_type("requested_type").alias("type")
    )
    quote_type = normalize.normalize_quote_type(_table(spark, folder, "quote_type_responses"))
    return merge.filter_type(quote_type, requested).select(
        "symbol", "exchange", "type", "short_name", "long_name"
    )


def stamp_added_job(
    spark: SparkSession, folder: str, as_of: dt.date | str | Column | None = None
) -> DataFrame:
    quote_type = normalize.normalize_quote_type(_table(spark, folder, "quote_type_responses"))
    return merge.stamp_added(quote_type.drop(*RESPONSE_BOOKKEEPING), as_of)


# ---------------------------------------------------------------- whole-catalog row steps


def distinct_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return merge.distinct_rows(_table(spark, folder, "catalog_rows"))


def sort_by_symbol_job(spark: SparkSession, folder: str) -> DataFrame:
    return merge.sort_by_symbol(_table(spark, folder, "catalog_rows"))


def cluster_sort_job(spark: SparkSession, folder: str) -> DataFrame:
    return merge.cluster_sort(_table(spark, folder, "catalog_rows"))



def batch_terms_job(
    spark: SparkSession, folder: str, query_length: int = 2, batch_size: int = 1000, seed: int = 0
) -> DataFrame:
    """The distinct recorded search terms of the term space, with their generation index,
    shuffled position and batch: which batch of a run issued each term."""
    hits = _table(spark, folder, "lookup_hits")
    recorded = hits.select("term").where(is_search_term("term", query_length)).distinct()
    return recorded.select(
        "term",
        term_index("term", query_length).alias("term_id"),
        terms.term_position("term", query_length, seed).alias("position"),
        terms.term_batch("term", query_length, batch_size, seed).alias("batch"),
    )
