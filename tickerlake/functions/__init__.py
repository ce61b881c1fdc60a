"""Scalar column functions: type normalisation, time conversion and search-term predicates."""

from tickerlake.functions.columns import (
    empty_to_null,
    epoch_seconds_to_ntz,
    is_asset_type,
    is_search_term,
    nan_to_null_long,
    normalized_type,
    term_index,
    terms_before_length,
    to_catalog_ntz,
    utc_date,
)

__all__ = [
    "empty_to_null",
    "epoch_seconds_to_ntz",
    "is_asset_type",
    "is_search_term",
    "nan_to_null_long",
    "normalized_type",
    "term_index",
    "terms_before_length",
    "to_catalog_ntz",
    "utc_date",
]
