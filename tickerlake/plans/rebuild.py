"""Catalogs made again from responses: a lost one rebuilt, a stored one refreshed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import empty_to_null, utc_date
from tickerlake.operators.merge import MERGE_KEYS, as_of_column, filter_type, merge_profile, outer_merge
from tickerlake.operators.normalize import RESPONSE_BOOKKEEPING, catalog_rows, normalize_profile, normalize_quote_type, normalize_quotes
from tickerlake.operators.responses import answers_for, filter_valid
from tickerlake.operators.search import distinct_symbols
from tickerlake.plans.enrich import AsOf
from tickerlake.schema import IDENTITY_COLUMNS
from tickerlake.session import materialize, scratch_path
from tickerlake.sinks.catalog_writer import delta_append, open_catalog, write_partitioned
from tickerlake.sources.catalog import read_catalog, stored_keys
from tickerlake.sources.tables import Sources, read_sources


def first_answers(module: DataFrame, at: str) -> DataFrame:
    """The distinct answers of a normalised module, each with the time of its first fetch as ``at``.

    A symbol that was fetched a thousand times costs no more than its different answers.
    """
    content = [c for c in module.columns if c not in RESPONSE_BOOKKEEPING]
    return module.groupBy(*content).agg(F.min("fetched_at").alias(at))


def known_identities(sources: Sources) -> DataFrame:
    """The catalog rows of every identity that any fetch answered, ``added`` when it was first known.

    Covers all instruments that a search ever found and whose latest validation is good. Companies
    have their latest profile.
    """
    wanted = materialize(filter_valid(distinct_symbols(sources.hits), sources.validations))
    quote_type = first_answers(filter_type(normalize_quote_type(sources.quote_type), wanted), "named_at")
    quotes = first_answers(filter_type(normalize_quotes(sources.quotes, keep=("fetched_at",)), wanted), "quoted_at")
    merged = outer_merge(quote_type, quotes, MERGE_KEYS, "full").withColumn("known_at", F.greatest("named_at", "quoted_at"))
    profile = normalize_profile(answers_for(sources.profile, wanted)).drop(*RESPONSE_BOOKKEEPING)
    rows = merge_profile(merged, profile, how="left").withColumn("exchange", empty_to_null("exchange"))
    dated = catalog_rows(rows, utc_date("known_at"), keep=["known_at"]).distinct()
    first = F.rank().over(Window.partitionBy(*IDENTITY_COLUMNS).orderBy("known_at"))
    return dated.withColumn("_known", first).where("_known = 1").drop("_known", "known_at").distinct()


def rebuild_catalog(sources: Sources, catalog_path: str) -> DataFrame:
    """Writes a new partitioned catalog from the kept responses and returns it; nothing may be there yet."""
    write_partitioned(known_identities(sources), catalog_path, mode="errorifexists")
    return read_catalog(sources.hits.sparkSession, catalog_path)


def rebuild_catalog_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return rebuild_catalog(read_sources(spark, folder), out or scratch_path(spark, "rebuilt-catalog"))


def refresh_catalog(sources: Sources, catalog_path: str, as_of: AsOf = None) -> DataFrame:
    """Looks up every stored instrument again and appends the identities that changed.

    Only instruments that both the quote-type and the quotes module answer alike count, so that one
    module's silence never looks like a change. Returns the appended rows; stored ones stay.
    """
    catalog = open_catalog(sources.hits.sparkSession, catalog_path)
    wanted = materialize(filter_valid(stored_keys(catalog), sources.validations))
    quote_type = normalize_quote_type(answers_for(sources.quote_type, wanted)).drop(*RESPONSE_BOOKKEEPING)
    quotes = normalize_quotes(answers_for(sources.quotes, wanted))
    profile = normalize_profile(answers_for(sources.profile, wanted)).drop(*RESPONSE_BOOKKEEPING)
    both = outer_merge(filter_type(quote_type, wanted), filter_type(quotes, wanted), MERGE_KEYS, "inner")
    return delta_append(catalog_rows(merge_profile(both, profile, how="left"), as_of_column(as_of)), catalog_path)
