"""Ingest: discovery for all types and term batches, appended idempotently to the catalog.

A sequential ingest runs batch after batch, and each batch's novelty check sees what earlier
batches stored. With fixed provider answers the catalog it ends with does not depend on batch
size or order: a ``(type, symbol)`` is enriched once, in the first batch that finds it. So one
plan over all terms stores exactly the same rows, and the batches only matter for the metrics,
which credit each found ``(type, symbol)`` to the smallest batch holding a term that found it.

The same reasoning makes request-driven and calendar-driven ingest single plans: each
``(type, symbol)`` belongs to the earliest request or firing that finds it, and its rows carry
that run's load date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.columns import is_search_term, term_index, utc_date
from tickerlake.operators.normalize import catalog_rows
from tickerlake.operators.search import lookup_search, typed_hits
from tickerlake.operators.terms import batch_count, requested_types, split_keys, term_batch, term_count
from tickerlake.plans.enrich import AsOf, enrich, merged_rows, wanted_symbols
from tickerlake.schema import ASSET_TYPES, CATALOG_COLUMNS, DEFAULT_BATCH_SIZE, DEFAULT_QUERY_LENGTH, SEARCH_ALPHABET
from tickerlake.session import materialize
from tickerlake.sinks.catalog_writer import delta_append, open_catalog
from tickerlake.sinks.table_store import TableStore
from tickerlake.sources.tables import Sources, read_source, read_sources


# Longer generated terms have no place in a batch; 38^12 terms are far more than anyone searches.
LONGEST_INDEXED = 12


@dataclass(frozen=True)
class IngestResult:
    """What an ingest appended, and its per-type, per-batch metrics."""

    appended: DataFrame
    metrics: DataFrame


def credited_symbols(
    hits: DataFrame,
    query_length: int = DEFAULT_QUERY_LENGTH,
    types: Sequence[str] = ASSET_TYPES,
    batch_size: int = DEFAULT_BATCH_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Found ``(type, symbol)`` pairs with ``batch``, the smallest batch holding a term that
    found them: discovery candidates and batch credit from one partial aggregate over the hits."""
    return (
        lookup_search(hits, query_length, types)
        .select(
            F.col("requested_type").alias("type"),
            "symbol",
            term_batch("term", query_length, batch_size, seed).alias("batch"),
        )
        .groupBy("type", "symbol")
        .agg(F.min("batch").alias("batch"))
    )


def metrics_from_credit(
    found: DataFrame,
    credit: DataFrame,
    query_length: int = DEFAULT_QUERY_LENGTH,
    types: Sequence[str] = ASSET_TYPES,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Per ``(type, batch)``: terms issued and rows of ``found`` credited to the batch.

    Batches finding nothing report 0. The ``(type, batch)`` grid is generated from
    ``spark.range``, not by a cross join.
    """
    spark = found.sparkSession
    types = list(types)
    batches = batch_count(query_length, batch_size)
    n_terms = term_count(query_length)
    per_batch = (
        found.select("type", "symbol")
        .join(credit.select("type", "symbol", "batch"), ["type", "symbol"])
        .groupBy("type", "batch")
        .agg(F.count(F.lit(1)).alias("new_data"))
    )
    grid = spark.range(len(types) * batches).select(
        F.element_at(
            F.array(*[F.lit(t) for t in types]), (F.floor(F.col("id") / batches) + 1).cast("int")
        ).alias("type"),
        (F.col("id") % batches + 1).cast(T.IntegerType()).alias("batch"),
    )
    issued = F.least(
        F.lit(batch_size).cast(T.LongType()),
        F.lit(n_terms) - (F.col("batch").cast(T.LongType()) - 1) * batch_size,
    )
    return grid.join(per_batch, ["type", "batch"], "left").select(
        "type",
        "batch",
        issued.alias("lookup_queries"),
        F.coalesce(F.col("new_data"), F.lit(0).cast(T.LongType())).alias("new_data"),
    )


def batch_metrics(
    found: DataFrame,
    hits: DataFrame,
    query_length: int = DEFAULT_QUERY_LENGTH,
    types: Sequence[str] = ASSET_TYPES,
    batch_size: int = DEFAULT_BATCH_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Per ``(type, batch)``: terms issued and enriched rows credited to the batch.

    ``found`` are the enriched rows of the run. A row is credited to the smallest batch holding
    a term that found its ``(type, symbol)``; batches finding nothing report 0.
    """
    credit = credited_symbols(hits, query_length, types, batch_size, seed)
    return metrics_from_credit(found, credit, query_length, types, batch_size)


def ingest(
    sources: Sources,
    catalog_path: str,
    query_length: int = DEFAULT_QUERY_LENGTH,
    types: Sequence[str] = ASSET_TYPES,
    batch_size: int = DEFAULT_BATCH_SIZE,
    seed: int = 0,
    as_of: AsOf = None,
    metrics_path: str | None = None,
    keep_log: bool = False,
) -> IngestResult:
    """Discovers, enriches and appends unseen rows to the partitioned catalog.

    Safe to rerun after a failure: rows already stored are skipped by identity, so nothing is
    stored twice, and the rerun returns and counts the rows of the append that broke off. When
    ``metrics_path`` is given, the metrics are appended there as a table, one ``run_id`` per run,
    before the append counts as reported. The hits are read once: one aggregate gives both the
    candidates and each one's batch credit.
    """
    spark = sources.hits.sparkSession
    catalog = open_catalog(spark, catalog_path)
    credit = materialize(credited_symbols(sources.hits, query_length, types, batch_size, seed))
    found = enrich(credit.select("type", "symbol"), sources, catalog, as_of)
    metrics = []

    def report(appended: DataFrame) -> None:
        metrics.append(materialize(metrics_from_credit(appended, credit, query_length, types, batch_size)))
        if metrics_path:
            store_metrics(metrics[0], metrics_path)

    appended = delta_append(found, catalog_path, report=report, keep_log=keep_log)
    return IngestResult(appended, metrics[0])


def store_metrics(metrics: DataFrame, metrics_path: str) -> None:
    """Appends the metrics of one run, under a ``run_id`` that tells when it ended."""
    run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    metrics.withColumn("run_id", F.lit(run)).write.mode("append").partitionBy("run_id").parquet(metrics_path)


def batch_metrics_job(
    spark: SparkSession,
    folder: str,
    query_length: int = DEFAULT_QUERY_LENGTH,
    batch_size: int = DEFAULT_BATCH_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Metrics of an ingest of the folder's tables against its stored catalog; writes nothing."""
    sources = read_sources(spark, folder)
    credit = materialize(credited_symbols(sources.hits, query_length, ASSET_TYPES, batch_size, seed))
    found = enrich(credit.select("type", "symbol"), sources, read_source(spark, folder, "catalog_rows"))
    return metrics_from_credit(found, credit, query_length, ASSET_TYPES, batch_size)


# ---------------------------------------------------------------- explicit symbols


def symbol_requests(requests: DataFrame) -> DataFrame:
    """``(type, symbol)`` pairs of requests that name symbols and no search terms.

    Symbols are split on commas and kept verbatim; types are trimmed and lower-cased, empty or
    unknown ones ignored, and a null type list means all asset types.
    """
    terms = F.col("lookup_queries")
    chosen = requests.where((terms.isNull() | (terms == F.lit(""))) & F.col("symbols").isNotNull())
    return (
        chosen.select(
            "request_id",
            "requested_at",
            F.explode(requested_types("types")).alias("type"),
            split_keys("symbols").alias("keys"),
        )
        .select("request_id", "requested_at", "type", F.explode("keys").alias("symbol"))
    )


def enrich_symbols(requests: DataFrame, sources: Sources, catalog: DataFrame, as_of: AsOf = None) -> DataFrame:
    """New, valid, enriched rows for explicitly requested symbols, skipping the search."""
    return enrich(symbol_requests(requests).select("type", "symbol"), sources, catalog, as_of)


def ingest_symbols(
    requests: DataFrame, sources: Sources, catalog_path: str, as_of: AsOf = None
) -> DataFrame:
    """Appends the enriched rows of explicitly requested symbols; returns what was appended."""
    catalog = open_catalog(requests.sparkSession, catalog_path)
    return delta_append(enrich_symbols(requests, sources, catalog, as_of), catalog_path)


# ---------------------------------------------------------------- runs attributed to a date


def enrich_credited(credited: DataFrame, sources: Sources, catalog: DataFrame) -> DataFrame:
    """Enriched rows of ``credited (type, symbol, added)``: each pair is enriched once, and its
    rows carry the load date of the run credited with it."""
    wanted = wanted_symbols(credited, sources, catalog)
    rows = merged_rows(wanted, sources).join(credited.select("type", "symbol", "added"), ["type", "symbol"])
    return catalog_rows(rows, F.col("added")).distinct()


def _earliest(candidates: DataFrame, order: Sequence[str], carried: Sequence[str]) -> DataFrame:
    """Per ``(type, symbol)``, the carried columns of the candidate first in ``order``."""
    first = candidates.groupBy("type", "symbol").agg(F.min(F.struct(*order, *carried)).alias("first"))
    return first.select("type", "symbol", *[F.col(f"first.{c}").alias(c) for c in (*order, *carried)])


def request_candidates(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """``(type, symbol, request_id, requested_at, position)`` for everything each request finds.

    A request searches its own terms, or else names symbols, or else searches all terms of its
    query length (default 2); a length below 1 is no valid request and finds nothing. Only the
    earliest request for each ``(type, term)`` meets the hits, so repeated requests don't multiply
    them. Generated terms are matched by length: each found ``(type, symbol)`` is reduced to its
    shortest finding term and meets the earliest request for each ``(type, query length)``.
    ``position`` is the place, from 0, of the finding key among the request's distinct keys.
    """
    terms = F.col("lookup_queries")
    symbols = F.col("symbols")
    has_terms = terms.isNotNull() & (terms != F.lit(""))
    has_symbols = ~has_terms & symbols.isNotNull() & (symbols != F.lit(""))
    length = F.coalesce(F.col("query_length"), F.lit(DEFAULT_QUERY_LENGTH))
    typed = requests.select(
        "request_id",
        "requested_at",
        F.explode(requested_types("types")).alias("type"),
        F.when(has_terms, F.array_distinct(split_keys(terms))).alias("terms"),
        F.when(has_symbols, F.array_distinct(split_keys(symbols))).alias("symbols"),
        F.when(~has_terms & ~has_symbols, length).alias("query_length"),
    )
    found = typed_hits(hits).select(F.col("requested_type").alias("type"), "term", "symbol")

    earliest = F.min(F.struct("requested_at", "request_id")).alias("first")
    earliest_key = F.min(F.struct("requested_at", "request_id", F.col("position").cast("long").alias("position"))).alias("first")
    by_term = (
        typed.where(F.col("terms").isNotNull())
        .select("request_id", "requested_at", "type", F.posexplode("terms").alias("position", "term"))
        .groupBy("type", "term")
        .agg(earliest_key)
        .select("type", "term", "first.*")
        .join(found.distinct(), ["type", "term"])
        .select("type", "symbol", "request_id", "requested_at", "position")
    )
    by_symbol = typed.where(F.col("symbols").isNotNull()).select(
        "type", F.posexplode("symbols").alias("position", "symbol"), "request_id", "requested_at"
    )
    generated = (
        typed.where(F.col("query_length") >= 1)
        .groupBy("type", "query_length")
        .agg(earliest)
        .select("type", "query_length", "first.*")
    )
    shortest = (
        found.where(is_search_term("term"))
        .groupBy("type", "symbol")
        .agg(F.min(F.struct(F.length("term").alias("length"), term_index("term", LONGEST_INDEXED).alias("position"))).alias("first"))
        .select("type", "symbol", "first.*")
    )
    by_length = (
        shortest.join(generated, "type")
        .where(F.col("length") <= F.col("query_length"))
        .select("type", "symbol", "request_id", "requested_at", "position")
    )
    return by_term.unionByName(by_symbol).unionByName(by_length)


def issued_keys(requests: DataFrame) -> DataFrame:
    """``(request_id, type, keys, batch_size)``: how many distinct keys each request issues for each type."""
    given = F.coalesce(*(F.when(F.col(c) != "", F.size(F.array_distinct(split_keys(c)))) for c in ("lookup_queries", "symbols")))
    length = F.coalesce(F.col("query_length"), F.lit(DEFAULT_QUERY_LENGTH))
    base = F.lit(len(SEARCH_ALPHABET)).cast("long")
    generated = F.when(length < 1, F.lit(0)).otherwise(
        F.aggregate(F.sequence(F.lit(1), F.greatest(length, F.lit(1))), F.lit(0).cast("long"), lambda n, _: (n + 1) * base)
    )
    return requests.select(
        "request_id", F.explode(requested_types("types")).alias("type"), F.coalesce(given, generated).cast("long").alias("keys"),
        F.greatest(F.coalesce("batch_size", F.lit(DEFAULT_BATCH_SIZE)), F.lit(1)).alias("batch_size"),
    )


def request_batches(requests: DataFrame, first: DataFrame, appended: DataFrame) -> DataFrame:
    """Per request, type and batch of the request's keys: the keys issued and the rows they added.

    ``first`` tells which request and which of its keys found each ``(type, symbol)`` first.
    """
    issued = issued_keys(requests)
    last = F.greatest(F.ceil(F.col("keys") / F.col("batch_size")), F.lit(1))
    grid = issued.withColumn("batch", F.explode(F.sequence(F.lit(1).cast("long"), last)))
    sizes = issued.select("request_id", "type", "batch_size")
    added = appended.join(first, ["type", "symbol"]).join(sizes, ["request_id", "type"]).groupBy(
        "request_id", "type", (F.floor(F.col("position") / F.col("batch_size")) + 1).alias("batch")
    ).agg(F.count(F.lit(1)).alias("new_data"))
    keys = F.greatest(F.least(F.col("batch_size"), F.col("keys") - (F.col("batch") - 1) * F.col("batch_size")), F.lit(0))
    return grid.join(added, ["request_id", "type", "batch"], "left").select(
        "request_id", "type", "batch", keys.cast("long").alias("keys"), F.coalesce("new_data", F.lit(0).cast("long")).alias("new_data")
    )


def ingest_requests(requests: DataFrame, sources: Sources, catalog_path: str, metrics_path: str | None = None) -> IngestResult:
    """Processes every ingest request in time order and appends what each one finds first.

    Each request has its own types, terms or symbols, query length and batch size. Its rows carry its
    date (UTC) and its ``request_id``. The metrics count keys and new rows by request, type and batch;
    they are stored under ``metrics_path`` before the append counts as reported, so a run that failed
    is counted by its rerun.
    """
    spark = requests.sparkSession
    catalog = open_catalog(spark, catalog_path)
    first = materialize(_earliest(request_candidates(requests, sources.hits), ["requested_at", "request_id"], ["position"]))
    rows = enrich_credited(first.withColumn("added", utc_date("requested_at")), sources, catalog)
    metrics = []

    def report(appended: DataFrame) -> None:
        metrics.append(materialize(request_batches(requests, first.select("type", "symbol", "request_id", "position"), appended)))
        if metrics_path:
            store_metrics(metrics[0], metrics_path)

    appended = delta_append(rows, catalog_path, report=report)
    found_by = first.select("type", "symbol", "request_id")
    return IngestResult(appended.join(found_by, ["type", "symbol"], "left").select(*CATALOG_COLUMNS, "request_id"), metrics[0])


def run_ingest_requests(requests: DataFrame, sources: Sources, catalog_path: str) -> DataFrame:
    """The rows that all requests append, each with the ``request_id`` that found it."""
    return ingest_requests(requests, sources, catalog_path).appended


def request_metrics(batches: DataFrame) -> DataFrame:
    """Keys issued and rows added by each request and type, from its batches."""
    return batches.groupBy("request_id", "type").agg(F.sum("keys").alias("keys"), F.sum("new_data").alias("new_data"))


# ---------------------------------------------------------------- calendar


@dataclass(frozen=True)
class Schedule:
    """A daily ingest: ``query_length`` on ordinary days, ``extra_length`` more on ``long_days``.

    ``long_days`` are ISO weekdays (Monday 1 .. Sunday 7). The default searches terms of length
    2 on weekdays and 3 on Sundays.
    """

    query_length: int = DEFAULT_QUERY_LENGTH
    long_days: tuple[int, ...] = (7,)
    extra_length: int = 1


def _next_weekday(day: Column, iso_weekdays: Iterable[int]) -> Column:
    """The first date on or after ``day`` falling on one of ``iso_weekdays``."""
    candidates = [F.date_add(day, F.pmod(F.lit(w - 1) - F.weekday(day), F.lit(7))) for w in iso_weekdays]
    return candidates[0] if len(candidates) == 1 else F.least(*candidates)


def firing_candidates(
    hits: DataFrame, schedule: Schedule, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """``(type, symbol, added)``: the first firing in ``[start, end]`` that finds each pair.

    A firing on day ``d`` searches the hits landed by the end of ``d`` with that day's term
    length. A short term is found by the first firing on or after its landing day, a longer
    one by the first long day on or after it; the rest are never found.
    """
    start_c = F.lit(str(start)).cast(T.DateType())
    end_c = F.lit(str(end)).cast(T.DateType())
    longest = schedule.query_length + (schedule.extra_length if schedule.long_days else 0)
    found = typed_hits(hits).where(is_search_term("term", longest))
    ready = F.greatest(utc_date("landed_at"), start_c)
    n = F.length("term")
    firing = F.when(n <= schedule.query_length, ready)
    if schedule.long_days:
        firing = firing.otherwise(_next_weekday(ready, schedule.long_days))
    dated = found.select(F.col("requested_type").alias("type"), "symbol", firing.alias("added")).where(
        F.col("added") <= end_c
    )
    return dated.groupBy("type", "symbol").agg(F.min("added").alias("added"))


def scheduled_ingest(
    sources: Sources,
    catalog_path: str,
    start: dt.date | str,
    end: dt.date | str,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Replays a daily schedule over ``[start, end]``; returns the rows the firings append,
    each stamped with the date of the firing that found it."""
    spark = sources.hits.sparkSession
    catalog = open_catalog(spark, catalog_path)
    found = materialize(firing_candidates(sources.hits, schedule, start, end))
    rows = enrich_credited(found, sources, catalog)
    return delta_append(rows, catalog_path)


def landed_range(hits: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last UTC landing dates of the hits: the calendar a replay covers."""
    row = hits.agg(F.min(utc_date("landed_at")).alias("a"), F.max(utc_date("landed_at")).alias("b")).first()
    return row.a, row.b



# ---------------------------------------------------------------- per-type tables


def table_ingest(
    sources: Sources,
    store: TableStore,
    query_length: int = DEFAULT_QUERY_LENGTH,
    types: Sequence[str] = ASSET_TYPES,
    batch_size: int = DEFAULT_BATCH_SIZE,
    seed: int = 0,
    as_of: AsOf = None,
) -> IngestResult:
    """:func:`ingest` into one table per asset type instead of the Parquet catalog."""
    credit = materialize(credited_symbols(sources.hits, query_length, types, batch_size, seed))
    found = enrich(credit.select("type", "symbol"), sources, store.stored(types), as_of)
    appended = store.delta_append(found)
    metrics = materialize(metrics_from_credit(appended, credit, query_length, types, batch_size))
    return IngestResult(appended, metrics)
