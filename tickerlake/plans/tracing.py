"""What became of search hits: their outcome in an ingest, their identity on the day, their best terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import is_search_term, utc_date
from tickerlake.llm.storage import stage
from tickerlake.operators.responses import current_rows
from tickerlake.operators.search import typed_hits
from tickerlake.operators.spread import spread_join
from tickerlake.plans.enrich import found_symbols
from tickerlake.schema import DEFAULT_QUERY_LENGTH
from tickerlake.sources.catalog import stored_keys
from tickerlake.sources.tables import Sources, read_source, read_sources

# Terms whose counts every task may hold; more are joined by shuffling.
BROADCAST_TERMS = 2_000_000
# Hits whose symbols one task compares.
PART_ROWS = 1_000_000


def ingest_outcomes(sources: Sources, catalog: DataFrame, query_length: int = DEFAULT_QUERY_LENGTH) -> DataFrame:
    """Each found ``(type, symbol)`` with what an ingest makes of it and the types its answers name.

    ``outcome`` is the first that applies: stored already, unchecked (no validation answer), invalid,
    unanswered by the modules that name a type, of another type only, or added.
    """
    found = found_symbols(sources.hits, query_length)
    answered = [current_rows(m.select("symbol", "quote_type", "fetched_at")).select("symbol", F.lower("quote_type").alias("resolved")) for m in (sources.quote_type, sources.quotes)]
    resolved = answered[0].unionByName(answered[1]).groupBy("symbol").agg(F.sort_array(F.collect_set("resolved")).alias("resolved_types"))
    # True beats false, and either beats no answer.
    checked = sources.validations.groupBy("symbol").agg(F.max(F.struct("validated_at", "valid"))["valid"].alias("valid"))
    known = stored_keys(catalog).withColumn("stored", F.lit(True))
    rows = found.join(known, ["type", "symbol"], "left").join(checked, "symbol", "left").join(resolved, "symbol", "left")
    types = F.coalesce("resolved_types", F.array().cast("array<string>"))
    outcome = (
        F.when(F.col("stored"), "stored").when(F.col("valid").isNull(), "unchecked").when(~F.col("valid"), "invalid")
        .when(F.size(types) == 0, "unanswered").when(~F.array_contains(types, F.col("type")), "other_type").otherwise("added")
    )
    return rows.select("type", "symbol", outcome.alias("outcome"), types.alias("resolved_types"))


def ingest_outcomes_job(spark: SparkSession, folder: str, query_length: int = DEFAULT_QUERY_LENGTH) -> DataFrame:
    return ingest_outcomes(read_sources(spark, folder), read_source(spark, folder, "catalog_rows"), query_length)


IDENTITY_AT = ("long_name", "short_name", "market", "underlying_symbol", "type")


def identity_as_of(hits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every hit with the identity that its symbol had on its exchange on the day it was fetched.

    Later catalog rows never show. The catalog is reduced to one list of dated identities for each
    instrument; hits take the last one that is not after their day, so they are never multiplied, and
    the hits of an instrument that every search returns stay spread over all tasks.
    """
    listing = F.when(F.col("exchange").isNotNull(), F.struct("symbol", "exchange"))
    dated = catalog.where(F.col("exchange").isNotNull()).groupBy(listing.alias("listing"), "added").agg(F.max(F.struct(*IDENTITY_AT)).alias("identity"))
    history = dated.groupBy("listing").agg(F.sort_array(F.collect_list(F.struct("added", "identity"))).alias("history"))
    keyed = hits.select("symbol", "exchange", "fetched_at", listing.alias("listing"))
    joined = spread_join(keyed, history, "listing", "left").withColumn("day", utc_date("fetched_at"))
    current = F.try_element_at(F.filter("history", lambda h: h["added"] <= F.col("day")), F.lit(-1))
    named = joined.withColumn("current", current)
    return named.select(
        "symbol", "exchange", "fetched_at",
        *(F.col(f"current.identity.{c}").alias(c) for c in ("type", "short_name", "long_name", "market", "underlying_symbol")),
        F.col("current.added").alias("added"),
    )


def identity_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    return identity_as_of(read_source(spark, folder, "lookup_hits"), read_source(spark, folder, "catalog_rows"))


def search_plan(hits: DataFrame) -> DataFrame:
    """Few searches ``(type, term)`` that together still find every instrument found so far.

    They are the greedy choice: always the term that finds most symbols not found yet. A term that
    beats all terms it shares such a symbol with is chosen sooner or later whatever happens elsewhere,
    so each turn takes all of these at once instead of one.
    ``symbols`` counts all symbols that a search finds.

    The rows of a symbol stay where they are, and each turn brings them what is known of their terms.
    So only counts are shuffled: of the symbols that prefer a term, and of those just found. Rows are
    moved again when half of them are done with.
    """
    search, instrument = ["type", "term"], ["type", "symbol"]
    asked = typed_hits(hits).where(is_search_term("term")).select(F.col("requested_type").alias("type"), "term", "symbol")
    parts = max(hits.sparkSession.sparkContext.defaultParallelism, asked.count() // PART_ROWS)
    together = lambda rows: rows.repartition(parts, *instrument).distinct().sortWithinPartitions(*instrument).persist()
    found = together(asked)
    held, turn = found.count(), 0
    sizes = found.groupBy(search).agg(F.count(F.lit(1)).alias("symbols"))
    # gain: how many symbols of the term are not found yet; turn: the one that chose the term.
    terms = stage(sizes.select("*", F.col("symbols").alias("gain"), F.lit(None).cast("int").alias("turn")), "terms")
    while True:
        known, left = terms.agg(F.count(F.lit(1)), F.coalesce(F.sum("gain"), F.lit(0))).first()
        if 0 < 2 * left <= held:
            rest = stage(_with_turn(found, terms, known).where("found_in IS NULL").select(found.columns), "hits-left")
            found.unpersist()
            found = together(rest)
            held = found.count()
        if not left:
            found.unpersist()
            return terms.where("turn IS NOT NULL").select(*search, "symbols")
        offer = F.struct((-F.col("gain")).alias("loss"), "term")
        offers = found.join(_lookup(terms.drop("symbols"), known), search).groupBy(instrument).agg(F.min("turn").alias("found_in"), F.min(offer).alias("best"))
        best = offers.where("found_in IS NULL").groupBy("type", "best").agg(F.count(F.lit(1)).alias("won"))
        won = best.where("won = -best.loss").select("type", "best.term", F.lit(turn).alias("now"))
        terms = stage(terms.join(won, search, "left").withColumn("turn", F.coalesce("turn", "now")).drop("now"), "terms")
        lost = _with_turn(found, terms, known).where(F.col("found_in") == turn).groupBy(search).agg(F.count(F.lit(1)).alias("lost"))
        rest = terms.join(lost, search, "left").withColumn("gain", F.col("gain") - F.coalesce("lost", F.lit(0))).drop("lost")
        terms, turn = stage(rest.where("gain > 0 OR turn IS NOT NULL"), "terms"), turn + 1


def _lookup(terms: DataFrame, known: int) -> DataFrame:
    return F.broadcast(terms) if known <= BROADCAST_TERMS else terms


def _with_turn(found: DataFrame, terms: DataFrame, known: int) -> DataFrame:
    """``found`` with the first turn that chose a term of the row's symbol, null if none did."""
    chosen = terms.where("turn IS NOT NULL").select("type", "term", "turn")
    found_in = F.min("turn").over(Window.partitionBy("type", "symbol"))
    return found.join(_lookup(chosen, known), ["type", "term"], "left").withColumn("found_in", found_in)


def search_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    return search_plan(read_source(spark, folder, "lookup_hits"))
