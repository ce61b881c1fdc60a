"""Reports over the stored catalog, the search hits and the fetch responses.

Each report is a grouped aggregate. Distinct counts that would need several distinct
aggregates in one pass are computed in two levels instead (group finely, then coarsely), which
keeps every level a map-side-combined hash aggregate; no report gathers a group's rows into
one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.columns import is_search_term, utc_date
from tickerlake.functions.text import name_key
from tickerlake.operators.responses import current_rows, valid_symbols
from tickerlake.operators.search import new_symbols, typed_hits
from tickerlake.schema import CATALOG_COLUMNS, MODULE_COLUMNS
from tickerlake.sources.tables import read_source

# ---------------------------------------------------------------- catalog history and size


def latest_identity(catalog: DataFrame) -> DataFrame:
    """The most recently added identity of every ``(type, symbol, exchange)``.

    Ties on the date go to the greatest long name, then short name, nulls lowest: the maximum
    of one struct, computed with a partial aggregate.
    """
    latest = catalog.groupBy("type", "symbol", "exchange").agg(
        F.max(F.struct("added", "long_name", "short_name", "market", "underlying_symbol")).alias("m")
    )
    return latest.select(
        "type",
        "symbol",
        "exchange",
        F.col("m.short_name").alias("short_name"),
        F.col("m.long_name").alias("long_name"),
        F.col("m.market").alias("market"),
        F.col("m.underlying_symbol").alias("underlying_symbol"),
        F.col("m.added").alias("added"),
    )


def symbol_renames(catalog: DataFrame) -> DataFrame:
    """Instruments stored under two or more ``(short_name, long_name)`` pairs."""
    keys = ["type", "symbol", "exchange"]
    per_name = catalog.groupBy(*keys, "short_name", "long_name").agg(
        F.min("added").alias("first_added"), F.max("added").alias("last_added")
    )
    return (
        per_name.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("names"),
            F.min("first_added").alias("first_added"),
            F.max("last_added").alias("last_added"),
        )
        .where(F.col("names") >= 2)
    )


def catalog_changes(catalog: DataFrame) -> DataFrame:
    """Identity changes of each ``(type, symbol, exchange)``: every identity after the first,
    with the date it was first stored and the identity it followed.

    Rows are first reduced to one per identity (its first ``added``), so the window that orders
    an instrument's identities sees a handful of rows however often the catalog repeated them.
    Identities first stored on the same day are ordered by their values, nulls first.
    """
    keys = ["type", "symbol", "exchange"]
    names = ["short_name", "long_name", "market", "underlying_symbol"]
    firsts = catalog.groupBy(*keys, *names).agg(F.min("added").alias("changed_on"))
    order = Window.partitionBy(*keys).orderBy("changed_on", *[F.col(c).asc_nulls_first() for c in names])
    ranked = firsts.select(
        *keys,
        "changed_on",
        *[F.lag(c).over(order).alias(f"old_{c}") for c in names],
        *names,
        F.row_number().over(order).alias("nth"),
    )
    return ranked.where(F.col("nth") > 1).drop("nth")


def symbol_first_seen(catalog: DataFrame) -> DataFrame:
    """When each symbol was first stored per type, with its row and exchange counts."""
    return catalog.groupBy("type", "symbol").agg(
        F.min("added").alias("first_added"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("exchange").alias("exchanges"),
    )


def catalog_as_of(catalog: DataFrame, day: dt.date | str = "2025-12-31") -> DataFrame:
    """The catalog as it stood at the end of ``day``: rows are never updated or deleted."""
    return catalog.where(F.col("added") <= F.lit(str(day)).cast(T.DateType()))


def additions_by_date(catalog: DataFrame) -> DataFrame:
    """Rows and distinct symbols added per day and asset type."""
    return catalog.groupBy("added", "type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("symbol").alias("symbols")
    )


def catalog_counts(catalog: DataFrame) -> DataFrame:
    """Rows, symbols and distinct identities per ``(type, market, exchange)``."""
    keys = ["type", "market", "exchange"]
    per_identity = catalog.groupBy(*keys, "symbol", "short_name", "long_name", "underlying_symbol").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_identity.groupBy(*keys).agg(
        F.sum("n").alias("rows"),
        F.count_distinct("symbol").alias("symbols"),
        F.count(F.lit(1)).alias("identities"),
    )


def exchange_summary(catalog: DataFrame) -> DataFrame:
    """Exchanges with their reported attributes, distinct symbols and rows."""
    keys = ["exchange", "exchange_name", "market", "timezone", "currency", "exchange_data_delay"]
    return (
        catalog.where(F.col("exchange").isNotNull())
        .groupBy(*keys)
        .agg(F.count_distinct("symbol").alias("symbols"), F.count(F.lit(1)).alias("rows"))
    )


def sector_summary(catalog: DataFrame) -> DataFrame:
    """Symbols and employees per ``(type, sector, industry)``.

    Employees are summed over distinct ``(symbol, full_time_employees)`` pairs, so a symbol
    stored several times counts once per distinct figure.
    """
    keys = ["type", "sector", "industry"]
    pairs = catalog.select(*keys, "symbol", "full_time_employees").distinct()
    return pairs.groupBy(*keys).agg(
        F.count_distinct("symbol").alias("symbols"),
        F.sum("full_time_employees").alias("employees"),
    )


def cross_listed_names(catalog: DataFrame) -> DataFrame:
    """Equities listed on several exchanges, matched by normalised long name."""
    named = catalog.where((F.col("type") == "equity") & F.col("long_name").isNotNull()).select(
        name_key("long_name").alias("name_key"), "exchange", "symbol"
    )
    listings = named.distinct()
    return (
        listings.groupBy("name_key")
        .agg(
            F.count_distinct("exchange").alias("exchanges"),
            F.array_sort(F.collect_set("symbol")).alias("symbols"),
        )
        .where(F.col("exchanges") >= 2)
    )


def null_profile_by_type(catalog: DataFrame) -> DataFrame:
    """Null counts of every catalog column but ``type``, per asset type, in one pass."""
    columns = [c for c in CATALOG_COLUMNS if c != "type"]
    counts = catalog.groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    return counts.unpivot(["type", "rows"], columns, "column_name", "nulls").select(
        "type", "column_name", "rows", "nulls"
    )


def enrichment_gaps(
    catalog: DataFrame, quote_type: DataFrame, quotes: DataFrame, profile: DataFrame
) -> DataFrame:
    """Per asset type and fetch module, the catalog rows left empty by that module.

    ``null_rows`` counts rows whose every column from the module is null; ``unanswered_rows``
    counts those whose symbol has no response row in the module at all, so that a refetch of
    just those symbols may fill them, while the rest were answered with nothing. Catalog rows are
    first reduced to one row per ``(type, symbol)`` and the three response tables to one row per
    symbol, both as partial aggregates, so the single join on ``symbol`` sees no repeated key.
    """
    responses = {"quote_type": quote_type, "quotes": quotes, "profile": profile}
    empty = {
        module: reduce(lambda a, b: a & b, [F.col(c).isNull() for c in columns])
        for module, columns in MODULE_COLUMNS.items()
    }
    per_symbol = catalog.groupBy("type", "symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(test).alias(f"{module}_null") for module, test in empty.items()],
    )
    flags = [
        rows.where(F.col("symbol").isNotNull()).select(
            "symbol", *[F.lit(other == module).alias(f"{other}_answered") for other in responses]
        )
        for module, rows in responses.items()
    ]
    answered = (
        reduce(DataFrame.unionByName, flags)
        .groupBy("symbol")
        .agg(*[F.max(f"{module}_answered").alias(f"{module}_answered") for module in responses])
    )
    joined = per_symbol.join(answered, "symbol", "left")
    per_type = joined.groupBy("type").agg(
        F.sum("rows").alias("rows"),
        *[F.sum(f"{module}_null").alias(f"{module}_null") for module in responses],
        *[
            F.sum(
                F.when(F.coalesce(F.col(f"{module}_answered"), F.lit(False)), F.lit(0)).otherwise(
                    F.col(f"{module}_null")
                )
            ).alias(f"{module}_unanswered")
            for module in responses
        ],
    )
    by_module = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(module).alias("module"),
                    F.col(f"{module}_null").alias("null_rows"),
                    F.col(f"{module}_unanswered").alias("unanswered_rows"),
                )
                for module in responses
            ]
        )
    ).alias("gap")
    return per_type.select("type", "rows", by_module).select(
        "type", "gap.module", "rows", "gap.null_rows", "gap.unanswered_rows"
    )


# ---------------------------------------------------------------- search hits


def wrong_type_hits(hits: DataFrame) -> DataFrame:
    """Hits whose resolved type differs from the requested one, per pair of types."""
    typed = typed_hits(hits).where(F.col("quoteType").isNotNull())
    return (
        typed.withColumn("hit_type", F.lower("quoteType"))
        .where(F.col("hit_type") != F.col("requested_type"))
        .groupBy("requested_type", "hit_type")
        .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("symbol").alias("symbols"))
    )


def late_landed_hits(hits: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Per UTC fetch date, hits that landed more than ``threshold_seconds`` after the fetch."""
    delay = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    return (
        hits.where(delay > F.lit(threshold_seconds * 1_000_000))
        .groupBy(utc_date("fetched_at").alias("fetch_date"))
        .agg(
            F.count(F.lit(1)).alias("late"),
            F.floor(F.max(delay) / F.lit(1_000_000)).cast(T.LongType()).alias("max_delay_seconds"),
        )
    )


def late_hit_novelty(hits: DataFrame, catalog: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """New ``(type, symbol)`` pairs that only late-landed hits found, per band of delay.

    A pair counts when every hit of it with a known delay landed more than
    ``threshold_seconds`` after its fetch and no row of it is stored; its band is that of its
    shortest delay (``up_to_1d``, ``1d_to_7d``, ``over_7d``). This sizes what a job that reads
    hits in landing order finds only later. Hits are reduced per pair by a partial aggregate
    before the anti-join with the stored pairs.
    """
    delay = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    per_pair = (
        typed_hits(hits)
        .where(F.col("symbol").isNotNull())
        .groupBy(F.col("requested_type").alias("type"), "symbol")
        .agg(F.min(delay).alias("delay"))
        .where(F.col("delay") > F.lit(threshold_seconds * 1_000_000))
    )
    day = 86_400_000_000
    band = (
        F.when(F.col("delay") <= F.lit(day), F.lit("up_to_1d"))
        .when(F.col("delay") <= F.lit(7 * day), F.lit("1d_to_7d"))
        .otherwise(F.lit("over_7d"))
    )
    return (
        new_symbols(per_pair, catalog)
        .groupBy("type", band.alias("delay_band"))
        .agg(F.count(F.lit(1)).alias("symbols"))
    )


def term_yield(hits: DataFrame, max_length: int = 4) -> DataFrame:
    """Distinct terms, hits and distinct symbols per asset type and term length."""
    typed = typed_hits(hits).where(is_search_term("term", max_length))
    return typed.groupBy(
        "requested_type", F.length("term").cast(T.IntegerType()).alias("term_length")
    ).agg(
        F.count_distinct("term").alias("terms"),
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("symbol").alias("symbols"),
    )


def coverage_by_query_length(hits: DataFrame, max_length: int = 3) -> DataFrame:
    """Per type and query length L, the distinct symbols that terms of length <= L find, and
    their share of what length ``max_length`` finds.

    Each ``(type, symbol)`` is reduced to the shortest term length that finds it; the counts for
    every L then come from one more aggregate.
    """
    typed = typed_hits(hits).where(is_search_term("term", max_length))
    shortest = typed.groupBy("requested_type", "symbol").agg(F.min(F.length("term")).alias("m"))
    lengths = [str(n) for n in range(1, max_length + 1)]
    per_type = shortest.groupBy("requested_type").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("m") <= int(n)).alias(n) for n in lengths],
    )
    long = per_type.unpivot(["requested_type", "total"], lengths, "query_length", "symbols")
    return long.select(
        "requested_type",
        F.col("query_length").cast(T.IntegerType()).alias("query_length"),
        "symbols",
        (F.col("symbols") / F.col("total")).alias("share"),
    )


def approx_distinct_symbols(hits: DataFrame) -> DataFrame:
    """Estimated distinct symbols per asset type and exchange, from a sketch that is exact for
    small groups and within about 1% for large ones."""
    return (
        typed_hits(hits)
        .groupBy("requested_type", "exchange")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("symbol", 14))
            .cast(T.DoubleType())
            .alias("symbols_estimate")
        )
    )


def top_hit_symbols(hits: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` symbols returned most often, ranked, with their share of all hits.

    Counting is a partial aggregate; the top ``k`` is a bounded take-ordered; the total is a
    scalar subquery, so no all-rows window or join is needed.
    """
    total = hits.select(F.count(F.lit(1))).scalar()
    top = (
        hits.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("hits"))
        .orderBy(F.col("hits").desc(), F.col("symbol").asc())
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("hits").desc(), F.col("symbol").asc()))
    return top.select(
        rank.cast(T.IntegerType()).alias("rank"), "symbol", "hits", (F.col("hits") / total).alias("share")
    )


def stale_symbols(catalog: DataFrame, hits: DataFrame, window_days: int = 90) -> DataFrame:
    """Stored ``(type, symbol)`` pairs that no search of that type returned in the
    ``window_days`` before the latest fetch: candidates for a delisting review.

    ``first_added`` is the first date the pair was stored and ``last_hit_at`` the latest fetch
    that returned it for a search of its type, null when none did; hits without a fetch time do
    not count as recent. Both sides are reduced to one row per ``(type, symbol)`` before the
    join, the hits by a partial aggregate, so a symbol returned for a large share of all hits
    adds one row per task to the shuffle. The latest fetch is a scalar subquery.
    """
    latest = hits.select(F.max("fetched_at")).scalar()
    cutoff = latest - F.make_dt_interval(days=F.lit(window_days))
    stored = (
        catalog.where(F.col("type").isNotNull() & F.col("symbol").isNotNull())
        .groupBy("type", "symbol")
        .agg(F.min("added").alias("first_added"))
    )
    seen = (
        typed_hits(hits)
        .where(F.col("symbol").isNotNull())
        .groupBy(F.col("requested_type").alias("type"), "symbol")
        .agg(F.max("fetched_at").alias("last_hit_at"))
    )
    last = F.col("last_hit_at")
    return (
        stored.join(seen, ["type", "symbol"], "left")
        .where(last.isNull() | (last < cutoff))
        .select("type", "symbol", "first_added", "last_hit_at")
    )


# ---------------------------------------------------------------- validation and fetch responses


def source_disagreements(quote_type: DataFrame, quotes: DataFrame) -> DataFrame:
    """Symbols whose current quote-type and quote rows differ on exchange or type.

    A null never agrees with anything, including another null. Each side is reduced to its
    distinct combinations before the join, so repeated rows never multiply.
    """
    qt = (
        current_rows(quote_type)
        .select("symbol", F.col("exchange").alias("qt_exchange"), F.lower("quote_type").alias("qt_type"))
        .distinct()
    )
    q = (
        current_rows(quotes)
        .select("symbol", F.col("exchange").alias("q_exchange"), F.lower("quote_type").alias("q_type"))
        .distinct()
    )
    agree = F.coalesce(F.col("qt_exchange") == F.col("q_exchange"), F.lit(False)) & F.coalesce(
        F.col("qt_type") == F.col("q_type"), F.lit(False)
    )
    return (
        qt.join(q, "symbol")
        .where(~agree)
        .select("symbol", "qt_exchange", "q_exchange", "qt_type", "q_type")
        .distinct()
    )


def exchange_moves(catalog: DataFrame, quote_type: DataFrame, quotes: DataFrame) -> DataFrame:
    """Stored ``(type, symbol)`` pairs whose current quote-type or quote answer names an
    exchange that no stored row of that pair has: candidates for a listing move.

    Returns the module, the reported exchange, the exchange of the pair's most recently added
    row (ties to the greatest exchange) and that row's date. The stored side is reduced to one
    row per ``(type, symbol, exchange)`` and then per ``(type, symbol)`` by partial aggregates
    before either join.
    """
    reported = reduce(
        DataFrame.unionByName,
        [
            current_rows(rows)
            .where(F.col("exchange").isNotNull() & F.col("quote_type").isNotNull())
            .select(
                F.lit(module).alias("module"),
                F.lower("quote_type").alias("type"),
                "symbol",
                F.col("exchange").alias("reported_exchange"),
            )
            for module, rows in (("quote_type", quote_type), ("quotes", quotes))
        ],
    ).distinct()
    listings = (
        catalog.where(F.col("type").isNotNull() & F.col("symbol").isNotNull() & F.col("exchange").isNotNull())
        .groupBy("type", "symbol", "exchange")
        .agg(F.max("added").alias("added"))
    )
    latest = (
        listings.groupBy("type", "symbol")
        .agg(F.max(F.struct("added", "exchange")).alias("last"))
        .select(
            "type",
            "symbol",
            F.col("last.exchange").alias("stored_exchange"),
            F.col("last.added").alias("stored_added"),
        )
    )
    known = listings.select("type", "symbol", F.col("exchange").alias("reported_exchange"))
    return (
        reported.join(latest, ["type", "symbol"])
        .join(known, ["type", "symbol", "reported_exchange"], "left_anti")
        .select("type", "symbol", "module", "reported_exchange", "stored_exchange", "stored_added")
    )


def profile_only_symbols(quote_type: DataFrame, quotes: DataFrame, profile: DataFrame) -> DataFrame:
    """Symbols with a profile but no quote-type or quote row: a catalog drops them for lack of
    a type."""
    return (
        profile.select("symbol")
        .distinct()
        .join(quote_type.select("symbol"), "symbol", "left_anti")
        .join(quotes.select("symbol"), "symbol", "left_anti")
    )


def unresolved_symbols(
    validations: DataFrame, quote_type: DataFrame, quotes: DataFrame, profile: DataFrame
) -> DataFrame:
    """Valid symbols that no fetch module answered."""
    out = valid_symbols(validations)
    for module in (quote_type, quotes, profile):
        out = out.join(module.select("symbol"), "symbol", "left_anti")
    return out


def repeat_invalid_symbols(validations: DataFrame) -> DataFrame:
    """Symbols checked at least twice, answered false at least once and never true."""
    return (
        validations.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("checks"),
            F.count_if(F.col("valid") == F.lit(False)).alias("false_answers"),
            F.count_if(F.col("valid") == F.lit(True)).alias("true_answers"),
            F.min("validated_at").alias("first_checked"),
            F.max("validated_at").alias("last_checked"),
        )
        .where((F.col("checks") >= 2) & (F.col("false_answers") >= 1) & (F.col("true_answers") == 0))
        .select("symbol", "checks", "first_checked", "last_checked")
    )


def validation_flips(validations: DataFrame) -> DataFrame:
    """Symbols the validation service answered both true and false, over all their checks.

    ``latest_valid`` is the answer of the latest check (greatest ``validated_at``, then
    ``run_id``, then answer, nulls lowest), so the audit shows where the symbol stands now. One
    partial aggregate per symbol; no window orders a symbol's checks.
    """
    latest = F.max(F.struct("validated_at", "run_id", "valid"))
    return (
        validations.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("checks"),
            F.count_if(F.col("valid") == F.lit(True)).alias("true_answers"),
            F.count_if(F.col("valid") == F.lit(False)).alias("false_answers"),
            F.min("validated_at").alias("first_checked"),
            F.max("validated_at").alias("last_checked"),
            latest.alias("latest"),
        )
        .where((F.col("true_answers") >= 1) & (F.col("false_answers") >= 1))
        .select(
            "symbol",
            "checks",
            "true_answers",
            "false_answers",
            "first_checked",
            "last_checked",
            F.col("latest.valid").alias("latest_valid"),
        )
    )


# ---------------------------------------------------------------- jobs over a folder of tables


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "catalog_rows")


def _hits(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "lookup_hits")


def latest_identity_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_identity(_catalog(spark, folder))


def symbol_renames_job(spark: SparkSession, folder: str) -> DataFrame:
    return symbol_renames(_catalog(spark, folder))


def catalog_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_changes(_catalog(spark, folder))


def symbol_first_seen_job(spark: SparkSession, folder: str) -> DataFrame:
    return symbol_first_seen(_catalog(spark, folder))


def catalog_as_of_job(spark: SparkSession, folder: str, day: dt.date | str = "2025-12-31") -> DataFrame:
    return catalog_as_of(_catalog(spark, folder), day)


def additions_by_date_job(spark: SparkSession, folder: str) -> DataFrame:
    return additions_by_date(_catalog(spark, folder))


def catalog_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_counts(_catalog(spark, folder))


def exchange_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return exchange_summary(_catalog(spark, folder))


def sector_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return sector_summary(_catalog(spark, folder))


def cross_listed_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return cross_listed_names(_catalog(spark, folder))


def null_profile_by_type_job(spark: SparkSession, folder: str) -> DataFrame:
    return null_profile_by_type(_catalog(spark, folder))


def wrong_type_hits_job(spark: SparkSession, folder: str) -> DataFrame:
    return wrong_type_hits(_hits(spark, folder))


def late_landed_hits_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_landed_hits(_hits(spark, folder))


def term_yield_job(spark: SparkSession, folder: str) -> DataFrame:
    return term_yield(_hits(spark, folder))


def coverage_by_query_length_job(spark: SparkSession, folder: str) -> DataFrame:
    return coverage_by_query_length(_hits(spark, folder))


def approx_distinct_symbols_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_symbols(_hits(spark, folder))


def top_hit_symbols_job(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return top_hit_symbols(_hits(spark, folder), k)


def source_disagreements_job(spark: SparkSession, folder: str) -> DataFrame:
    return source_disagreements(
        read_source(spark, folder, "quote_type_responses"), read_source(spark, folder, "quote_responses")
    )


def profile_only_symbols_job(spark: SparkSession, folder: str) -> DataFrame:
    return profile_only_symbols(
        read_source(spark, folder, "quote_type_responses"),
        read_source(spark, folder, "quote_responses"),
        read_source(spark, folder, "profile_responses"),
    )


def unresolved_symbols_job(spark: SparkSession, folder: str) -> DataFrame:
    return unresolved_symbols(
        read_source(spark, folder, "validations"),
        read_source(spark, folder, "quote_type_responses"),
        read_source(spark, folder, "quote_responses"),
        read_source(spark, folder, "profile_responses"),
    )


def repeat_invalid_symbols_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_invalid_symbols(read_source(spark, folder, "validations"))


def stale_symbols_job(spark: SparkSession, folder: str, window_days: int = 90) -> DataFrame:
    return stale_symbols(_catalog(spark, folder), _hits(spark, folder), window_days)


def enrichment_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment_gaps(
        _catalog(spark, folder),
        read_source(spark, folder, "quote_type_responses"),
        read_source(spark, folder, "quote_responses"),
        read_source(spark, folder, "profile_responses"),
    )


def validation_flips_job(spark: SparkSession, folder: str) -> DataFrame:
    return validation_flips(read_source(spark, folder, "validations"))


def exchange_moves_job(spark: SparkSession, folder: str) -> DataFrame:
    return exchange_moves(
        _catalog(spark, folder),
        read_source(spark, folder, "quote_type_responses"),
        read_source(spark, folder, "quote_responses"),
    )


def late_hit_novelty_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_hit_novelty(_hits(spark, folder), _catalog(spark, folder))
