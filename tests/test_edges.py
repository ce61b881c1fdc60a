"""Edge cases: empty and partial responses, and the per-type table store."""

from __future__ import annotations

import datetime as dt
import uuid

from tickerlake.plans.enrich import discover_and_enrich
from tickerlake.schema import CATALOG_SCHEMA, SOURCE_SCHEMAS
from tickerlake.sources.tables import Sources, read_source, read_sources

T0 = dt.datetime(2025, 5, 1, 12, 0, 0)


def empty(spark, name):
    return spark.createDataFrame([], SOURCE_SCHEMAS[name])


def test_no_hits_gives_typed_empty_result(spark, data_root):
    sources = read_sources(spark, str(data_root / "sf0.001"))
    no_hits = Sources(empty(spark, "lookup_hits"), sources.validations, sources.quote_type, sources.quotes, sources.profile)
    out = discover_and_enrich(no_hits, empty(spark, "catalog_rows"))
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in CATALOG_SCHEMA]
    assert out.count() == 0


def test_empty_modules_and_missing_optional_columns(spark):
    # Made-up responses: one hit, one valid answer, a quote row only, no quote-type or profile rows,
    # and a quote table lacking the optional delay and exchange-name fields.
    hits = spark.createDataFrame(
        [("ab", "equity", "AB.X", "XX", "AB CO", "EQUITY", 1.0, 0, 1, 1, T0, T0)], SOURCE_SCHEMAS["lookup_hits"]
    )
    valid = spark.createDataFrame([("AB.X", True, 1, T0)], SOURCE_SCHEMAS["validations"])
    quotes = spark.createDataFrame(
        [("AB.X", "XX", "EQUITY", "GBp", "", 1, T0)],
        "symbol string, exchange string, quote_type string, currency string, market string, run_id long, fetched_at timestamp",
    )
    sources = Sources(hits, valid, empty(spark, "quote_type_responses"), quotes, empty(spark, "profile_responses"))
    (row,) = discover_and_enrich(sources, empty(spark, "catalog_rows"), as_of="2026-01-02").collect()
    assert row.symbol == "AB.X" and row.type == "equity" and row.currency == "GBp"
    assert row.market is None and row.exchange_name is None and row.long_name is None
    assert str(row.added) == "2026-01-02"


def test_wrong_type_resolution_is_dropped(spark):
    # Made-up: found as equity, resolved as etf by both modules; etf requested for another symbol.
    hits = spark.createDataFrame(
        [("ab", "equity", "AB", "X", None, None, 1.0, 0, 1, 1, T0, T0),
         ("cd", "etf", "CD", "X", None, None, 1.0, 0, 1, 1, T0, T0)],
        SOURCE_SCHEMAS["lookup_hits"],
    )
    valid = spark.createDataFrame([("AB", True, 1, T0), ("CD", True, 1, T0)], SOURCE_SCHEMAS["validations"])
    quotes = spark.createDataFrame(
        [("AB", "X", "ETF", "USD", "us", "Board", 0, 0.0, 1, T0), ("CD", "X", "ETF", "USD", "us", "Board", 0, 0.0, 1, T0)],
        SOURCE_SCHEMAS["quote_responses"],
    )
    sources = Sources(hits, valid, empty(spark, "quote_type_responses"), quotes, empty(spark, "profile_responses"))
    rows = discover_and_enrich(sources, empty(spark, "catalog_rows")).collect()
    assert [(r.symbol, r.type) for r in rows] == [("CD", "etf")]


def test_latest_fetch_wins(spark):
    later = T0 + dt.timedelta(days=1)
    hits = spark.createDataFrame([("ab", "equity", "AB", "X", None, None, 1.0, 0, 1, 1, T0, T0)], SOURCE_SCHEMAS["lookup_hits"])
    valid = spark.createDataFrame([("AB", True, 1, T0)], SOURCE_SCHEMAS["validations"])
    qt = spark.createDataFrame(
        [("AB", "X", "EQUITY", "OLD", "Old Name", "AB", "UTC", "UTC", 0, 0, "u", None, 1, T0),
         ("AB", "X", "EQUITY", "NEW", "New Name", "AB", "UTC", "UTC", 0, 0, "u", None, 2, later)],
        SOURCE_SCHEMAS["quote_type_responses"],
    )
    sources = Sources(hits, valid, qt, empty(spark, "quote_responses"), empty(spark, "profile_responses"))
    (row,) = discover_and_enrich(sources, empty(spark, "catalog_rows")).collect()
    assert row.short_name == "NEW" and row.first_trade_date == dt.datetime(1970, 1, 1)
