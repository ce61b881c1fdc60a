"""Single dataflow steps against their reference SQL, plus order and edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tickerlake.plans import steps
from tickerlake.schema import CATALOG_COLUMNS, CATALOG_SCHEMA

JOBS = {
    "catalog_scan": steps.catalog_scan_job,
    "catalog_scan_by_type": steps.catalog_scan_by_type_job,
    "input_keys": steps.input_keys_job,
    "lookup_search": steps.lookup_search_job,
    "distinct_symbols": steps.distinct_symbols_job,
    "new_symbols": steps.new_symbols_job,
    "first_per_key": steps.first_per_key_job,
    "normalize_lookup": steps.normalize_lookup_job,
    "filter_valid": steps.filter_valid_job,
    "pending_keys": steps.pending_keys_job,
    "fetch_modules": steps.fetch_modules_job,
    "fetch_quotes": steps.fetch_quotes_job,
    "union_attempts": steps.union_attempts_job,
    "union_modules": steps.union_modules_job,
    "normalize_profile": steps.normalize_profile_job,
    "normalize_quote_type": steps.normalize_quote_type_job,
    "normalize_quotes": steps.normalize_quotes_job,
    "conform_schema": steps.conform_schema_job,
    "merge_type_quotes": steps.merge_type_quotes_job,
    "merge_profile": steps.merge_profile_job,
    "filter_type": steps.filter_type_job,
    "stamp_added": steps.stamp_added_job,
    "distinct_rows": steps.distinct_rows_job,
    "sort_by_symbol": steps.sort_by_symbol_job,
    "cluster_sort": steps.cluster_sort_job,
    "batch_terms": steps.batch_terms_job,
}


def test_sort_by_symbol_orders_by_code_point(spark, data_root):
    symbols = [r.symbol for r in steps.sort_by_symbol_job(spark, str(data_root / "odd")).collect()]
    assert symbols == sorted(symbols)
    assert any(s.startswith("^") for s in symbols)


def test_cluster_sort_orders_by_partition_then_symbol(spark, data_root):
    rows = steps.cluster_sort_job(spark, str(data_root / "odd")).collect()
    key = [tuple((v is not None, v or "") for v in (r.type, r.market, r.exchange, r.symbol)) for r in rows]
    assert key == sorted(key)


def test_catalog_scan_of_missing_location_is_empty(spark, scratch):
    df = steps.catalog_scan_job(spark, str(scratch / "nothing-here"))
    assert df.schema == CATALOG_SCHEMA
    assert df.count() == 0


def test_catalog_scan_by_type_prunes_partitions(spark, data_root, scratch):
    catalog = steps.catalog_scan_job(spark, str(data_root / "sf0.001"))
    target = str(scratch / "cat")
    catalog.write.partitionBy("type").parquet(target)
    from tickerlake.sources.catalog import read_catalog_types

    df = read_catalog_types(spark, target, ["equity"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "equity" in plan
    assert df.columns == list(CATALOG_COLUMNS)
    assert {r.type for r in df.select("type").distinct().collect()} == {"equity"}


def test_conform_schema_of_empty_response(spark):
    empty = spark.createDataFrame([], "symbol string, full_time_employees double")
    out = steps.normalize.conform_schema(empty)
    assert out.schema == CATALOG_SCHEMA and out.count() == 0


def test_conform_schema_maps_nan_to_null(spark):
    df = spark.createDataFrame([("A", float("nan")), ("B", 12.0), ("C", None)], "symbol string, full_time_employees double")
    got = {r.symbol: r.full_time_employees for r in steps.normalize.conform_schema(df).collect()}
    assert got == {"A": None, "B": 12, "C": None}


def test_first_per_key_keeps_winner_nulls(spark):
    import datetime as dt

    t = dt.datetime(2025, 1, 1)
    hits = spark.createDataFrame(
        [("a", "X", "S", None, "EQUITY", t, 0), ("b", "X", "S", "Name", "EQUITY", t, 1)],
        "term string, exchange string, symbol string, shortName string, quoteType string, fetched_at timestamp, response_rank int",
    )
    (row,) = steps.search.first_per_key(hits).collect()
    assert row.name is None and row.type == "EQUITY"


def test_normalize_lookup_tolerates_absent_columns(spark):
    df = spark.createDataFrame([("S", "X")], "symbol string, exchange string")
    assert steps.normalize.normalize_lookup(df).columns == ["symbol", "exchange"]


def test_new_symbols_ignores_exchange_but_not_type(spark):
    found = spark.createDataFrame([("equity", "S"), ("etf", "S")], "type string, symbol string")
    stored = spark.createDataFrame([("etf", "S", "OTHER")], "type string, symbol string, exchange string")
    assert [tuple(r) for r in steps.search.new_symbols(found, stored).collect()] == [("equity", "S")]


def test_filter_type_matches_the_pair(spark):
    rows = spark.createDataFrame([("A", "equity"), ("B", "equity")], "symbol string, type string")
    requested = spark.createDataFrame([("A", "etf"), ("B", "equity")], "symbol string, type string")
    assert [r.symbol for r in steps.merge.filter_type(rows, requested).collect()] == ["B"]


def test_merge_suffixes_clashing_columns(spark):
    a = spark.createDataFrame([("S", "X", "equity", 1)], "symbol string, exchange string, type string, v int")
    b = spark.createDataFrame([("S", "X", "equity", 2)], "symbol string, exchange string, type string, v int")
    assert steps.merge.merge_type_quotes(a, b).columns == ["symbol", "exchange", "type", "v", "v_right"]


def test_merge_never_matches_null_keys(spark):
    a = spark.createDataFrame([("S", None, "equity", 1)], "symbol string, exchange string, type string, a int")
    b = spark.createDataFrame([("S", None, "equity", 2)], "symbol string, exchange string, type string, b int")
    assert steps.merge.merge_type_quotes(a, b).count() == 2


def test_valid_symbols_latest_answer_wins_and_ties_any_true(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    v = spark.createDataFrame(
        [("A", True, t1), ("A", False, t2), ("B", False, t2), ("B", True, t2), ("C", None, t2), ("D", True, t1), ("D", None, t2)],
        "symbol string, valid boolean, validated_at timestamp",
    )
    assert sorted(r.symbol for r in steps.responses.valid_symbols(v).collect()) == ["B"]


def test_stamp_added_pins_date(spark):
    df = spark.createDataFrame([("S",), ("S",)], "symbol string")
    (row,) = steps.merge.stamp_added(df, "2026-03-01").collect()
    assert str(row.added) == "2026-03-01"


def test_lookup_search_accepts_caller_terms(spark, data_root):
    hits = steps.read_source(spark, str(data_root / "sf0.001"), "lookup_hits")
    terms = spark.createDataFrame([("a",), ("zz",)], "term string")
    got = steps.search.lookup_search(hits, terms=terms).select("term").distinct().collect()
    assert {r.term for r in got} <= {"a", "zz"}
    assert steps.search.lookup_search(hits, terms=terms).where(F.col("term") == "A").count() == 0


def test_modules_answer_only_the_keys_asked_for(spark, data_root):
    folder = str(data_root / "odd")
    tables = [steps.read_source(spark, folder, n) for n in ("quote_type_responses", "profile_responses")]
    keys = tables[1].select("symbol").distinct().orderBy("symbol").limit(20)
    asked = {r.symbol for r in keys.collect()}
    for got, table in zip(steps.responses.fetch_modules(keys, *tables), tables):
        latest = {}
        for r in table.where(F.col("symbol").isin(list(asked))).collect():
            latest.setdefault(r.symbol, []).append(r.fetched_at)
        want = sorted((s, max(at)) for s, at in latest.items() for t in at if t == max(at))
        assert sorted((r.symbol, r.fetched_at) for r in got.collect()) == want
        assert got.columns == table.columns
    assert want
