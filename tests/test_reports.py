"""Reports and discovery against their reference SQL, on clean and on dirty tables."""

from __future__ import annotations

import pytest

from compare import duck
from tickerlake.plans import enrich, reports

JOBS = {
    "discover_and_enrich": enrich.discover_and_enrich_job,
    "latest_identity": reports.latest_identity_job,
    "symbol_renames": reports.symbol_renames_job,
    "catalog_changes": reports.catalog_changes_job,
    "symbol_first_seen": reports.symbol_first_seen_job,
    "catalog_as_of": reports.catalog_as_of_job,
    "additions_by_date": reports.additions_by_date_job,
    "catalog_counts": reports.catalog_counts_job,
    "exchange_summary": reports.exchange_summary_job,
    "sector_summary": reports.sector_summary_job,
    "cross_listed_names": reports.cross_listed_names_job,
    "null_profile_by_type": reports.null_profile_by_type_job,
    "wrong_type_hits": reports.wrong_type_hits_job,
    "late_landed_hits": reports.late_landed_hits_job,
    "term_yield": reports.term_yield_job,
    "coverage_by_query_length": reports.coverage_by_query_length_job,
    "top_hit_symbols": reports.top_hit_symbols_job,
    "source_disagreements": reports.source_disagreements_job,
    "profile_only_symbols": reports.profile_only_symbols_job,
    "unresolved_symbols": reports.unresolved_symbols_job,
    "repeat_invalid_symbols": reports.repeat_invalid_symbols_job,
    "stale_symbols": reports.stale_symbols_job,
    "enrichment_gaps": reports.enrichment_gaps_job,
    "validation_flips": reports.validation_flips_job,
    "exchange_moves": reports.exchange_moves_job,
    "late_hit_novelty": reports.late_hit_novelty_job,
}

SCALES = ("sf0.001", "sf0.01", "odd")


def test_approx_distinct_symbols_within_five_percent(spark, data_root):
    folder = data_root / "sf0.01"
    got = {
        (r.requested_type, r.exchange): r.symbols_estimate
        for r in reports.approx_distinct_symbols_job(spark, str(folder)).collect()
    }
    exact = dict(
        ((t, e), n)
        for t, e, n in duck(folder)
        .execute(
            """SELECT lower(trim(requested_type)), exchange, count(DISTINCT symbol) FROM lookup_hits
               WHERE lower(trim(requested_type)) IN
                 ('equity','etf','mutualfund','index','cryptocurrency','currency','future')
               GROUP BY 1, 2"""
        )
        .fetchall()
    )
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_batch_metrics_sum_to_discovery(spark, data_root):
    from tickerlake.plans.ingest import batch_metrics_job

    folder = str(data_root / "sf0.01")
    for batch_size in (741, 1000, 2000):
        rows = batch_metrics_job(spark, folder, batch_size=batch_size).collect()
        assert len({r.batch for r in rows}) == -(-1482 // batch_size)
        assert sum(r.lookup_queries for r in rows) == 1482 * 7
        assert sum(r.new_data for r in rows) == enrich.discover_and_enrich_job(spark, folder).count()


def test_validation_flips_latest_answer_and_ties(spark):
    import datetime as dt

    from tickerlake.schema import VALIDATIONS_SCHEMA

    t1 = dt.datetime(2025, 3, 1, 12, 0)
    t2 = dt.datetime(2025, 3, 2, 12, 0)
    # Made-up validation answers: flips, a tie on time broken by run, a null time, null answers.
    rows = [
        ("AAA", True, 1, t1),
        ("AAA", False, 2, t2),
        ("BBB", False, 1, t2),
        ("BBB", True, 2, t2),
        ("CCC", True, 1, t1),
        ("CCC", False, 2, None),
        ("DDD", True, 1, t1),
        ("DDD", None, 2, t2),
        ("EEE", False, 1, t1),
        ("EEE", False, 1, t1),
        (None, True, 1, t1),
        (None, False, 2, t2),
    ]
    got = {
        r.symbol: (r.checks, r.true_answers, r.false_answers, r.latest_valid)
        for r in reports.validation_flips(spark.createDataFrame(rows, VALIDATIONS_SCHEMA)).collect()
    }
    assert got == {
        "AAA": (2, 1, 1, False),
        "BBB": (2, 1, 1, True),
        "CCC": (2, 1, 1, True),
        None: (2, 1, 1, False),
    }


def test_late_hit_novelty_bands_and_edges(spark):
    import datetime as dt

    from tickerlake.schema import CATALOG_SCHEMA, LOOKUP_HITS_SCHEMA

    t = dt.datetime(2025, 6, 1, 0, 0)
    hour, day = dt.timedelta(hours=1), dt.timedelta(days=1)

    def hit(kind, symbol, delay):
        landed = None if delay is None else t + delay
        return ("ab", kind, symbol, "X", None, None, None, 0, 1, 1, t, landed)

    # Made-up hits: delays on and around each band edge, an unknown delay, a stored pair.
    hits = [
        hit("equity", "ONTIME", hour),
        hit("equity", "DAY", day),
        hit("equity", "WEEK", 7 * day),
        hit("equity", "LONG", 7 * day + hour),
        hit(" ETF", "MIXED", 2 * day),
        hit("etf", "MIXED", None),
        hit("equity", "EARLY", 3 * day),
        hit("equity", "EARLY", hour / 2),
        hit("equity", "STORED", 3 * day),
        hit("stock", "UNKNOWN", 3 * day),
    ]
    stored = [{"symbol": "STORED", "type": "equity"}]
    catalog = spark.createDataFrame([tuple(r.get(f.name) for f in CATALOG_SCHEMA.fields) for r in stored], CATALOG_SCHEMA)
    got = {
        (r.type, r.delay_band): r.symbols
        for r in reports.late_hit_novelty(spark.createDataFrame(hits, LOOKUP_HITS_SCHEMA), catalog).collect()
    }
    assert got == {("equity", "up_to_1d"): 1, ("equity", "1d_to_7d"): 1, ("equity", "over_7d"): 1, ("etf", "1d_to_7d"): 1}
