"""Outcomes, identities on a day, search plans and the hit archive."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from compare import assert_same_rows, duck
from pyspark.sql import functions as F

from tickerlake.operators import spread
from tickerlake.oracle import reference_sql
from tickerlake.plans import enrich, tracing
from tickerlake.sources.tables import read_source
from tickerlake.streaming import archive_stream, ingest_stream

JOBS = {"ingest_outcomes": tracing.ingest_outcomes_job, "identity_as_of": tracing.identity_as_of_job}


@pytest.mark.parametrize("scale", ("sf0.01", "odd"))
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_root, name, scale):
    folder = data_root / scale
    assert assert_same_rows(JOBS[name](spark, str(folder)), duck(folder), reference_sql()[name]) > 0


def test_identities_are_the_same_when_hot_symbols_are_broadcast(spark, data_root, monkeypatch):
    monkeypatch.setattr(spread, "HOT_ROWS", 20)
    folder = data_root / "sf0.001"
    assert_same_rows(tracing.identity_as_of_job(spark, str(folder)), duck(folder), reference_sql()["identity_as_of"])


def test_added_outcomes_are_what_discovery_returns(spark, data_root):
    folder = str(data_root / "sf0.01")
    added = {(r.type, r.symbol) for r in tracing.ingest_outcomes_job(spark, folder).where("outcome = 'added'").collect()}
    assert added == {(r.type, r.symbol) for r in enrich.discover_and_enrich_job(spark, folder).select("type", "symbol").collect()}


@pytest.mark.parametrize("scale", ("sf0.001", "odd"))
def test_search_plan_is_the_greedy_choice(spark, data_root, scale):
    folder = str(data_root / scale)
    found = defaultdict(lambda: defaultdict(set))
    for r in tracing.typed_hits(read_source(spark, folder, "lookup_hits")).where(tracing.is_search_term("term")).collect():
        found[r.requested_type][r.term].add(r.symbol)
    want = set()
    for kind, terms in found.items():
        left = set().union(*terms.values())
        while left:
            term = min(terms, key=lambda t: (-len(terms[t] & left), t))
            left -= terms[term]
            want.add((kind, term, len(terms[term])))
    assert {tuple(r) for r in tracing.search_plan_job(spark, folder).collect()} == want


def test_search_plan_keeps_the_hits_of_a_symbol_in_place(spark, monkeypatch):
    # Each term shares one symbol with the next and finds more than it, so they are chosen one by one.
    terms, plans = "abcdef", []
    rows = {("equity", t, f"{t}{i}") for n, t in enumerate(terms) for i in range(3 * (len(terms) - n))}
    rows |= {("equity", t, f"{n + k}-shared") for n, t in enumerate(terms) for k in (0, 1)}
    hits = spark.createDataFrame([*rows, *rows], "requested_type string, term string, symbol string")
    keep = tracing.stage
    monkeypatch.setattr(tracing, "stage", lambda df, label: plans.append(df._jdf.queryExecution().executedPlan().toString()) or keep(df, label))
    assert {tuple(r) for r in tracing.search_plan(hits).collect()} == {("equity", t, 3 * (len(terms) - n) + 2) for n, t in enumerate(terms)}
    assert len(plans) > len(terms)
    assert not [p for p in plans if re.search(r"hashpartitioning\([^)]*symbol[^)]*\), ENSURE_REQUIREMENTS", p)]


def test_archive_keeps_each_hit_once_over_restarts(spark, data_root, scratch):
    hits = read_source(spark, str(data_root / "odd"), "lookup_hits")
    landing, archive, quarantine = (str(scratch / n) for n in ("landing", "archive", "quarantine"))
    again = hits.withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 90 DAYS"))
    for turn, rows in enumerate((hits.limit(300), hits, again)):
        rows.coalesce(2).write.mode("append").parquet(landing)
        stream = ingest_stream.landed_hits(spark, landing, max_files_per_trigger=1)
        progress = str(scratch / ("progress" if turn < 2 else "fresh-progress"))
        archive_stream.start_hit_archive(stream, archive, quarantine, progress).awaitTermination()
    content = [c for c in hits.columns if c != "landed_at"]
    kept = archive_stream.read_archive(spark, archive)
    aside = archive_stream.read_archive(spark, quarantine)
    assert kept.count() + aside.count() == hits.select(content).distinct().count()
    assert kept.count() == kept.select(content).distinct().count() and aside.count() > 0
    assert kept.agg(F.max("landed_at")).first()[0] <= hits.agg(F.max("landed_at")).first()[0]
