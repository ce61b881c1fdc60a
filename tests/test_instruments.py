"""Instrument records, issuers, refetch plans and rebuilt catalogs, against SQL and plain versions."""

from __future__ import annotations

import random
import unicodedata

import pytest
from compare import assert_same_rows, duck, normalized
from pyspark.sql import functions as F

from tickerlake.operators import groups, spread
from tickerlake.operators.normalize import conform_schema
from tickerlake.oracle import reference_sql
from tickerlake.plans import instruments, rebuild
from tickerlake.schema import CATALOG_SCHEMA, SOURCE_SCHEMAS
from tickerlake.sources.tables import Sources, read_source, read_sources

JOBS = {
    "instrument_master": instruments.instrument_master_job,
    "refetch_plan": instruments.refetch_plan_job,
    "rebuild_catalog": rebuild.rebuild_catalog_job,
}


@pytest.mark.parametrize("scale", ("sf0.001", "sf0.01", "odd"))
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_root, name, scale):
    folder = data_root / scale
    assert assert_same_rows(JOBS[name](spark, str(folder)), duck(folder), reference_sql()[name]) > 0


def _groups(links):
    """(member, smallest member, size) by merging sets one by one."""
    group = {m: {m} for m, _ in links if m is not None}
    holders = {}
    for m, v in links:
        if m is None or v is None:
            continue
        other = holders.setdefault(v, m)
        if group[m] is not group[other]:
            group[other] |= group[m]
            for x in group[m]:
                group[x] = group[other]
    return sorted((m, min(g), len(g)) for m, g in group.items())


@pytest.mark.parametrize("hot", (100_000, 10))
def test_groups_over_chains_and_values_that_most_share(spark, monkeypatch, hot):
    monkeypatch.setattr(spread, "HOT_ROWS", hot)
    rng = random.Random(2)
    links = [(f"C{i:03d}", f"v{i + d}") for i in range(60) for d in (0, 1)]  # one long chain
    links += [(f"H{i:03d}", "hot") for i in range(90)] + [(f"H{i:03d}", f"own{i}") for i in range(90)]
    links += [(f"R{rng.randint(0, 80):02d}", f"r{rng.randint(0, 90)}") for _ in range(90)]
    links += [("alone", None), ("alone", "only"), (None, "hot"), *links[:5]]
    got = groups.shared_value_groups(spark.createDataFrame(links, "member string, value string"))
    assert sorted(map(tuple, got.collect())) == _groups(links)


@pytest.mark.parametrize("scale", ("sf0.01", "odd"))
def test_issuers_share_names_or_websites(spark, data_root, scale):
    folder = str(data_root / scale)
    key = lambda t: " ".join(unicodedata.normalize("NFC", t).split()).lower() if t else ""
    links = []
    for r in read_source(spark, folder, "catalog_rows").where("type = 'equity'").collect():
        links += [(r.symbol, (kind, key(v)) if key(v) else None) for kind, v in (("name", r.long_name), ("site", r.website))]
    assert sorted(map(tuple, instruments.issuer_groups_job(spark, folder).collect())) == _groups(links)


def test_numbers_run_on_over_ranges(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 5 == 0, "small").otherwise("large").alias("kind"), F.format_string("S%05d", F.hash("id") % 90000 + 90000).alias("name")).distinct()
    got = {}
    for r in spread.numbered(rows, "name", within="kind").collect():
        got.setdefault(r.kind, []).append((r.number, r.name))
    assert all([n for n, _ in sorted(v)] == list(range(1, len(v) + 1)) and sorted(v) == sorted(v, key=lambda x: x[1]) for v in got.values())


def test_full_requests_come_first(spark, data_root):
    folder = str(data_root / "sf0.01")
    none = read_sources(spark, folder)
    none = Sources(none.hits, none.validations, none.quote_type.limit(0), none.quotes, none.profile.limit(0))
    rows = instruments.refetch_plan(read_source(spark, folder, "catalog_rows"), none).where("module = 'quote_type'").orderBy("request").collect()
    sizes = [len(r.symbols) for r in rows]
    assert len(sizes) > 1 and set(sizes[:-1]) == {500} and 0 < sizes[-1] <= 500
    symbols = [s for r in rows for s in r.symbols]
    assert symbols == sorted(set(symbols))


def test_values_of_different_rows_never_mix(spark):
    # Made-up catalog rows: an old full address, a newer row with a city only, a newest without either.
    rows = [("S", "2025-01-01", "Street 1", "Old Town", "X1", "USD"), ("S", "2025-02-01", None, "New Town", "X2", None), ("S", "2025-03-01", None, None, None, None)]
    catalog = spark.createDataFrame(rows, "symbol string, added string, address1 string, city string, exchange string, currency string")
    (row,) = instruments.instrument_master(conform_schema(catalog.withColumn("type", F.lit("etf")), CATALOG_SCHEMA)).collect()
    assert (row.address1, row.city, row.currency, row.exchange) == (None, "New Town", "USD", "X1")
    assert (str(row.first_added), str(row.last_added)) == ("2025-01-01", "2025-03-01")


def test_repeated_fetches_change_nothing(spark, data_root):
    sources = read_sources(spark, str(data_root / "sf0.001"))
    again = lambda t: t.unionByName(t.withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 1 DAY")))
    repeated = Sources(sources.hits, sources.validations, again(sources.quote_type), again(sources.quotes), sources.profile)
    assert normalized(rebuild.known_identities(repeated).collect()) == normalized(rebuild.known_identities(sources).collect())
    assert rebuild.first_answers(again(sources.quote_type), "at").count() == rebuild.first_answers(sources.quote_type, "at").count()
    assert set(SOURCE_SCHEMAS["quote_type_responses"].names) >= {"symbol", "fetched_at"}
