"""Appends that break off, and ingests by request."""

from __future__ import annotations

import datetime as dt
import subprocess
import sys
import threading
import time

import pytest
from compare import normalized
from pyspark.sql import functions as F

from tickerlake.operators.normalize import conform_schema
from tickerlake.plans import ingest
from tickerlake.schema import CATALOG_COLUMNS, LOOKUP_HITS_SCHEMA
from tickerlake.sinks import catalog_writer, export
from tickerlake.sources.catalog import read_catalog
from tickerlake.sources.tables import read_sources
from tickerlake.streaming import export_stream


def test_rerun_after_a_half_written_append_loses_nothing(spark, data_root, scratch, monkeypatch):
    sources = read_sources(spark, str(data_root / "sf0.001"))
    whole, broken = str(scratch / "whole"), str(scratch / "broken")
    ingest.ingest(sources, whole)
    write = catalog_writer.write_partitioned

    def stop_halfway(rows, path, **options):
        write(rows.where(F.xxhash64(*CATALOG_COLUMNS) % 2 == 0), path, **options)
        raise OSError("the disk is full")

    with monkeypatch.context() as patch:
        patch.setattr(catalog_writer, "write_partitioned", stop_halfway)
        with pytest.raises(OSError):
            ingest.ingest(sources, broken)
    stored = read_catalog(spark, broken).count()
    rerun = ingest.ingest(sources, broken, metrics_path=str(scratch / "metrics"))
    want = normalized(read_catalog(spark, whole).select(*CATALOG_COLUMNS).collect())
    assert 0 < stored < len(want)
    assert normalized(read_catalog(spark, broken).select(*CATALOG_COLUMNS).collect()) == want
    # The rerun reports what it finished, once.
    assert normalized(rerun.appended.select(*CATALOG_COLUMNS).collect()) == want
    assert spark.read.parquet(str(scratch / "metrics")).agg(F.sum("new_data")).first()[0] == len(want)
    assert ingest.ingest(sources, broken).appended.count() == 0


def test_overlapping_ingests_store_each_row_once(spark, data_root, scratch, monkeypatch):
    sources, catalog = read_sources(spark, str(data_root / "sf0.001")), str(scratch / "catalog")
    write, writing, results = catalog_writer.write_partitioned, threading.Event(), []

    def write_slowly(rows, path, **options):
        writing.set()
        time.sleep(5)  # long enough for the second ingest to start and to find nothing stored
        write(rows, path, **options)

    monkeypatch.setattr(catalog_writer, "write_partitioned", write_slowly)
    run = lambda: results.append(ingest.ingest(sources, catalog).appended.count())
    first = threading.Thread(target=run)
    first.start()
    assert writing.wait(120)
    run()
    first.join()
    assert sorted(results) == [0, read_catalog(spark, catalog).count()] and results != [0, 0]
    assert not [f for f in (scratch / "catalog.appends").iterdir() if f.is_dir()]


def test_files_stay_sorted_when_sorts_spill(scratch):
    """In a session of its own, as the threshold for spilling is fixed when Spark starts."""
    program = """
import glob, sys
import pyarrow.parquet as pq
from pyspark.sql import SparkSession, functions as F
from tickerlake.sinks.catalog_writer import write_partitioned
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.shuffle.spill.numElementsForceSpillThreshold", "500").getOrCreate())
rows = spark.range(6000).select(
    F.format_string("S%05d", F.col("id") * 7919 % 6000).alias("symbol"), F.lit("equity").alias("type"),
    F.when(F.col("id") % 3 > 0, F.concat(F.lit("X"), F.col("id") % 3)).alias("exchange"), F.lit(None).cast("string").alias("market"))
write_partitioned(rows, sys.argv[1], num_partitions=2)
files = [pq.ParquetFile(f).read(columns=["symbol"])["symbol"].to_pylist() for f in glob.glob(sys.argv[1] + "/**/*.parquet", recursive=True)]
assert sum(map(len, files)) == 6000 and all(f == sorted(f) for f in files), "unsorted"
back = spark.read.parquet(sys.argv[1])
assert back.where("exchange IS NULL AND market IS NULL").count() == 2000
"""
    done = subprocess.run([sys.executable, "-c", program, str(scratch / "sorted")], capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]


def test_log_of_appends_survives_a_rewrite(spark, data_root, scratch):
    catalog = str(scratch / "catalog")
    ingest.ingest(read_sources(spark, str(data_root / "sf0.001")), catalog, keep_log=True)
    log = catalog_writer.append_log(catalog)
    rows = read_catalog(spark, catalog)
    stored = rows.count()
    assert spark.read.option("recursiveFileLookup", "true").parquet(log).count() == stored > 0
    catalog_writer.replace_catalog(rows, catalog)
    streamed = export_stream.appended_catalog_rows(spark, f"{log}/*")
    export_stream.start_catalog_export(streamed, str(scratch / "out"), str(scratch / "progress")).awaitTermination()
    assert export.read_export(spark, str(scratch / "out"), "json").count() == stored


def test_broken_rewrite_is_no_empty_catalog(spark, scratch):
    (scratch / "catalog.replaced-1").mkdir()
    with pytest.raises(FileNotFoundError):
        catalog_writer.open_catalog(spark, str(scratch / "catalog"))


def _requests(spark, rows):
    """Made-up requests of (id, types, terms, symbols, length, day of January 2026)."""
    asked = [(i, types, terms, symbols, length, 1000, dt.datetime(2026, 1, day)) for i, types, terms, symbols, length, day in rows]
    names = ["request_id", "types", "lookup_queries", "symbols", "query_length", "batch_size", "requested_at"]
    kinds = "request_id long, types string, lookup_queries string, symbols string, query_length int, batch_size int, requested_at timestamp"
    return spark.createDataFrame(asked, kinds).select(*names)


def test_requests_find_long_terms_and_are_credited_once(spark):
    hits = spark.createDataFrame([("abcdefghi", "etf", "LONG"), ("ab", "etf", "SHORT"), ("ab", "etf", "SHORT")], "term string, requested_type string, symbol string")
    hits = conform_schema(hits, LOOKUP_HITS_SCHEMA)
    requests = _requests(spark, [(1, "etf", None, None, 0, 1), (2, "etf", None, None, 9, 3), (3, "etf", "ab", None, None, 2), (4, "etf", "ab", None, None, 4), (5, "etf", "ab", None, None, 5)])
    found = [(r.symbol, r.request_id) for r in ingest.request_candidates(requests, hits).collect()]
    assert sorted(found) == [("LONG", 2), ("SHORT", 2), ("SHORT", 3)]
