"""Writers: round trips, file layout, idempotent appends, exports and rewrites."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import  normalized
from tickerlake.plans import publish
from tickerlake.schema import CATALOG_COLUMNS, CATALOG_SCHEMA
from tickerlake.sinks import catalog_writer, export
from tickerlake.sources.catalog import read_catalog
from tickerlake.sources.tables import read_source

# Made-up catalog rows with awkward text: commas, doubled quotes, edge spaces, a line break,
# non-ASCII letters, an em dash, an empty string and nulls.
AWKWARD = [
    ("AAA.X", "007", dt.datetime(2020, 1, 2, 3, 4, 5, 678901), 3600000, 'Long, "Quoted" Name', " EDGE ",
     "Europe/Amsterdam", None, "GBp", "nl_market", 0, "Exchange", "Street 1, Floor 2", "",
     "Zürich", "Schweiz", None, 12, "Banks—Regional", None, "banks", "+1 555", "Financial",
     None, None, None, "https://a.example", "1043 AP", dt.date(2025, 3, 1), "equity"),
    ("BBB", "NQX", None, None, "line\nbreak", None, None, "BBB", "USD", None, None, None, None,
     None, None, None, None, None, None, None, None, None, None, None, None, None, None, None,
     dt.date(2025, 3, 2), "etf"),
]


def awkward(spark):
    return spark.createDataFrame(AWKWARD, CATALOG_SCHEMA)


def files_of(path):
    return [f for f in glob.glob(f"{path}/**/*.parquet", recursive=True)]


@pytest.mark.parametrize("fmt", export.FORMATS)
def test_export_round_trip_keeps_every_value(spark, scratch, fmt):
    rows = awkward(spark)
    out = export.write_export(rows, str(scratch / fmt), fmt)
    back = export.read_export(spark, out, fmt)
    assert normalized(back.collect()) == normalized(rows.collect())
    assert sorted(p.split("/")[-1] for p in glob.glob(f"{out}/asset_type=*")) == [
        "asset_type=equity",
        "asset_type=etf",
    ]


def test_csv_export_has_header_and_doubled_quotes(spark, scratch):
    out = export.write_export(awkward(spark), str(scratch / "csv"), "csv")
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{out}/asset_type=equity/*.csv"))
    assert text.startswith("symbol,exchange,")
    assert '"Long, ""Quoted"" Name"' in text and " EDGE " in text


def test_json_export_writes_null_fields(spark, scratch):
    out = export.write_export(awkward(spark), str(scratch / "json"), "json")
    line = open(glob.glob(f"{out}/asset_type=etf/*.json")[0], encoding="utf-8").readline()
    assert '"first_trade_date":null' in line and line.count('":') == len(CATALOG_COLUMNS)


def test_unknown_export_format_writes_nothing(spark, scratch):
    with pytest.raises(ValueError):
        export.export_catalog(awkward(spark), str(scratch / "x"), fmt="xlsx")
    assert not (scratch / "x").exists()


def test_export_of_a_type_without_rows_is_empty(spark, data_root, scratch):
    df = publish.export_catalog_job(spark, str(data_root / "sf0.001"), types="index,nosuchtype", out=str(scratch / "e"))
    assert {r.type for r in df.collect()} <= {"index"}


def test_partitioned_layout(spark, data_root, scratch):
    rows = read_source(spark, str(data_root / "odd"), "catalog_rows")
    out = str(scratch / "cat")
    catalog_writer.write_partitioned(rows, out, mode="errorifexists")
    files = files_of(out)
    assert files and all("/type=" in f and "/market=" in f and "/exchange=" in f for f in files)
    for f in files:
        meta = pq.ParquetFile(f).metadata
        assert meta.num_rows <= 1_000_000
        assert all(meta.row_group(i).num_rows <= 100_000 for i in range(meta.num_row_groups))
        assert meta.row_group(0).column(0).compression == "ZSTD"
        symbols = pq.ParquetFile(f).read(columns=["symbol"]).column("symbol").to_pylist()
        assert symbols == sorted(symbols)
    back = read_catalog(spark, out)
    assert back.where(F.col("exchange") == "007").count() == rows.where(F.col("exchange") == "007").count()


def test_row_group_cap_is_applied(spark, scratch):
    rows = spark.range(250_000).select(
        F.format_string("S%07d", "id").alias("symbol"), F.lit("X").alias("exchange"), F.lit("equity").alias("type")
    )
    out = str(scratch / "big")
    catalog_writer.write_partitioned(rows, out, mode="errorifexists", num_partitions=1)
    (f,) = files_of(out)
    meta = pq.ParquetFile(f).metadata
    assert [meta.row_group(i).num_rows for i in range(meta.num_row_groups)] == [100_000, 100_000, 50_000]


def test_constant_type_still_sorted(spark, data_root, scratch):
    rows = read_source(spark, str(data_root / "sf0.01"), "catalog_rows").withColumn("type", F.lit("equity"))
    out = str(scratch / "const")
    catalog_writer.write_partitioned(rows, out, mode="errorifexists")
    for f in files_of(out):
        symbols = pq.ParquetFile(f).read(columns=["symbol"]).column("symbol").to_pylist()
        assert symbols == sorted(symbols)
    assert spark.conf.get("spark.sql.optimizer.plannedWrite.enabled") == "true"


def test_empty_partition_values_read_back_as_null(spark, scratch):
    rows = awkward(spark).withColumn("market", F.lit("")).withColumn("exchange", F.lit(""))
    out = str(scratch / "empty")
    catalog_writer.write_partitioned(rows, out, mode="errorifexists")
    back = read_catalog(spark, out).collect()
    assert all(r.market is None and r.exchange is None for r in back)


def test_delta_append_is_idempotent_with_null_identities(spark, data_root, scratch):
    rows = read_source(spark, str(data_root / "odd"), "catalog_rows")
    catalog = str(scratch / "cat")
    first = catalog_writer.delta_append(rows, catalog)
    assert first.count() == catalog_writer.storage_rows(rows).distinct().count()
    assert catalog_writer.delta_append(rows, catalog).count() == 0
    assert read_catalog(spark, catalog).count() == first.count()


def test_delta_append_identity_rules(spark, scratch):
    base = awkward(spark)
    catalog = str(scratch / "cat")
    catalog_writer.delta_append(base, catalog)
    renamed = base.where(F.col("symbol") == "BBB").withColumn("long_name", F.lit("New name"))
    moved = base.where(F.col("symbol") == "BBB").withColumn("sector", F.lit("Other sector"))
    assert catalog_writer.delta_append(renamed, catalog).count() == 1
    assert catalog_writer.delta_append(moved, catalog).count() == 0


def test_missing_catalog_makes_everything_new(spark, scratch):
    rows = awkward(spark)
    assert catalog_writer.delta_append(rows, str(scratch / "none")).count() == 2
