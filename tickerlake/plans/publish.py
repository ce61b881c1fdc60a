"""Writing catalog rows out: the partitioned Parquet layout and the per-type exports.

Each job writes to ``out`` (by default a new folder under the session's checkpoint directory)
and returns the rows as read back with the catalog schema, which is how a round trip is
checked.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tickerlake.session import scratch_path
from tickerlake.sinks.catalog_writer import write_partitioned
from tickerlake.sinks.export import check_format, export_catalog, parse_types, read_export, write_export
from tickerlake.sources.catalog import read_catalog
from tickerlake.sources.tables import read_source


def partitioned_write_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the folder's catalog rows as the partitioned catalog and reads it back."""
    out = out or scratch_path(spark, "partitioned-write")
    write_partitioned(read_source(spark, folder, "catalog_rows"), out, mode="errorifexists")
    return read_catalog(spark, out)


def export_csv_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "export-csv")
    write_export(read_source(spark, folder, "catalog_rows"), out, "csv")
    return read_export(spark, out, "csv")


def export_json_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or scratch_path(spark, "export-json")
    write_export(read_source(spark, folder, "catalog_rows"), out, "json")
    return read_export(spark, out, "json")


def export_catalog_job(
    spark: SparkSession,
    folder: str,
    types: str | Iterable[str] | None = None,
    fmt: str = "csv",
    out: str | None = None,
) -> DataFrame:
    """Exports the chosen types (comma-separated or a list; default all) as CSV or JSON Lines."""
    check_format(fmt)
    out = out or scratch_path(spark, f"export-{fmt}")
    export_catalog(read_source(spark, folder, "catalog_rows"), out, parse_types(types), fmt)
    return read_export(spark, out, fmt)
