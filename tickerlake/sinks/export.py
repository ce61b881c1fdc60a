"""Exporting the catalog by asset type as CSV or JSON Lines.

Each type goes to its own folder of part files, ``<out>/asset_type=<type>/``, written by one
parallel job; the rows keep their ``type`` column. Formats are chosen so that every value reads
back unchanged with the catalog schema:

* CSV has a header, doubles quotes inside quoted values, and trims nothing. A null is an empty
  unquoted field and an empty string an empty quoted one (``""``); the reader tells them apart
  by mapping only unquoted empties to null.
* JSON Lines writes every field, nulls included.

Timestamps keep microseconds in both.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.schema import ASSET_TYPES, CATALOG_COLUMNS, CATALOG_SCHEMA
from tickerlake.sinks.table_store import TableStore

FORMATS = ("csv", "json")
FOLDER_COLUMN = "asset_type"
_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Read-side token for an unquoted empty CSV field; an empty quoted field stays an empty string.
_CSV_NULL_TOKEN = "\u0000"

_COMMON = {"timestampNTZFormat": _NTZ_FORMAT, "timestampFormat": _TS_FORMAT, "dateFormat": "yyyy-MM-dd"}
CSV_WRITE_OPTIONS = {
    **_COMMON,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": "true", "nullValue": _CSV_NULL_TOKEN, "mode": "FAILFAST"}
JSON_WRITE_OPTIONS = {**_COMMON, "ignoreNullFields": "false", "encoding": "UTF-8"}
JSON_READ_OPTIONS = {**_COMMON, "mode": "FAILFAST"}


def check_format(fmt: str) -> str:
    if fmt not in FORMATS:
        raise ValueError(f"unknown export format {fmt!r}; expected one of {', '.join(FORMATS)}")
    return fmt


def write_export(rows: DataFrame, out: str, fmt: str = "csv", mode: str = "errorifexists") -> str:
    """Writes ``rows`` to one folder per asset type under ``out`` and returns ``out``."""
    check_format(fmt)
    keyed = rows.select(*CATALOG_COLUMNS).withColumn(FOLDER_COLUMN, F.col("type"))
    writer = keyed.write.mode(mode).partitionBy(FOLDER_COLUMN)
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(out)
    else:
        writer.options(**JSON_WRITE_OPTIONS).json(out)
    return out


def read_export(spark: SparkSession, out: str, fmt: str = "csv") -> DataFrame:
    """Reads an export back with the catalog schema; a missing folder reads as empty."""
    check_format(fmt)
    reader = spark.read.schema(CATALOG_SCHEMA)
    try:
        if fmt == "csv":
            df = reader.options(**CSV_READ_OPTIONS).csv(out)
        else:
            df = reader.options(**JSON_READ_OPTIONS).json(out)
    except AnalysisException as error:
        condition = error.getCondition() if hasattr(error, "getCondition") else error.getErrorClass()
        if condition == "PATH_NOT_FOUND":
            return spark.createDataFrame([], CATALOG_SCHEMA)
        raise
    return df.select(*CATALOG_COLUMNS)


def export_catalog(
    catalog: DataFrame, out: str, types: Iterable[str] = ASSET_TYPES, fmt: str = "csv"
) -> str:
    """Exports the chosen asset types; an unknown format is rejected before anything is written."""
    check_format(fmt)
    chosen = catalog.where(F.col("type").isin(list(types)))
    return write_export(chosen, out, fmt)


def export_tables(store: TableStore, out: str, types: Iterable[str] = ASSET_TYPES, fmt: str = "csv") -> str:
    """Exports the chosen asset types from their tables; a type without a table gives no rows."""
    check_format(fmt)
    chosen = list(types)
    return export_catalog(store.stored(chosen), out, chosen, fmt)


def parse_types(types: str | Iterable[str] | None) -> list[str]:
    """Types as a list; a comma-separated string is split and trimmed, None means all."""
    if types is None:
        return list(ASSET_TYPES)
    if isinstance(types, str):
        return [t.strip() for t in types.split(",") if t.strip()]
    return list(types)
