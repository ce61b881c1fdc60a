"""Streaming export: follow an append-only catalog and write each new row once, by type.

The catalog is read as a file stream with its declared schema and written with the JSON Lines
file sink into one folder per asset type. The sink records committed files in its own log and
the query records its progress in the checkpoint, so a restart resumes where it stopped and a
row is neither dropped nor written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlake.schema import CATALOG_COLUMNS, CATALOG_SCHEMA
from tickerlake.sinks.export import FOLDER_COLUMN, JSON_WRITE_OPTIONS


def appended_catalog_rows(
    spark: SparkSession, catalog_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the rows appended to the catalog at ``catalog_path``.

    Rewriting a catalog gives it new files, which the stream would take for new rows. To follow a
    catalog that is compacted, pass the folders of its append log, ``append_log(path) + "/*"``.
    """
    reader = spark.readStream.schema(CATALOG_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(catalog_path).select(*CATALOG_COLUMNS)


def start_catalog_export(
    rows: DataFrame,
    out: str,
    checkpoint_location: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Starts writing the streamed catalog rows to ``out/asset_type=<type>/`` as JSON Lines."""
    writer = (
        rows.withColumn(FOLDER_COLUMN, F.col("type"))
        .writeStream.format("json")
        .options(**JSON_WRITE_OPTIONS)
        .partitionBy(FOLDER_COLUMN)
        .option("path", out)
        .option("checkpointLocation", checkpoint_location)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
