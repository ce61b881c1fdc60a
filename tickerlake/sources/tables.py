"""Source tables of a catalog job, read with their declared schemas.

A job receives search responses, validation answers, three fetch-module responses, the stored
catalog and ingest requests. Each is a Parquet table named after its content in one folder.
Reading with the declared schema keeps column types stable and lets Spark prune columns and push
filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerlake.schema import SOURCE_SCHEMAS


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table, ``<folder>/<name>.parquet``, with its declared schema."""
    schema = SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Sources:
    """The provider tables a discovery run draws on.

    ``hits`` are raw search responses, ``validations`` the validation answers, and the three
    module tables the raw fetch responses. All are lazy DataFrames.
    """

    hits: DataFrame
    validations: DataFrame
    quote_type: DataFrame
    quotes: DataFrame
    profile: DataFrame


def read_sources(spark: SparkSession, folder: str) -> Sources:
    return Sources(
        hits=read_source(spark, folder, "lookup_hits"),
        validations=read_source(spark, folder, "validations"),
        quote_type=read_source(spark, folder, "quote_type_responses"),
        quotes=read_source(spark, folder, "quote_responses"),
        profile=read_source(spark, folder, "profile_responses"),
    )
