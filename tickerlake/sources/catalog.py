"""Opening the stored catalog.

The catalog is Hive-partitioned Parquet (``type=/market=/exchange=``) on any Hadoop file system,
or a single Parquet file. It is always read with the declared schema: inference would turn an
exchange ``007`` into a number and an all-null column into ``void``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.schema import CATALOG_COLUMNS, CATALOG_SCHEMA


def empty_catalog(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], CATALOG_SCHEMA)


def _is_missing_path(error: AnalysisException) -> bool:
    condition = error.getCondition() if hasattr(error, "getCondition") else error.getErrorClass()
    return condition == "PATH_NOT_FOUND"


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Every stored row with the 30 catalog columns; a location that does not exist is empty.

    Only a missing location counts as an empty catalog. Any other read error is raised, since
    treating it as "nothing stored" would make the next append store everything again.
    """
    try:
        df = spark.read.schema(CATALOG_SCHEMA).parquet(path)
    except AnalysisException as error:
        if _is_missing_path(error):
            return empty_catalog(spark)
        raise
    return df.select(*CATALOG_COLUMNS)


def read_catalog_types(spark: SparkSession, path: str, types: Iterable[str]) -> DataFrame:
    """The stored rows of the given asset types; on a partitioned catalog only their folders
    are listed and read."""
    return read_catalog(spark, path).where(F.col("type").isin(list(types)))


def stored_keys(catalog: DataFrame) -> DataFrame:
    """The distinct ``(type, symbol)`` pairs already stored: the novelty check ignores exchange."""
    return catalog.select("type", "symbol").distinct()
