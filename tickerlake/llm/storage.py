"""Intermediate tables and text expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.session import scratch_path

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
# Whether Spark removes a query's shuffle files as soon as it has ended.
REMOVES_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once, written as Parquet under the checkpoint directory and read back.

    Unlike a cached or locally checkpointed table it survives the loss of executors, and unlike
    ``checkpoint()`` it computes the plan once and keeps the columns readable one by one. What was
    shuffled for it is removed at once: otherwise the shuffle files of all steps would stay on disk
    until the driver happens to collect its garbage.
    """
    path, conf = scratch_path(df.sparkSession, label), df.sparkSession.conf
    before = conf.get(REMOVES_SHUFFLES, "false")
    conf.set(REMOVES_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(REMOVES_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The column as text, null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))
