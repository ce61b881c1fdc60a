"""Parallel reads of a catalog kept in a database.

A plain JDBC read sends one query through one task. Given the first and last load date, Spark reads
ranges of dates at once, each with a query of its own. Rows without a date are in the first range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickerlake.schema import CATALOG_COLUMNS

FETCH_ROWS = 10_000


def parallel_options(first: dt.date | None, last: dt.date | None, tasks: int) -> dict[str, str]:
    """JDBC options that split a table into ranges of ``added``, at most ``tasks`` and one for each day.

    Without dates, as in an empty table, the read isn't split.
    """
    options = {"fetchsize": str(FETCH_ROWS)}
    if first is None or last is None or tasks < 2 or first == last:
        return options
    end = last + dt.timedelta(days=1)
    parts = min(tasks, (end - first).days)
    return options | {"partitionColumn": "added", "lowerBound": first.isoformat(), "upperBound": end.isoformat(), "numPartitions": str(parts)}


def read_database_table(spark: SparkSession, url: str, table: str, tasks: int | None = None, **connection: str) -> DataFrame:
    """The catalog rows of a database table, read by ``tasks`` tasks (default: as many as run at once)."""
    reader = spark.read.format("jdbc").options(url=url, **connection)
    span = reader.option("query", f"SELECT min(added) AS first, max(added) AS last FROM {table}").load().first()
    options = parallel_options(span["first"], span["last"], tasks or spark.sparkContext.defaultParallelism)
    whole = spark.read.format("jdbc").options(url=url, dbtable=table, **connection, **options)
    return whole.load().select(*CATALOG_COLUMNS)
