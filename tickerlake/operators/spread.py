"""Joins and numberings that no single task has to carry, however uneven the keys are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import materialize

# Rows of one key that one task of a join may get.
HOT_ROWS = 100_000


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``lookup``, which has each key once; ``how`` is inner or left.

    Keys with over ``HOT_ROWS`` rows are looked up by broadcast, so their rows stay where they are.
    There can't be more of them than one for every ``HOT_ROWS`` rows, which bounds the broadcast. All
    other keys are shuffled as usual, and rows without a key not at all. ``rows`` is read several times
    and should be stored.
    """
    if how == "left":
        found = spread_join(rows.where(F.col(key).isNotNull()), lookup, key, "_left")
        return found.unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)
    how = how.lstrip("_")
    counted = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    hot = materialize(counted.where(F.col("_rows") > HOT_ROWS).select(key))
    if hot.isEmpty():
        return rows.join(lookup, key, how)
    of_hot = lookup.join(F.broadcast(hot), key, "left_semi")
    spread = rows.join(F.broadcast(hot), key, "left_semi").join(F.broadcast(of_hot), key, how)
    return spread.unionByName(rows.join(F.broadcast(hot), key, "left_anti").join(lookup, key, how))


def numbered(rows: DataFrame, order: str, within: str, name: str = "number") -> DataFrame:
    """``rows`` with their number from 1 in ascending ``order``, counted anew for each ``within``.

    Rows are dealt to ranges, each range is counted and numbered on its own, and the counts of the
    ranges before it are added. So no task sorts more than a range, and only one count for each range
    is brought together. The pairs of ``within`` and ``order`` should be unique, and not null.
    """
    ranged = materialize(rows.repartitionByRange(within, order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy(within, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(within, "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(within, "_range").orderBy(order))
    placed = ranged.withColumn(name, place).join(F.broadcast(offsets), [within, "_range"])
    return placed.withColumn(name, F.col(name) + F.col("_before")).select(*rows.columns, name)
