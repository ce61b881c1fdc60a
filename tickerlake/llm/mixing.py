"""Mixing sources to target weights without sorting documents.

Every document has a hash. Words are summed by source and hash bucket; the running sum shows the
bucket in which a source's budget ends, and only that bucket is summed again, by finer buckets.
After three steps the threshold is exact to 2^-36 of the hash range, and a document is taken when
its hash lies below it. A smaller budget has a lower threshold, so its documents are a subset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.storage import WORD, stage, whole_text

MAX_REPEATS = 3
LEVEL_BITS = 12
LEVELS = 3


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) for rows of (source, size).

    Sources ordered by code point, null last, weigh 1, 2, 3, repeating, and share the sum of all
    sizes. No target exceeds three times its source's size; what is over is shared again by weight.
    The share per unit of weight is found from the sources ordered by the share that fills them up.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = ((F.row_number().over(order) - 1) % 3 + 1).cast("double")
    weighed = totals.withColumn("weight", weight).withColumn("most", F.lit(float(MAX_REPEATS)) * F.col("source_size"))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    shared = weighed.withColumn("place", F.row_number().over(filling)).withColumn("share", share)
    # The share holds from the first source on that it doesn't fill up.
    fits = F.when(F.col("share") * F.col("weight") <= F.col("most"), F.struct("place", "share"))
    level = F.min(fits).over(everything)["share"]
    return shared.withColumn("target", F.least("most", F.coalesce(level * F.col("weight"), "most"))).select(
        "source", "source_size", "target"
    )


def _prefix(level: int) -> Column:
    """The leading bits of a document's hash, ``LEVEL_BITS`` for each level."""
    return F.shiftright("hash", LEVEL_BITS * (LEVELS - level))


def budget_thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, threshold): documents hashed below it sum to nearly the source's budget.

    ``rows`` holds source, size and hash; ``budgets`` holds source and need.
    """
    at = budgets.select("source", "need", F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("taken"))
    for level in range(1, LEVELS + 1):
        inside = rows.withColumnRenamed("source", "of").join(
            at, F.col("of").eqNullSafe(F.col("source")) & (_prefix(level - 1) == F.col("start"))
        )
        buckets = inside.groupBy("source", _prefix(level).alias("bucket")).agg(
            F.sum("size").alias("words"), F.first("need").alias("need"), F.first("taken").alias("taken")
        )
        upto = Window.partitionBy("source").orderBy("bucket")
        summed = buckets.withColumn("above", F.col("taken") + F.sum("words").over(upto))
        # The first bucket whose sum passes the budget holds the boundary.
        first = summed.where(F.col("above") > F.col("need")).groupBy("source").agg(
            F.min_by(F.struct("need", "bucket", (F.col("above") - F.col("words")).alias("below"), "above"), "bucket").alias("b")
        )
        at = stage(first.select("source", "b.need", F.col("b.bucket").alias("start"), F.col("b.below").alias("taken"), "b.above"), f"mix-level-{level}")
    nearer = F.col("above") - F.col("need") < F.col("need") - F.col("taken")
    return at.select("source", (F.col("start") + nearer.cast("long")).alias("threshold"))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies, row.

    A document is taken as many whole times as its source's target asks for, and once more when
    its hash lies below the source's threshold; never more than three times. The hash depends on
    the seed, the id and the text's size alone, so reruns agree. Repeated rows are taken alike.
    """
    keyed = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source",
        F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"),
    )
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 64 - LEVEL_BITS * LEVELS)
    rows = stage(keyed.withColumn("hash", hashed), "mix-sizes")
    targets = source_targets(rows).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size") + 1e-12), F.lit(MAX_REPEATS))).otherwise(0)
    )
    targets = stage(targets.withColumn("need", F.col("target") - F.col("whole") * F.col("source_size")), "mix-targets")
    bounds = budget_thresholds(rows, targets.where("need > 0"))
    limits = targets.withColumnRenamed("source", "named").join(
        bounds, F.col("named").eqNullSafe(F.col("source")), "left"
    ).drop("source")
    limits = stage(limits, "mix-limits")
    once_more = F.coalesce(F.col("hash") < F.col("threshold"), F.lit(False)).cast("int")
    copies = F.least(F.col("whole") + once_more, F.lit(MAX_REPEATS)).cast("int")
    return rows.join(limits, F.col("source").eqNullSafe(F.col("named"))).select(
        "row", "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )
