"""Groups of members that share values, directly or through other members.

Members are never paired: each is tied to its values only. In every turn each value names one of its
members, chosen by a hash that changes with the turn, and each member takes the best name that its
values offer. Members with one name are then one member. The number of turns grows with the logarithm
of the longest chain, and a value that most members share costs no more than any other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.spread import spread_join
from tickerlake.session import materialize


def _best(column: str, turn: int) -> Column:
    """The value of ``column`` that comes first in the turn's order."""
    return F.min(F.struct(F.xxhash64(column, F.lit(turn)).alias("place"), F.col(column).alias("name")))["name"]


def shared_value_groups(links: DataFrame) -> DataFrame:
    """(member, first, size) for the rows (member, value) of ``links``: the smallest member of each
    member's group and the number of members in it. Rows with a null link nothing."""
    known = links.where("member IS NOT NULL AND value IS NOT NULL").select("member", "value").distinct()
    members = materialize(links.where("member IS NOT NULL").select("member").distinct())
    held, turns = materialize(known), []
    while True:
        named = held.groupBy("value").agg(_best("member", len(turns)).alias("name"), F.min("member").alias("low"), F.max("member").alias("high"))
        offers = materialize(spread_join(held, named.where("low < high").select("value", "name"), "value"))
        if offers.isEmpty():
            break
        moves = materialize(offers.groupBy("member").agg(_best("name", len(turns)).alias("into")))
        turns.append(moves)
        moved = spread_join(offers.select("member", "value"), moves, "member")
        held = materialize(moved.select(F.col("into").alias("member"), "value").distinct())
    if not turns:
        return members.select("member", F.col("member").alias("first"), F.lit(1).cast("long").alias("size"))
    found = turns.pop().select("member", F.col("into").alias("root"))
    for moves in reversed(turns):
        later = found.withColumnRenamed("member", "into")
        found = materialize(spread_join(moves, later, "into", "left").select("member", F.coalesce("root", "into").alias("root")))
    groups = found.groupBy("root").agg(F.min("member").alias("first"), F.count(F.lit(1)).alias("size"))
    joined = spread_join(materialize(found), groups, "root").select("member", "first", "size")
    return members.join(joined, "member", "left").select(
        "member", F.coalesce("first", "member").alias("first"), F.coalesce("size", F.lit(1).cast("long")).alias("size")
    )
