"""Callable providers and the retry loop, with made-up providers built by the tests."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.operators.responses import retry_until_complete, union_attempts, union_modules
from tickerlake.sources.providers import fetch_with

ANSWER = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("request_size", T.LongType())])


def echo_provider():
    """A made-up provider answering every key and reporting how many keys it was sent.

    Built inside a function so that Spark ships it to the Python workers by value.
    """

    def answer(keys: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"symbol": keys["symbol"], "request_size": len(keys)})

    return answer


def test_no_request_carries_more_than_500_keys(spark):
    keys = spark.range(1001).select(F.format_string("K%04d", "id").alias("symbol")).coalesce(1)
    answers = fetch_with(keys, echo_provider(), ANSWER).collect()
    assert len(answers) == 1001
    assert max(r.request_size for r in answers) <= 500


def test_concurrency_spreads_requests(spark):
    keys = spark.range(40).select(F.format_string("K%02d", "id").alias("symbol"))
    answers = fetch_with(keys, echo_provider(), ANSWER, max_keys=7, concurrency=4)
    assert answers.count() == 40
    assert answers.agg(F.max("request_size")).first()[0] <= 7


def test_retry_asks_only_for_missing_keys(spark):
    # Made-up answers: key Ki is answered from call i on; K5 would need a fifth call.
    keys = spark.createDataFrame([(f"K{i}",) for i in (1, 2, 4, 5)], "symbol string")

    def fetch(call, missing):
        asked = missing.withColumn("asked_on", F.lit(call))
        return asked.where(F.substring("symbol", 2, 1).cast("int") <= call)

    answered, unanswered = retry_until_complete(keys, fetch)
    got = {r.symbol: r.answered_on for r in answered.collect()}
    assert got == {"K1": 1, "K2": 2, "K4": 4}
    assert [r.symbol for r in unanswered.collect()] == ["K5"]
    assert all(r.asked_on == r.answered_on for r in answered.collect())


def test_retry_stops_once_everything_is_answered(spark):
    keys = spark.createDataFrame([("A",), ("B",)], "symbol string")
    calls = []

    def fetch(call, missing):
        calls.append(call)
        return missing

    answered, unanswered = retry_until_complete(keys, fetch)
    assert calls == [1] and answered.count() == 2 and unanswered.count() == 0


def test_union_fills_missing_columns_with_nulls(spark):
    a = spark.createDataFrame([("A", 1)], "symbol string, x int")
    b = spark.createDataFrame([("B", "q")], "symbol string, y string")
    rows = {r.symbol: (r.x, r.y) for r in union_attempts([a, b]).collect()}
    assert rows == {"A": (1, None), "B": (None, "q")}
    modules = union_modules([{"m1": a}, {"m1": a, "m2": b}])
    assert modules["m1"].count() == 2 and modules["m2"].count() == 1
