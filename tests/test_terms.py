"""The search-term space, its shuffle and batches, and caller-supplied keys."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from tickerlake.functions.columns import is_search_term, term_index
from tickerlake.operators import terms
from tickerlake.schema import SEARCH_ALPHABET


@pytest.mark.parametrize("length,count", [(1, 38), (2, 1482), (3, 56354), (4, 2141490)])
def test_term_space_sizes(spark, length, count):
    assert terms.term_count(length) == count
    generated = terms.search_terms(spark, length)
    assert generated.count() == count
    if length <= 3:
        assert generated.select("term").distinct().count() == count


def test_terms_follow_generation_order_and_index(spark):
    expected = ["".join(p) for n in (1, 2) for p in itertools.product(SEARCH_ALPHABET, repeat=n)]
    rows = terms.search_terms(spark, 2).orderBy("term_id").collect()
    assert [r.term for r in rows] == expected
    assert [r.term_id for r in rows] == list(range(len(expected)))
    mismatched = terms.search_terms(spark, 3).where(term_index("term", 3) != F.col("term_id")).count()
    assert mismatched == 0


def test_search_term_predicate(spark):
    df = spark.createDataFrame([("ab",), ("A",), ("a b",), ("",), ("abc",), ("é",), (None,), ("-.",)], "term string")
    got = {r.term: r.ok for r in df.select("term", is_search_term("term", 2).alias("ok")).collect()}
    assert got == {"ab": True, "A": False, "a b": False, "": False, "abc": False, "é": False, None: None, "-.": True}


@pytest.mark.parametrize("seed", [0, 1, 42])
def test_shuffle_is_a_permutation(spark, seed):
    shuffled = terms.shuffle_terms(terms.search_terms(spark, 2), 2, seed)
    positions = [r.position for r in shuffled.collect()]
    assert sorted(positions) == list(range(1482))
    by_term = shuffled.where(terms.term_position("term", 2, seed) != F.col("position")).count()
    assert by_term == 0


@pytest.mark.parametrize("batch_size,batches", [(741, 2), (1000, 2), (2000, 1)])
def test_batches_hold_every_term_once(spark, batch_size, batches):
    batched = terms.batch_terms(terms.shuffle_terms(terms.search_terms(spark, 2), 2), batch_size)
    counts = {r.batch: r["count"] for r in batched.groupBy("batch").count().collect()}
    assert sorted(counts) == list(range(1, batches + 1))
    assert sum(counts.values()) == 1482
    assert terms.batch_count(2, batch_size) == batches


def test_input_keys_split_verbatim(spark):
    # Made-up requests: padded, empty and repeated elements, and both keys given.
    requests = spark.createDataFrame(
        [(1, "a, b,,a", "X"), (2, "", " Y ,y"), (3, None, None), (4, None, "")],
        "request_id long, lookup_queries string, symbols string",
    )
    rows = [tuple(r) for r in terms.input_keys(requests).orderBy("request_id", "position").collect()]
    assert rows == [
        (1, "term", 1, "a"), (1, "term", 2, " b"), (1, "term", 3, ""), (1, "term", 4, "a"),
        (2, "symbol", 1, " Y "), (2, "symbol", 2, "y"),
    ]


def test_requested_types(spark):
    df = spark.createDataFrame([(" Equity,etf,,stock, etf",), (None,), (",,",)], "types string")
    got = [r.t for r in df.select(terms.requested_types("types").alias("t")).collect()]
    assert got[0] == ["equity", "etf"]
    assert len(got[1]) == 7
    assert got[2] == []
