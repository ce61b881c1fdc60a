"""Search terms: generation, caller-supplied keys, a seeded shuffle and batching.

The term space of query length ``L`` is every string of 1..L characters over the 38-character
search alphabet: 38, 1,482, 56,354 and 2,141,490 terms for L = 1..4. Terms get a dense index in
generation order; the shuffle is an affine permutation of that index, so the batch of any term
can be computed from the term alone, without sorting or joining the generated space.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.columns import col_of, normalized_type, term_index, terms_before_length
from tickerlake.schema import ASSET_TYPES, DEFAULT_BATCH_SIZE, SEARCH_ALPHABET

_BASE = len(SEARCH_ALPHABET)


def term_count(query_length: int) -> int:
    """Number of terms of length 1..``query_length``."""
    return terms_before_length(query_length + 1)


def search_terms(spark: SparkSession, query_length: int) -> DataFrame:
    """All terms of length 1..``query_length`` as ``(term_id long, term string)``.

    One ``spark.range`` per length, each id split into base-38 digits; nothing is built on the
    driver, so length 4 (2.1 M terms) is as cheap to declare as length 1.
    """
    if query_length < 1:
        raise ValueError("query_length must be at least 1")
    alphabet = F.lit(SEARCH_ALPHABET)
    parts = []
    for n in range(1, query_length + 1):
        r = F.col("id")
        chars = [
            F.substring(alphabet, ((r / F.lit(_BASE ** (n - 1 - i))).cast("long") % _BASE + 1).cast("int"), 1)
            for i in range(n)
        ]
        parts.append(
            spark.range(_BASE**n).select(
                (F.col("id") + F.lit(terms_before_length(n))).alias("term_id"),
                F.concat(*chars).alias("term"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


def permutation(n: int, seed: int) -> tuple[int, int]:
    """Coefficients ``(a, b)`` of the permutation ``i -> (a * i + b) mod n`` chosen by ``seed``."""
    if n <= 1:
        return 1, 0
    rng = random.Random(seed)
    while True:
        a = rng.randrange(1, n)
        if math.gcd(a, n) == 1:
            return a, rng.randrange(n)


def term_position(term: str | Column, query_length: int, seed: int) -> Column:
    """Position of a term after the seeded shuffle, 0-based; null for terms outside the space."""
    n = term_count(query_length)
    a, b = permutation(n, seed)
    return F.pmod(term_index(term, query_length) * F.lit(a) + F.lit(b), F.lit(n))


def batch_of_position(position: str | Column, batch_size: int) -> Column:
    """Batch number, from 1, of a shuffled position: consecutive runs of ``batch_size`` terms."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    return (F.floor(col_of(position) / F.lit(batch_size)) + 1).cast(T.IntegerType())


def term_batch(term: str | Column, query_length: int, batch_size: int, seed: int) -> Column:
    return batch_of_position(term_position(term, query_length, seed), batch_size)


def batch_count(query_length: int, batch_size: int) -> int:
    return -(-term_count(query_length) // batch_size)


def shuffle_terms(terms: DataFrame, query_length: int, seed: int = 0) -> DataFrame:
    """Adds the shuffled ``position`` of each generated term (a dense 0..N-1 permutation)."""
    n = term_count(query_length)
    a, b = permutation(n, seed)
    return terms.withColumn("position", F.pmod(F.col("term_id") * F.lit(a) + F.lit(b), F.lit(n)))


def batch_terms(shuffled: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Adds ``batch``: every term lands in exactly one batch, numbered from 1."""
    return shuffled.withColumn("batch", batch_of_position("position", batch_size))


def split_keys(c: str | Column) -> Column:
    """Comma-separated keys as an array, elements kept verbatim (no trimming, empties kept)."""
    return F.split(col_of(c), ",", -1)


def input_keys(requests: DataFrame) -> DataFrame:
    """One row per key of each request: its search terms, or else its symbols.

    Terms win when a request gives both; a request with neither gives no rows. ``position``
    counts the elements of the string from 1.
    """
    terms = F.col("lookup_queries")
    symbols = F.col("symbols")
    has_terms = terms.isNotNull() & (terms != F.lit(""))
    has_symbols = symbols.isNotNull() & (symbols != F.lit(""))
    kind = F.when(has_terms, F.lit("term")).when(has_symbols, F.lit("symbol"))
    keys = F.when(has_terms, terms).when(has_symbols, symbols)
    return (
        requests.select("request_id", kind.alias("kind"), split_keys(keys).alias("keys"))
        .where(F.col("kind").isNotNull())
        .select("request_id", "kind", F.posexplode("keys").alias("pos", "key"))
        .select(
            "request_id",
            "kind",
            (F.col("pos") + 1).cast(T.IntegerType()).alias("position"),
            "key",
        )
    )


def requested_types(c: str | Column) -> Column:
    """A request's comma-separated asset types as a distinct array of known types.

    Elements are trimmed and lower-cased; empty or unknown ones are ignored, and null means all
    asset types.
    """
    x = col_of(c)
    known = F.filter(
        F.transform(split_keys(x), lambda e: normalized_type(e)),
        lambda e: e.isin(list(ASSET_TYPES)),
    )
    return F.when(x.isNull(), F.array(*[F.lit(t) for t in ASSET_TYPES])).otherwise(
        F.array_distinct(known)
    )
