"""Exact top-k search by inner product over vectors ordered by length.

Vectors are stored from the longest to the shortest, in blocks, with coordinates rotated by the
singular vectors of the whole table so that the first few hold most of every product. For a block,
the product over those coordinates plus the product of the remaining lengths (Cauchy-Schwarz)
bounds every score from above. Candidates and queries whose bound lies below the k-th score
already found are skipped; the others get their exact integer product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.storage import stage

SCALE = 64
HEAD = 16
BLOCK = 4096
# Queries handled in one pass over the table; their vectors travel to every task.
QUERIES_PER_PASS = 20_000
# Fewer queries if their vectors hold more numbers than this.
NUMBERS_PER_PASS = 4_000_000
# Queries compared with a block at a time; several arrays hold a number for each such pair.
COMPARED = 512
# Products of doubles are exact whole numbers below this.
EXACT_BELOW = 2.0**53
NO_SCORE = np.iinfo(np.int64).min


def whole_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, v, length): components times 64, rounded down; unusable vectors and repeats left out.

    A vector is unusable if it or its id is null, or if a component is null, NaN or infinite.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    kept = table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    return kept.select("vec_id", v.alias("v")).distinct().withColumn("length", length)


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of the table, from its width x width matrix of summed products."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch.column("v"), width)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(total.tolist())], names=["i", "row"])

    rows = vectors.select("v").mapInArrow(products, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "x"))
    summed = rows.groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas()
    gram = np.zeros((width, width))
    gram[summed["i"], summed["j"]] = summed["x"]
    return np.linalg.eigh(gram)[1][:, ::-1]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    sizes = np.asarray(pc.list_value_length(column))
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


class _Search:
    """The best ``k`` candidates of each query, over blocks of ever shorter vectors."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, turn: np.ndarray, k: int):
        self.ids, self.queries, self.k, self.turn = ids, queries, k, turn
        turned = queries @ turn
        self.head, self.rest = turned[:, :HEAD], np.linalg.norm(turned[:, HEAD:], axis=1)
        self.length = np.linalg.norm(queries, axis=1)
        self.scores = np.full((len(ids), k), NO_SCORE)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare all queries with more candidates, ``COMPARED`` queries at a time."""
        floor = self.scores[:, -1].astype(float)
        highest = self.length * np.linalg.norm(vectors, axis=1).max(initial=0)
        floor -= 1e-3 + 1e-12 * highest  # more than the rounding errors of bounds
        asked = np.flatnonzero(highest >= floor)
        if not len(asked) or not len(ids):
            return
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        turned = vectors @ self.turn
        head, rest = turned[:, :HEAD].T, np.linalg.norm(turned[:, HEAD:], axis=1)
        for i in range(0, len(asked), COMPARED):
            some = asked[i : i + COMPARED]
            near = self.head[some] @ head + np.outer(self.rest[some], rest) >= floor[some, None]
            some, at = some[near.any(1)], near.any(0)
            if len(some):
                self._score(some, highest[some].max(), ids[at], vectors[at])

    def _score(self, asked: np.ndarray, highest: float, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Merge the exact products of some queries and candidates, by ascending id, into the best."""
        queries, own = self.queries[asked], self.ids[asked, None] == ids
        if highest * len(ids) < EXACT_BELOW:
            exact = queries @ vectors.T
            exact[own] = NO_SCORE
            # With ids ascending, one number orders by score, then by smaller id.
            ranked = exact * len(ids) - np.arange(len(ids))
            best = np.argpartition(-ranked, min(self.k, len(ids)) - 1, axis=1)[:, : self.k]
        else:
            exact = queries.astype(np.int64) @ vectors.astype(np.int64).T
            exact[own] = NO_SCORE
            best = np.argsort(~exact, axis=1, kind="stable")[:, : self.k]
        scores = np.hstack([self.scores[asked], np.take_along_axis(exact, best, 1).astype(np.int64)])
        found = np.hstack([self.found[asked], ids[best]])
        order = np.lexsort((found, ~scores), axis=1)[:, : self.k]
        self.scores[asked], self.found[asked] = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)


def top_inner_products(table: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` highest inner products.

    Every usable row but the query itself is a candidate; ties go to the smaller vec_id. Repeated
    rows count once, shorter vectors are read as followed by zeros, and an empty table gives an
    empty result. Scores are exact as long as they fit 64 bits. Queries are handled in
    passes of up to ``QUERIES_PER_PASS``, each pass reading all rows, so the driver never holds more.
    """
    spark = table.sparkSession
    vectors = stage(whole_vectors(table).repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length")), "vectors")
    width = vectors.agg(F.max(F.size("v"))).first()[0] or 0
    schema = "query_id long, rank int, vec_id long, score long"
    if not width:
        return spark.createDataFrame([], schema)
    turn = rotation(vectors, width)
    # Tasks see their blocks in order of length; a first look at the longest gives them a floor.
    longest = vectors.orderBy(F.desc("length"), "vec_id").limit(BLOCK).toArrow()
    asked = vectors.where(is_query).count()
    passes = -(-asked // max(1, min(QUERIES_PER_PASS, NUMBERS_PER_PASS // width)))
    results = []
    for n in range(passes):
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == n
        rows = vectors.where(is_query & mine).select("vec_id", "v").toArrow().combine_chunks()
        column = rows.column("v").combine_chunks()
        search = _Search(rows.column("vec_id").to_numpy(), _matrix(column, width), turn, k)
        search.add(longest.column("vec_id").to_numpy(), _matrix(longest.column("v").combine_chunks(), width))
        floor = search.scores[:, -1].copy()
        shared = spark.sparkContext.broadcast((search.ids, search.queries, floor))

        def look(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, queries, floor = shared.value
            own = _Search(ids, queries, turn, k)
            own.scores[:] = np.maximum(floor, NO_SCORE + 1)[:, None] - 1  # a score equal to the floor may still win by its id
            for batch in batches:
                for i in range(0, len(batch), BLOCK):
                    part = batch.slice(i, BLOCK)
                    own.add(part.column("vec_id").to_numpy(), _matrix(part.column("v"), width))
            real = (own.found < np.iinfo(np.int64).max) & (own.scores > NO_SCORE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, real.sum(1))), pa.array(own.found[real]), pa.array(own.scores[real])],
                names=["query_id", "vec_id", "score"],
            )

        results.append(stage(vectors.select("vec_id", "v").mapInArrow(look, "query_id long, vec_id long, score long"), "near"))
        shared.destroy()
    if not results:
        return spark.createDataFrame([], schema)
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")).alias("rank")
    return found.select("query_id", rank, "vec_id", "score").where(F.col("rank") <= k)
