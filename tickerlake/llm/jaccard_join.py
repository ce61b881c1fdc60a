"""Exact near-duplicate groups: documents whose shingle sets have a Jaccard similarity of 0.75.

Sets are compared by prefix filtering. Shingles are ordered alike for all sets, frequent ones last;
two similar sets share a shingle among the first quarter of either, and two shingles if that prefix
is one longer. Rare shingles are indexed alone, frequent ones only in pairs, so a passage that many
documents quote brings none of them together unless they consist of such passages.

Large sets are cut into parts by their hashes. If two sets are similar, then so is one of their
parts at least, hence every part is indexed like a set of its own. A key thus stands for a part small
enough for a few parity bits to tell whether it resembles another set's.

Sets that share an index key are first compared with a few leaders each, and what is linked is
grouped. This is repeated with other leaders while it joins groups. Only keys that still lie in
several groups are then searched for pairs across groups. So a group of near copies needs a few
comparisons a member, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.components import connected_components
from tickerlake.llm.pieces import text_slices
from tickerlake.llm.shingles import ODD, mix, set_hash, shingle_sets
from tickerlake.llm.storage import stage, whole_text

# Shingles indexed in pairs, at most; any others are indexed alone, which finds the same links.
FREQUENT_SHINGLES = 100_000
FREQUENT_FROM = 16
FREQUENT_IN_SLICE = 4
# Shingles of a set, at least, for each class in which its frequent ones are paired; a power of two.
CLASS_SHARE = 32
# Leaders that a set is compared with in each turn.
LEADERS = 4
# Pairs across groups for each index row that are few enough to be listed without another turn.
PAIRS_A_ROW = 2
# Words of 64 parity bits that every set has, at least. With few bits for their size, sets of large
# groups look similar that are just not, and all pairs of them would have to be compared.
BRIEF = 16
# Shingles of a part, about; as many as a part has parity bits. Their lowest bits number these parity
# bits, the next ones the part.
PART = 64 * BRIEF
PART_SHIFT = np.uint64(PART.bit_length() - 1)
PART_BITS = np.uint64((1 << 20) - 1) << PART_SHIFT
# Text hashed at once; the arrays for it take many times its size.
HASHED_BYTES = 1_000_000
# First keys of a set that are compared to list a pair once, not under every key it shares.
FIRST_KEYS = 6
# Bits of the table that spares hashing texts whose sets no candidate pair needs.
WANTED_BITS = 24


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """The ids and shingle sets of a batch, a few megabytes of text at a time, hashed in smaller parts."""
    for a, b in text_slices(batch.column("text")):
        part = batch.slice(a, b - a)
        texts = part.column("text")
        hashed = (shingle_sets(texts.slice(c, d - c).to_pylist()) for c, d in text_slices(texts, HASHED_BYTES))
        yield part.column("doc_id"), [s for sets in hashed for s in sets]


def part_count(n: int) -> int:
    """Into how many parts a set of n shingles is cut, a power of two."""
    return max(1, (1 << (n - 1).bit_length()) // PART)


def cuts(n: int) -> set[int]:
    """The numbers of parts in which a set of n shingles is compared: its own and that of smaller similar sets."""
    return {part_count(n), part_count(-(-3 * n // 4))}


def part_sizes(shingles: np.ndarray) -> np.ndarray:
    """How many shingles each part of a set has."""
    parts = part_count(len(shingles))
    return np.bincount((shingles >> PART_SHIFT & np.uint64(parts - 1)).astype(np.int64), minlength=parts)


def parity(shingles: np.ndarray) -> np.ndarray:
    """Whether a set has an odd number of shingles in each hash bucket, at least one bucket a shingle.

    Two sets differ in at least as many shingles as their bits do, which rules out most pairs
    before their shingles are brought together. The number of buckets is a power of two, so a set
    can be compared with one of half as many buckets by folding its halves.
    """
    buckets = PART * part_count(len(shingles))
    odd = np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _folded(values: Column, size: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """An array with its halves merged if it is twice as long as asked for."""
    halves = F.zip_with(F.slice(values, 1, size), F.slice(values, size + 1, size), merge)
    return F.when(F.size(values) == 2 * size, halves).otherwise(values)


def _xor(x: Column, y: Column) -> Column:
    return x.bitwiseXOR(y)


def _part_count(n: Column) -> Column:
    """``part_count`` of a column."""
    return F.greatest(F.lit(1), (F.pow(F.lit(2), F.length(F.bin(n - 1))) / PART).cast("int"))


def _cuts(n: Column) -> Column:
    """``cuts`` of a column, as an array."""
    return F.array_distinct(F.array(_part_count(n), _part_count(F.ceil(n * 3 / 4))))


def set_parts(classes: DataFrame) -> DataFrame:
    """set_id, parts, part, held (number of shingles) and brief (parity bits) of every part of each set."""
    cut = classes.select("set_id", "held", "parity", F.explode(_cuts(F.col("n"))).alias("parts"))
    held, bits = _folded(F.col("held"), F.col("parts"), lambda x, y: x + y), _folded(F.col("parity"), F.col("parts") * BRIEF, _xor)
    each = cut.select("set_id", "parts", bits.alias("bits"), F.posexplode(held).alias("part", "held"))
    return each.select("set_id", "parts", "part", "held", F.slice("bits", F.col("part") * BRIEF + 1, BRIEF).alias("brief"))


def pairs_across(open_keys: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that share a key but no group and may be similar by the parity of a part.

    The smaller set decides on the number of parts. Near copies share most of their keys. A pair with a
    common one among the first keys of both parts is listed under the least of these alone; the few
    others are listed under each key they share.
    """
    keys = open_keys.withColumn("parts", F.explode(_cuts(F.col("n"))))
    keys = keys.withColumn("part", F.shiftright("key", int(PART_SHIFT)).bitwiseAND(F.col("parts") - 1).cast("int"))
    of = ["set_id", "parts", "part"]
    first = keys.groupBy(*of).agg(F.slice(F.array_sort(F.collect_list("key")), 1, FIRST_KEYS).alias("first"))
    rows = stage(keys.join(set_parts(classes).join(first, of), of), "rows-across")
    x, y = rows.alias("x"), rows.alias("y")
    sizes = F.least("x.n", "y.n") * 4 >= F.greatest("x.n", "y.n") * 3
    differ = sum((F.bit_count(F.col("x.brief")[i].bitwiseXOR(F.col("y.brief")[i])) for i in range(BRIEF)), F.lit(0))
    close = sizes & (F.col("x.parts") == _part_count(F.least("x.n", "y.n"))) & (7 * differ <= F.col("x.held") + F.col("y.held"))
    once = F.coalesce(F.col("x.key") == F.array_min(F.array_intersect("x.first", "y.first")), F.lit(True))
    same = (F.col("x.key") == F.col("y.key")) & (F.col("x.parts") == F.col("y.parts"))
    # Small as they are, the rows make much work: broadcast, they would be compared in a few tasks.
    found = x.join(y.hint("merge"), same & (F.col("x.root") < F.col("y.root")) & close & once)
    return found.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()


def shingle_profile(docs: DataFrame) -> DataFrame:
    """Two kinds of rows: (doc_id, set_id, n, parity, held) for each document, and (token, seen) for
    shingles that several unlike documents near each other hold."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sets in _sets(batch):
                unlike = {int(s[0]): s for s in sets if len(s)}  # near copies mostly share their least hash
                tokens, seen = np.unique(np.concatenate([np.zeros(0, np.uint64), *unlike.values()]), return_counts=True)
                tokens, seen = tokens[seen >= FREQUENT_IN_SLICE], seen[seen >= FREQUENT_IN_SLICE]
                docs_part = [ids, pa.array([set_hash(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64())]
                bits = pa.array([parity(s) for s in sets], pa.list_(pa.int64()))
                held = pa.array([part_sizes(s) for s in sets], pa.list_(pa.int32()))
                none = lambda n: pa.nulls(n, pa.int64())
                names = ["doc_id", "set_id", "n", "parity", "held", "token", "seen"]
                yield pa.RecordBatch.from_arrays([*docs_part, bits, held, none(len(sets)), none(len(sets))], names=names)
                m = len(tokens)
                yield pa.RecordBatch.from_arrays([none(m), none(m), none(m), pa.nulls(m, bits.type), pa.nulls(m, held.type), pa.array(tokens.view(np.int64)), pa.array(seen.astype(np.int64))], names=names)

    return docs.mapInArrow(profile, "doc_id long, set_id long, n long, parity array<long>, held array<int>, token long, seen long")


def frequent_shingles(profile: DataFrame) -> np.ndarray:
    """The most frequent shingles, sorted; their number is bounded by ``FREQUENT_SHINGLES``."""
    counted = profile.where("token IS NOT NULL").groupBy("token").agg(F.sum("seen").alias("seen")).where(F.col("seen") >= FREQUENT_FROM)
    top = counted.orderBy(F.desc("seen"), "token").limit(FREQUENT_SHINGLES).select("token").toArrow()
    return np.sort(np.asarray(top.column("token").combine_chunks()).astype(np.int64).view(np.uint64))


def index_keys(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The keys under which a set, or a part of one, can meet every similar one; their number grows with it.

    Frequent shingles fall into classes and are paired within their class only. With a prefix longer
    by the number of classes, similar sets share one more shingle than there are classes, so two of
    these lie in one class. The larger set decides on the number of classes. A set may be either one
    of a pair, so it takes the fewer classes and the longer prefix of both cases.
    """
    n = len(shingles)
    if n < 2:
        return shingles[:0]  # only an equal set is similar
    reach = n // 4 + 1
    common = np.zeros(n, bool)
    if len(frequent):
        common = frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] == shingles
    rare = shingles[~common][:reach]
    if len(rare) == reach:
        return rare
    fewer, more = (max(1, (1 << size.bit_length()) // CLASS_SHARE) for size in (n, 4 * n // 3))
    last = shingles[common][: reach + more - len(rare)]
    kind = last & np.uint64(fewer - 1)
    order = np.argsort(kind, kind="stable")
    last, kind = last[order], kind[order]
    at = np.arange(len(last))
    partners = np.searchsorted(kind, kind, side="right") - at - 1
    first = np.repeat(at, partners)
    second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(partners) - partners, partners)
    paired = mix(last[first] * ODD + last[second])
    return np.concatenate([rare, paired & ~PART_BITS | last[first] & PART_BITS])  # every key tells its part


def part_keys(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The index keys of all parts of a set. Larger and smaller parts have most of them in common."""
    if cuts(len(shingles)) == {1}:
        return index_keys(shingles, frequent)
    found = []
    for parts in cuts(len(shingles)):
        part = shingles >> PART_SHIFT & np.uint64(parts - 1)
        borders = np.cumsum(np.bincount(part.astype(np.int64), minlength=parts))[:-1]
        each = np.split(shingles[np.argsort(part, kind="stable")], borders)
        found += [index_keys(own, frequent) if len(own) > 1 else own for own in each]
    return np.unique(np.concatenate(found))


def shared_keys(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(key, set_id, n) of every key that more than one set has."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()  # copies within a task need no second entry
        for batch in batches:
            for _, sets in _sets(batch):
                fresh = {i: s for s in sets if len(s) and (i := set_hash(s)) not in done}
                done.update(fresh)
                found = [part_keys(s, frequent) for s in fresh.values()]
                held = [len(k) for k in found]
                for at in range(0, len(found), 200):
                    part = slice(at, at + 200)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.concatenate(found[part]).view(np.int64)),
                            pa.array(np.repeat(np.array(list(fresh)[part], np.int64), held[part])),
                            pa.array(np.repeat(np.array([len(s) for s in list(fresh.values())[part]], np.int32), held[part])),
                        ],
                        names=["key", "set_id", "n"],
                    )

    same = Window.partitionBy("key")
    rows = docs.mapInArrow(keys, "key long, set_id long, n int")
    ranged = rows.withColumns({"low": F.min("set_id").over(same), "high": F.max("set_id").over(same)})
    return ranged.where("low <> high").drop("low", "high")


def led_pairs(placed: DataFrame, turn: int) -> DataFrame:
    """(a, b) of each set b and the leaders a of other groups that it shares most keys with.

    Each key has one leader, and each turn orders the sets differently to choose it.
    """
    order = F.struct(F.xxhash64("set_id", F.lit(turn)).alias("place"), F.col("set_id").alias("a"), F.col("root").alias("of"))
    leaders = placed.groupBy("key").agg(F.min(order).alias("first")).select("key", "first.a", "first.of")
    votes = placed.join(leaders, "key").where("root <> of").groupBy(F.col("set_id").alias("b"), "a").agg(F.count(F.lit(1)).alias("keys"))
    ranked = votes.groupBy("b").agg(F.sort_array(F.collect_list(F.struct("keys", "a")), asc=False).alias("best"))
    return ranked.select(F.explode(F.slice("best", 1, LEADERS)["a"]).alias("a"), "b")


def pairs_apart(placed: DataFrame) -> int:
    """How many pairs of sets share a key but no group, counted once for each key."""
    held = placed.groupBy("key", "root").agg(F.count(F.lit(1)).cast("double").alias("sets"))
    by_key = held.groupBy("key").agg(((F.sum("sets") * F.sum("sets") - F.sum(F.col("sets") * F.col("sets"))) / 2).alias("pairs"))
    return int(by_key.agg(F.coalesce(F.sum("pairs"), F.lit(0.0))).first()[0])


def _bit(column: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 64 - WANTED_BITS)


def linked_pairs(docs: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar: 100 * shared >= 75 * all."""
    a, b = (classes.select(F.col("set_id").alias(c), F.struct("n", "parity").alias(f"of_{c}")) for c in "ab")
    x, y = F.col("of_a.parity"), F.col("of_b.parity")
    x, y = _folded(x, F.size(y), _xor), _folded(y, F.size(x), _xor)
    differ = F.aggregate(F.zip_with(x, y, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    # A similarity of 3/4 means that a seventh of both sizes differs, at most, and so much for each size.
    sizes = F.least("of_a.n", "of_b.n") * 4 >= F.greatest("of_a.n", "of_b.n") * 3
    close = sizes & (7 * differ <= F.col("of_a.n") + F.col("of_b.n"))
    pairs = stage(pairs.join(a, "a").join(b, "b").where(close).select("a", "b"), "close-pairs")
    needed = stage(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(classes.select("set_id", "first_id"), "set_id"), "needed-sets")
    bits = needed.select(_bit("first_id").alias("bit")).groupBy(F.shiftright("bit", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS int))")).alias("bits")
    )
    found = bits.toArrow()
    table = np.zeros(1 << (WANTED_BITS - 6), np.int64)
    table[np.asarray(found.column("at").combine_chunks()).astype(np.int64)] = np.asarray(found.column("bits").combine_chunks())

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch.column("bit").to_numpy(zero_copy_only=False).astype(np.int64)
            wanted = (table[bit >> 6] >> (bit & 63)) & 1
            for _, sets in _sets(batch.filter(pa.array(wanted.astype(bool)))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_hash(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["set_id", "shingles"],
                )

    hashed = docs.withColumn("bit", _bit("doc_id")).mapInArrow(members, "set_id long, shingles binary")
    sets = stage(hashed.join(needed.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]), "sets")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("one"), batch.column("other")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep.append(100 * both >= 75 * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("other"))
    return stage(pairs.join(other, "b").join(one, "a").mapInArrow(similar, "a long, b long"), "links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    Two documents are linked if their sets of five-word shingles have a similarity of at least
    0.75; component_id is the smallest doc_id reachable over links. Texts without words link with
    nothing and keep their own id. A component of rows without ids has a null component_id.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    profile = stage(shingle_profile(texts), "shingle-profile")
    rows = profile.where("token IS NULL").select("doc_id", "set_id", "n")
    classes = stage(profile.where("n > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("n").alias("n"), F.first("parity").alias("parity"), F.first("held").alias("held")
    ), "shingle-classes")
    shared = stage(shared_keys(texts, frequent_shingles(profile)), "shared-keys")

    enough = PAIRS_A_ROW * shared.count()
    open_keys = shared.withColumn("root", F.col("set_id"))
    links, apart, turn = None, float("inf"), 0
    while True:
        found = linked_pairs(texts, classes, stage(led_pairs(open_keys, turn), "led-pairs"))
        links = found if links is None else links.unionByName(found)
        roots = stage(connected_components(links), "roots")
        placed = open_keys.drop("root").join(roots, F.col("set_id") == F.col("node"), "left").select("key", "set_id", "n", F.coalesce("root", "set_id").alias("root"))
        several = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("key")
        open_keys = stage(placed.join(several, "key", "left_semi"), "open-keys")
        before, apart, turn = apart, pairs_apart(open_keys), turn + 1
        # Sets that no leader is similar to would go on without an end; they are compared below.
        if apart <= enough or apart > 0.75 * before:
            break

    across = stage(pairs_across(open_keys, classes), "pairs-across")
    links = links.unionByName(linked_pairs(texts, classes, across))
    roots = stage(connected_components(links), "roots")

    rooted = classes.join(roots, classes["set_id"] == roots["node"], "left").select("set_id", "first_id", F.coalesce("root", "set_id").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("set_id", "component_id")
    return rows.join(stage(named, "components"), "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
