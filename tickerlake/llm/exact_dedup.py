"""Exact deduplication of incoming documents against an immutable snapshot.

A snapshot never changes, so a static binary-fuse filter per digest bucket can stand in for it:
about 9 bits for each digest, no false negatives, and one false positive in 256. A batch is first
grouped by digest on its own. Only groups that a filter lets through are joined with the snapshot's
exact rows, where the full SHA-256 of the normalised bytes and their number must agree.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.storage import SPACES, stage, whole_text

DIGESTS_PER_FILTER = 250_000
FILTERS = "bucket int, seed long, segment int, slots binary"


def _mix(x: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = x ^ np.uint64(seed)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _places(keys: np.ndarray, seed: int, segment: int, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's three slots, in three neighbouring segments, and its one-byte fingerprint."""
    h = _mix(keys, seed)
    starts = slots // segment - 2
    first = ((h >> np.uint64(32)) * np.uint64(starts)) >> np.uint64(32)
    within = [(h >> np.uint64(s)) & np.uint64(segment - 1) for s in (0, 11, 22)]
    places = np.stack([(first + np.uint64(i)) * np.uint64(segment) + w for i, w in enumerate(within)])
    return places.astype(np.int64), (_mix(h, 1) & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, np.ndarray]:
    """(seed, segment length, slots) of a binary-fuse filter over distinct 64-bit keys.

    Keys that are alone in a slot are peeled off, round by round; their slots are then filled in
    the opposite order, so that the XOR of a key's three slots is its fingerprint.
    """
    n = max(len(keys), 2)
    segment = min(2048, max(4, 2 ** int(math.log(n) / math.log(3.33) + 2.25)))
    size = int(n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))) + 1
    slots = (math.ceil(size / segment) + 2) * segment
    for seed in range(1, 200):
        places, prints = _places(keys, seed, segment, slots)
        count = np.bincount(places.ravel(), minlength=slots)
        held = np.zeros(slots, np.int64)
        for row in places:
            np.bitwise_xor.at(held, row, np.arange(len(keys)))
        rounds = []
        alone = np.flatnonzero(count == 1)
        left = len(keys)
        while len(alone):
            peeled, at = np.unique(held[alone], return_index=True)
            rounds.append((peeled, alone[at]))
            left -= len(peeled)
            touched = places[:, peeled]
            for row in touched:
                np.subtract.at(count, row, 1)
                np.bitwise_xor.at(held, row, peeled)
            touched = np.unique(touched)
            alone = touched[count[touched] == 1]
        if left == 0:
            table = np.zeros(slots, np.uint8)
            for peeled, slot in reversed(rounds):
                a, b, c = places[:, peeled]
                table[slot] = 0
                table[slot] = prints[peeled] ^ table[a] ^ table[b] ^ table[c]
            return seed, segment, table
    raise ValueError("no seed gives a filter; the keys are not distinct")


def may_contain(keys: np.ndarray, seed: int, segment: int, table: np.ndarray) -> np.ndarray:
    """True for every key the filter was built from, and for about one in 256 others."""
    (a, b, c), prints = _places(keys, seed, segment, len(table))
    return table[a] ^ table[b] ^ table[c] == prints


def normalised(text: str) -> Column:
    """The text with each run of white space as one blank; null as empty."""
    return F.regexp_replace(whole_text(text), SPACES, " ")


def text_digest(text: str) -> Column:
    """SHA-256 of the normalised text."""
    return F.unhex(F.sha2(normalised(text), 256))


def text_digests(docs: DataFrame) -> DataFrame:
    """(row, doc_id, digest, n_bytes) of every document."""
    return docs.select("doc_id", normalised("text").alias("_text")).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.unhex(F.sha2("_text", 256)).alias("digest"),
        F.octet_length("_text").cast("long").alias("n_bytes"),
    )


def digest_groups(rows: DataFrame) -> DataFrame:
    """One row per digest: the row that stays (smallest doc_id, null last) and the group's size."""
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    return rows.groupBy("digest", "n_bytes").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("rows"))


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket")


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(bytes(d[:8]) for d in digests), dtype="<u8")


def snapshot_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """One binary-fuse filter per bucket of the snapshot's digests."""

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        seed, segment, table = build_filter(np.unique(_keys(pdf["digest"])))
        return pd.DataFrame([(int(pdf["bucket"].iloc[0]), seed, segment, table.tobytes())],
                            columns=["bucket", "seed", "segment", "slots"])

    return groups.select("digest", _bucket(buckets)).groupBy("bucket").applyInPandas(build, FILTERS)


def screen(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """(digest, n_bytes) of the batch's groups that the snapshot may hold."""

    def test(batch: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if batch.empty or held.empty:
            return batch.iloc[:0][["digest", "n_bytes"]]
        f = held.iloc[0]
        table = np.frombuffer(f["slots"], np.uint8)
        return batch[may_contain(_keys(batch["digest"]), f["seed"], f["segment"], table)][["digest", "n_bytes"]]

    keyed = groups.select("digest", "n_bytes", _bucket(buckets))
    return keyed.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(test, "digest binary, n_bytes long")


def deduplicate(batch: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Every row of both tables with the row of its group of equal texts that stays.

    Takes rows of ``text_digests`` with distinct ``row`` numbers; returns row, doc_id, digest,
    keep_id, group_size and kept. The smallest doc_id stays, whichever table it is in; among
    repeated rows with that id exactly one is kept. Null ids come last. Two empty tables give an
    empty result.
    """
    key = ["digest", "n_bytes"]
    old = stage(digest_groups(snapshot), "snapshot-digests")
    new = stage(digest_groups(batch), "batch-digests")
    # A task takes a bucket of both tables, so the larger one decides on their number.
    buckets = max(old.count(), new.count()) // DIGESTS_PER_FILTER + 1
    known = stage(screen(new, snapshot_filters(old, buckets), buckets), "screened-digests")
    meet = new.join(known, key, "left_semi").select(*key, F.col("first").alias("new_first"), F.col("rows").alias("new_rows"))
    merged = old.join(meet, key, "left").select(
        *key,
        F.least("first", F.coalesce("new_first", "first")).alias("first"),
        (F.col("rows") + F.coalesce("new_rows", F.lit(0))).alias("rows"),
    )
    fresh = new.join(old.join(known, key, "left_semi"), key, "left_anti")
    groups = stage(merged.unionByName(fresh), "digest-groups")
    return batch.unionByName(snapshot).join(groups, key).select(
        "row", "doc_id", "digest",
        F.col("first.doc_id").alias("keep_id"),
        F.col("rows").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
    )


def deduplicate_table(docs: DataFrame) -> DataFrame:
    """One table deduplicated as a stored half and an incoming half, split by a hash of doc_id."""
    rows = stage(text_digests(docs), "digests")
    stored = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    return deduplicate(rows.where(~stored), rows.where(stored))
