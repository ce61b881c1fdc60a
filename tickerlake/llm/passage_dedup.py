"""Removal of every 200-byte passage that occurs more than once, by suffix arrays.

A suffix array over all text would not fit any task, so only text that can repeat is sorted.
Anchors are picked by content: of the 64-byte strings inside any 200-byte passage, the one with the
least hash is always among them. Equal passages therefore share an anchor, and lie within the 336
bytes around it. Fragments that are equal as a whole are repeated as a whole. Where an anchor has
different fragments, one of each goes to a shard. The shard's suffix array brings equal passages
together, and the prefixes that neighbours share tell which starts repeat. A frequent anchor's
fragments are divided among several shards, which then compare one of each of their passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.pieces import text_slices
from tickerlake.llm.shingles import ODD, mix, powers
from tickerlake.llm.storage import stage, whole_text
from tickerlake.llm.suffixes import eight_letters, shared_prefixes, suffix_array

PASSAGE = 200
ANCHOR = 64
SPREAD = PASSAGE - ANCHOR
SLICE_BYTES = 1_000_000
SHARD_BYTES = 1_000_000
# Different fragments of one anchor in a shard, about; an anchor with more has several shards.
SHARD_FRAGMENTS = 3000
BYTE_VALUES = mix(np.arange(1001, 1257, dtype=np.uint64) * ODD)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The least or greatest of each ``width`` neighbours, from those of half the width."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def running_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and factors: (sums[b] - sums[a]) * factors[a] is a hash of the bytes from a to b."""
    power, inverse = powers(1 << len(data).bit_length())
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * power[: len(data)])]), inverse


def anchors(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number, place, hash of the anchor, hash of the fragment around it) for all texts."""
    data = np.frombuffer(b"".join(parts), np.uint8)
    if len(data) < PASSAGE:
        return (np.zeros(0, np.int64),) * 4
    sums, inverse = running_hashes(data)
    grams = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: len(data) - ANCHOR + 1])
    least = _sliding(grams, SPREAD + 1, np.minimum)
    padded = np.concatenate([np.zeros(SPREAD, np.uint64), least, np.zeros(SPREAD, np.uint64)])
    at = np.flatnonzero(_sliding(padded, SPREAD + 1, np.maximum) == grams)
    ends = np.cumsum([len(p) for p in parts])
    text = np.searchsorted(ends, at, side="right")
    starts = ends - [len(p) for p in parts]
    whole = (at + ANCHOR <= ends[text]) & (ends[text] - starts[text] >= PASSAGE)
    at, text = at[whole], text[whole]
    first, last = np.maximum(at - SPREAD, starts[text]), np.minimum(at + PASSAGE, ends[text])
    fragment = mix((sums[last] - sums[first]) * inverse[first] + (last - first).astype(np.uint64))
    return text, at - starts[text], grams[at].view(np.int64), fragment.view(np.int64)


def repeated_starts(fragments: list[bytes], identity: np.ndarray, divided: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags, over the joined fragments, of where a passage starts that also starts elsewhere, and
    one start of each different passage that has a start flagged in ``divided``.

    ``identity`` numbers the places of the original texts, so that text which two fragments share
    because they overlap isn't taken for a repeat.
    """
    text = np.frombuffer(b"".join(fragments), np.uint8)
    if not len(text):
        return np.zeros(0, bool), np.zeros(0, np.int64)
    words = eight_letters(text)
    lengths = np.array([len(f) for f in fragments])
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(text))
    order = suffix_array(text, words)
    order = order[left[order] >= PASSAGE]
    if not len(order):
        return np.zeros(len(text), bool), order
    shared = shared_prefixes(words, order[:-1], order[1:], np.full(len(order) - 1, PASSAGE))
    borders = np.concatenate([[0], np.flatnonzero(shared < PASSAGE) + 1])
    low, high = np.minimum.reduceat(identity[order], borders), np.maximum.reduceat(identity[order], borders)
    flags = np.zeros(len(text), bool)
    flags[order] = np.repeat(low != high, np.diff(np.concatenate([borders, [len(order)]])))
    return flags, order[borders[np.logical_or.reduceat(divided[order], borders)]]


def _anchor_table(texts: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column("text"), SLICE_BYTES):
                text, at, key, fragment = anchors(batch.column("text").slice(a, b - a).to_pylist())
                row, doc = (batch.column(c).to_numpy()[a:b][text] for c in ("row", "doc"))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (row, doc, at.astype(np.int32), key, fragment)], names=["row", "doc", "at", "key", "fragment"])

    # The number only tells rows apart; equal rows are different documents.
    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    return numbered.mapInArrow(find, "row long, doc long, at int, key long, fragment long")


def _fragments(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(key, doc, first, at, body): the text around the wanted anchors, which stand at ``at`` in it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                text, at = row.column("text")[0].as_py(), row.column("ats").flatten().to_numpy()
                first = np.maximum(at - SPREAD, 0)
                yield pa.RecordBatch.from_arrays(
                    [row.column("keys").flatten(), pa.array(np.repeat(row.column("doc").to_numpy(), len(at))), pa.array(first.astype(np.int32)),
                     pa.array((at - first).astype(np.int32)),
                     pa.array([text[a:b] for a, b in zip(first.tolist(), (at + PASSAGE).tolist())], pa.binary())],
                    names=["key", "doc", "first", "at", "body"],
                )

    places = wanted.groupBy("doc").agg(F.collect_list("key").alias("keys"), F.collect_list("at").alias("ats"))
    return texts.dropDuplicates(["doc"]).join(places, "doc").mapInArrow(cut, "key long, doc long, first int, at int, body binary")


def promising(keys: np.ndarray, ats: np.ndarray, bodies: list[bytes], divided: np.ndarray) -> list[tuple[int, int, int]]:
    """(fragment, from, to): the parts of fragments that can hold a repeated passage.

    A passage around an anchor reaches at least ``SPREAD / 2`` bytes to its left or to its right.
    A side on which no other fragment of the anchor agrees that far can't be part of a repeat, unless
    the anchor is divided, so that others are elsewhere.
    """
    half = SPREAD // 2
    sides = []
    for first, last in ((-half, ANCHOR), (0, ANCHOR + half)):
        near = [hash((k, b[a + first : a + last])) if a + first >= 0 and a + last <= len(b) else -i - 2**62 for i, (k, a, b) in enumerate(zip(keys, ats, bodies))]
        _, which, often = np.unique(np.array(near, np.int64), return_inverse=True, return_counts=True)
        sides.append((often[which] > 1) | divided)
    left, right = sides
    start = np.where(left, 0, np.maximum(ats - half, 0))
    end = np.where(right, [len(b) for b in bodies], ats + ANCHOR + half)
    return [(i, int(start[i]), int(end[i])) for i in np.flatnonzero(left | right)]


def _sorted_shards(fragments: DataFrame) -> DataFrame:
    """(doc, first, end) of the text that shards of fragments with common anchors show to repeat.

    Rows with the hashes of a ``passage`` and of its first ``half`` are still to be compared with
    those of other shards.
    """

    def runs(keys, docs, firsts, ats, bodies, divided) -> Iterator[pa.RecordBatch]:
        parts = promising(keys, np.array(ats), bodies, np.array(divided))
        divided = np.array([divided[i] for i, _, _ in parts], bool)
        docs, firsts = [docs[i] for i, _, _ in parts], [firsts[i] + a for i, a, _ in parts]
        bodies = [bodies[i][a:b] for i, a, b in parts]
        lengths = np.array([len(b) for b in bodies], np.int64)
        offset = np.cumsum(lengths) - lengths
        within = np.arange(lengths.sum()) - np.repeat(offset, lengths)
        _, number = np.unique(np.array(docs, np.int64), return_inverse=True)
        place = np.repeat(np.array(firsts, np.int64), lengths) + within
        flags, ones = repeated_starts(bodies, np.repeat(number, lengths) << 32 | place, np.repeat(divided, lengths))
        # A passage never starts in a fragment's last bytes, so runs don't reach over its end.
        edge = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
        a, b = edge[::2], edge[1::2]
        doc = np.repeat(np.array(docs, np.int64), lengths)
        names, none = ["doc", "first", "end", "passage", "half"], pa.nulls(len(a), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[a]), pa.array(place[a].astype(np.int32)), pa.array((place[b - 1] + PASSAGE).astype(np.int32)), none, none], names=names
        )
        if divided.any():
            sums, factors = running_hashes(np.frombuffer(b"".join(bodies), np.uint8))
            hashes = (mix((sums[ones + n] - sums[ones]) * factors[ones]).view(np.int64) for n in (PASSAGE, PASSAGE // 2))
            first = place[ones].astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[ones], first, first + np.int32(PASSAGE), *hashes)], names=names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("shard", "doc", "first", "at", "body", "divided"))):
                if size >= SHARD_BYTES and row[0] != held[-1][0]:
                    yield from runs(*zip(*held))
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield from runs(*zip(*held))

    dealt = fragments.repartition("shard").sortWithinPartitions("shard")
    return dealt.mapInArrow(search, "doc long, first int, end int, passage long, half long")


def _across_shards(rows: DataFrame) -> DataFrame:
    """The same for passages of divided anchors that occur in several shards."""
    place = F.struct("doc", "first")
    often = rows.groupBy("passage", "half").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low <> high")
    return rows.join(often.select("passage", "half"), ["passage", "half"], "left_semi").select("doc", "first", "end")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, kept bytes, n_bytes, n_removed and n_spans of every document.

    Texts are UTF-8 bytes; null counts as empty. Each byte that lies in a 200-byte passage which
    also starts anywhere else, in the same document or another, is removed. Passages are judged on
    the input. Rows that repeat both id and text are documents of their own, so texts of 200 bytes
    or more lose everything. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", whole_text().cast("binary").alias("text"), F.xxhash64("doc_id", whole_text()).alias("doc"))
    same, of_key = Window.partitionBy("key", "fragment"), Window.partitionBy("key")
    # Anchors near both ends of a short text have the same fragment, which is no repeat.
    first = F.greatest(F.col("at") - SPREAD, F.lit(0)).alias("first")
    found = _anchor_table(texts.select("doc", "text")).select("*", first).withColumns(
        {"one": F.min(F.struct("row", "first", "at")).over(same), "other": F.max(F.struct("row", "first", "at")).over(same)}
    ).withColumns({"low": F.min("fragment").over(of_key), "high": F.max("fragment").over(of_key)})
    repeated = (F.col("one.row") != F.col("other.row")) | (F.col("one.first") != F.col("other.first"))
    shared = found.withColumn("repeated", repeated).where("repeated OR low <> high")
    shared = stage(shared.withColumn("alone", F.struct("row", "first", "at") == F.col("one")).drop("one", "other", "row", "fragment"), "shared-anchors")
    whole = shared.where("repeated").select("doc", "first", (F.col("at") + PASSAGE).alias("end"))
    # One fragment of each kind stands for all that are equal to it.
    wanted = shared.where("alone AND low <> high").select("key", "doc", "at")
    fragments = stage(_fragments(texts.select("doc", "text"), wanted), "fragments")
    counted = wanted.groupBy("key").count().where(F.col("count") > SHARD_FRAGMENTS)
    large = stage(counted.select("key", F.ceil(F.col("count") / SHARD_FRAGMENTS).alias("shards")), "frequent-anchors")
    divided = F.col("shards").isNotNull()
    shard = F.when(divided, F.xxhash64("key", F.pmod("doc", "shards"))).otherwise(F.col("key"))
    dealt = fragments.join(large, "key", "left").select(shard.alias("shard"), "doc", "first", "at", "body", divided.alias("divided"))
    parts = stage(_sorted_shards(dealt), "repeated-parts")
    inside = parts.where("passage IS NULL").select("doc", "first", "end")
    spans = whole.unionByName(inside).unionByName(_across_shards(parts.where("passage IS NOT NULL"))).groupBy("doc").agg(F.collect_set(F.struct("first", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, gone, runs = [], [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                text = np.frombuffer(text.as_buffer(), np.uint8)
                change = np.zeros(len(text) + 1, np.int64)
                if spans.is_valid:
                    first, end = (np.asarray(x) for x in spans.values.flatten())
                    np.add.at(change, first, 1)
                    np.add.at(change, np.minimum(end, len(text)), -1)
                out = np.cumsum(change[:-1]) > 0
                kept.append(text[~out].tobytes())
                sizes.append(len(text))
                gone.append(int(out.sum()))
                runs.append(int((np.diff(out.astype(np.int8), prepend=0) == 1).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, gone, runs))],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    joined = texts.join(spans, "doc", "left").select(F.col("doc_id").cast("long"), "text", "spans")
    return joined.mapInArrow(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
