"""Removal of phrases of 13 words that an earlier document has.

Documents are cut into units of 64 phrase starts. First, units that may share a phrase with another
document are found: of the six-word runs in a phrase the one with the least hash is its anchor, and
a phrase can only recur if its anchor does. Then the phrases of these units are counted, and each one
that recurs is confirmed with the first document that has it.

The units are dealt to shards. Every shard compiles the confirmed phrases that its units may hold
into an Aho-Corasick automaton and streams the units through it, which finds every occurrence word
by word. Shards and units have a bounded size whatever the length of documents, and a phrase that a
third of all documents share reaches each shard once.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.pieces import ranges, text_slices
from tickerlake.llm.shingles import ODD, mix, run_hashes, word_hashes
from tickerlake.llm.storage import stage, whole_text

PHRASE = 13
ANCHOR = 6
UNIT = 64
UNITS_A_SHARD = 2000

# Number of each byte in word hashes; 0 for white space.
EXACT = mix(np.arange(1, 257, dtype=np.uint64) * ODD)
EXACT[[32, 9, 10, 11, 12, 13]] = 0
# The bit of each phrase start in a unit.
BITS = np.uint64(1) << np.arange(UNIT, dtype=np.uint64)


def phrase_starts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All word hashes, and for each phrase its first word among them, its text and its place there."""
    words, borders = word_hashes(texts, EXACT)
    held = np.maximum(np.diff(borders) - PHRASE + 1, 0)
    at = ranges(borders[:-1], held)
    text = np.repeat(np.arange(len(texts)), held)
    return words, at, text, at - borders[text]


def extremes(order: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows with the least and the greatest order of each group of equal keys."""
    by = np.lexsort((order, *keys))
    new = np.ones(len(by), bool)
    new[1:] = np.any([k[by][1:] != k[by][:-1] for k in keys], axis=0)
    first = np.flatnonzero(new)
    return by[first], by[np.r_[first[1:], len(by)][: len(first)] - 1]


def _rows(names: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names=names)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        for a, b in text_slices(batch.column("text")):
            part = batch.slice(a, b - a)
            yield part, part.column("text").cast(pa.binary()).to_pylist()


def _numbers(part: pa.RecordBatch, column: str) -> np.ndarray:
    return part.column(column).to_numpy(zero_copy_only=False)


def unit_names(documents: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """A 64-bit name for each numbered unit of a document."""
    return mix(documents.astype(np.int64).view(np.uint64) + numbers.astype(np.uint64) * ODD).view(np.int64)


def _merged(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows with the distinct names, in order, and where each name's rows lie; the bits of its rows as one."""
    by = np.argsort(names, kind="stable")
    first = np.flatnonzero(np.r_[True, names[by][1:] != names[by][:-1]][: len(by)])
    return by, first, np.bitwise_or.reduceat(starts[by], first) if len(first) else starts


def recurring_units(docs: DataFrame) -> DataFrame:
    """unit, starts and least: the phrases of each unit whose anchor several documents have.

    ``starts`` has a bit for each such phrase, ``least`` is the least anchor among them. An anchor that
    recurs within a task's slice settles its phrases there, and only one row of it is left to compare
    with other slices. So a frequent anchor has a few rows, not one a document.
    """
    names = ["anchor", "place", "unit", "starts", "least", "settled"]

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _slices(batches):
            words, at, text, place = phrase_starts(texts)
            least = run_hashes(words, ANCHOR)
            for step in (1, 2, 4):  # then it covers the eight runs of a phrase
                least[:-step] = np.minimum(least[:-step], least[step:])
            anchor, order = least[at].view(np.int64), _numbers(part, "place")[text]
            unit = unit_names(_numbers(part, "document")[text], place // UNIT)
            new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (unit[1:] != unit[:-1])][: len(at)])
            starts = np.bitwise_or.reduceat(BITS[place % UNIT], new) if len(new) else BITS[:0]
            anchor, order, unit = anchor[new], order[new], unit[new]
            low, high = extremes(order, anchor)
            several = low[order[low] < order[high]]
            settled = np.isin(anchor, anchor[several])
            left = np.r_[np.flatnonzero(~settled), several]
            yield _rows(names, anchor[left], order[left], unit[left], starts[left], anchor[left], np.zeros(len(left), bool))
            by, first, starts = _merged(unit[settled], starts[settled])
            known = unit[settled][by][first]
            least = np.minimum.reduceat(anchor[settled][by], first) if len(first) else known
            yield _rows(names, known, known, known, starts, least, np.ones(len(known), bool))

    found = docs.mapInArrow(anchors, "anchor long, place long, unit long, starts long, least long, settled boolean").repartition("anchor")
    several = found.groupBy("anchor").agg(F.min("place").alias("low"), F.max("place").alias("high"), F.max("settled").alias("settled"))
    recurring = found.join(several.where("low < high OR settled").select("anchor"), "anchor", "left_semi")
    return recurring.groupBy("unit").agg(F.bit_or("starts").alias("starts"), F.min("least").alias("least"))


def unit_texts(docs: DataFrame) -> DataFrame:
    """document, number, unit, place and text of every unit, its last phrase complete."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _slices(batches):
            split = [t.split() for t in texts]
            held = np.array([max(0, -(-(len(w) - PHRASE + 1) // UNIT)) for w in split], np.int64)
            text, number = np.repeat(np.arange(len(split)), held), ranges(np.zeros(len(split), np.int64), held)
            document = _numbers(part, "document")[text]
            units = [b" ".join(split[i][n * UNIT : (n + 1) * UNIT + PHRASE - 1]) for i, n in zip(text.tolist(), number.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(document), pa.array(number), pa.array(unit_names(document, number)), pa.array(_numbers(part, "place")[text]), pa.array(units, pa.binary())],
                names=["document", "number", "unit", "place", "text"],
            )

    return docs.mapInArrow(cut, "document long, number long, unit long, place long, text binary")


def confirmed_phrases(units: DataFrame) -> DataFrame:
    """shard, unit, first and starts: the phrases that a shard may hold, by the unit to read them from.

    ``first`` is the place of an earlier document that has them, ``starts`` has a bit for each one. What
    recurs within a shard is confirmed there; each phrase has one row a shard to compare with others.
    """
    names = ["phrase", "place", "unit", "starts", "shard", "settled"]

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _slices(batches):
            words, at, text, start = phrase_starts(texts)
            wanted = _numbers(part, "starts")[text].view(np.uint64) & BITS[start] != 0
            at, text, start = at[wanted], text[wanted], start[wanted]
            phrase, order, shard = run_hashes(words, PHRASE)[at], _numbers(part, "place")[text], _numbers(part, "shard")[text]
            unit = _numbers(part, "unit")[text]
            low, high = extremes(order, phrase, shard)
            yield _rows(names, phrase[low], order[low], unit[low], BITS[start[low]], shard[low], np.zeros(len(low), bool))
            several = low[order[low] < order[high]]
            name = unit_names(unit[several], shard[several])
            by, first, starts = _merged(name, BITS[start[several]])
            row = several[by][first]
            yield _rows(names, name[by][first], order[row], unit[row], starts, shard[row], np.ones(len(row), bool))

    found = units.mapInArrow(phrases, "phrase long, place long, unit long, starts long, shard int, settled boolean").repartition("phrase")
    # Both values by the least place are of one row, as the two see the rows in the same order.
    first = found.groupBy("phrase").agg(
        F.min("place").alias("first"), F.max("place").alias("last"), F.max("settled").alias("known"),
        F.min_by("unit", "place").alias("of"), F.min_by("starts", "place").alias("at"),
    ).where("first < last OR known")
    later = found.select("phrase", "place", "shard", "settled").join(first, "phrase").where("place > first OR settled")
    return later.groupBy("shard", F.col("of").alias("unit"), "first").agg(F.bit_or("at").alias("starts"))


def _letters(words: list[bytes], known: dict[bytes, str], learn: bool) -> str:
    """Two characters for each word, so that no node of an automaton has very many branches."""
    if learn:
        for w in words:
            if w not in known:
                n = len(known)
                known[w] = chr(0x10000 + n // 1024) + chr(0x100 + n % 1024)
    return "".join([known.get(w, "\x01\x01") for w in words])


def locate(shard: pa.Table) -> pa.Table:
    """document, number and starts (a bit for each phrase that an earlier document has) of a shard's units.

    A phrase may come with several documents that have it, in any order; the earliest counts.
    """
    phrases = shard.filter(shard.column("starts").is_valid())
    known: dict[bytes, str] = {}
    automaton = ahocorasick.Automaton()
    for text, starts, first in zip(*(phrases.column(c).to_pylist() for c in ("text", "starts", "place"))):
        letters = _letters(text.split(), known, learn=True)
        for i in range(UNIT):
            if starts >> i & 1:
                phrase = letters[2 * i : 2 * (i + PHRASE)]
                automaton.add_word(phrase, min(first, automaton.get(phrase, first)))
    found = []
    if len(automaton):
        automaton.make_automaton()
        units = shard.filter(shard.column("starts").is_null())
        for text, place, document, number in zip(*(units.column(c).to_pylist() for c in ("text", "place", "document", "number"))):
            hits = np.zeros(UNIT, bool)
            for end, first in automaton.iter(_letters(text.split(), known, learn=False)):
                if first < place:
                    hits[end // 2 - PHRASE + 1] = True
            if hits.any():
                found.append((document, number, int(np.packbits(hits, bitorder="little").view(np.int64)[0])))
    columns = list(zip(*found)) or [[], [], []]
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("document", "number", "starts"), columns)})


def drop_earlier_phrases(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept (the other words, joined by one space) of every row.

    A word goes if it lies in a run of 13 words that also starts in a document with a smaller doc_id.
    Texts are judged as they come in, not by what is left. Words are separated by ASCII white space
    and compared exactly. Null and empty texts have no words. Rows with one doc_id don't count as
    earlier than each other, and rows without one are later than all others. Other columns are
    ignored; an empty table gives no rows. Texts of any length are handled in units.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"),
        F.xxhash64("doc_id", "text").alias("document"), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("place"),
    )
    wanted = stage(recurring_units(texts), "recurring-units")
    # Units with the same least anchor are mostly alike. Ranges bring them together, yet split large groups.
    shards = max(1, -(-wanted.count() // UNITS_A_SHARD))
    ranged = wanted.repartitionByRange(shards, "least", "unit").select("unit", "starts", F.spark_partition_id().alias("shard"))
    open_units = unit_texts(texts).join(stage(ranged, "unit-shards"), "unit")
    units = stage(open_units.repartition("shard").sortWithinPartitions("shard"), "units")
    phrases = stage(confirmed_phrases(units), "phrases")
    sources = phrases.join(units.select("unit", "text"), "unit")
    none = F.lit(None).cast("long")
    dealt = units.select("shard", "document", "number", "place", "text", none.alias("starts")).unionByName(
        sources.select("shard", none.alias("document"), none.alias("number"), F.col("first").alias("place"), "text", "starts")
    )
    hits = stage(dealt.groupBy("shard").applyInArrow(locate, "document long, number long, starts long").distinct(), "phrase-hits")
    by_document = hits.groupBy("document").agg(F.collect_list(F.struct("number", "starts")).alias("hits"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _slices(batches):
            counts, removed, kept = [], [], []
            for text, hits in zip(texts, part.column("hits").to_pylist()):
                words = text.split()
                counts.append(len(words))
                if hits:
                    starts = np.zeros(len(words) + UNIT, np.int64)
                    for h in hits:
                        bits = np.unpackbits(np.array([h["starts"]], np.int64).view(np.uint8), bitorder="little")
                        starts[h["number"] * UNIT :][:UNIT] = bits
                    ends = np.cumsum(starts)
                    ends[PHRASE:] -= ends[:-PHRASE].copy()
                    words = [w for w, gone in zip(words, (ends > 0).tolist()) if not gone]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    return texts.join(by_document, "document", "left").select("doc_id", "text", "hits").mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept string")
