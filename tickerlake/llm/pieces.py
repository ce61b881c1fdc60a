"""SentencePiece BPE encoding with seeded merge-dropout, and its decoding.

Byte-pair encoding keeps an agenda of candidate merges and applies the best one first. With
merge-dropout each candidate is skipped with a given probability when it comes up, so a word is
split in various ways. A hash of the document, the word's position in it and the number of skips
so far draws how many candidates pass until the next skip. So every occurrence of a word is split
on its own, and yet a document always gets the same pieces, whatever task encodes it.

What a word becomes when given candidates are skipped does not depend on the draws. It is
remembered as a tree: a node for each word without skips, below it one for each first skip, and so
on. Every segmentation decodes to the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pieces never reach over these borders, so each part is encoded on its own.
PARTS = re.compile(r" +[^ \n]*|[^ \n]+|\n")
BLANK = "▁"
NONE = np.int64(2**62)
REMEMBERED = 300_000
# Longer parts hardly ever occur twice, so they are encoded each time, with the same skips.
LONGEST_REMEMBERED = 32
SLICE_BYTES = 4_000_000
# Text that is encoded at a time; several arrays hold numbers for each of its characters.
ENCODED_BYTES = 1_000_000
ENCODED = "doc_id long, pieces array<int>, n_pieces int, lossless boolean"


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def draws(keys: np.ndarray, number: int | np.ndarray) -> np.ndarray:
    """A number above 0 and up to 1 for each key, another one for each ``number``."""
    h = mixed(keys + np.asarray(number).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return ((h >> np.uint64(11)).astype(float) + 1) * 2.0**-53


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def passed_over(keys: np.ndarray, number: int | np.ndarray, dropout: float) -> np.ndarray:
    """How many candidates pass until the skip of the given number."""
    return np.log(draws(keys, number)) / np.log1p(-min(dropout, 1 - 2.0**-53))


def skipped_flags(keys: np.ndarray, sizes: np.ndarray, dropout: float) -> np.ndarray:
    """For each key so many flags as its size: whether the first, second, ... candidate is skipped."""
    flags = np.zeros(sizes.sum(), bool)
    drawn = (sizes * dropout * 1.2).astype(np.int64) + 20
    while dropout > 0 and len(keys):
        number = ranges(np.zeros(len(keys), np.int64), drawn)
        gaps = np.minimum(passed_over(np.repeat(keys, drawn), number, dropout), sizes.max()).astype(np.int64) + 1
        total = np.cumsum(gaps)
        ends = np.cumsum(drawn) - 1
        before = np.r_[0, total[ends[:-1]]]
        if (total[ends] - before > sizes).all():
            place = total - 1 - np.repeat(before, drawn)
            inside = place < np.repeat(sizes, drawn)
            flags[(place + np.repeat(np.cumsum(sizes) - sizes, drawn))[inside]] = True
            break
        drawn *= 2
    return flags


class Segmentations:
    """Parts with given candidates skipped, as nodes of trees, and the pieces of each.

    A node has a slot for each candidate that may be skipped next; the slot holds the node for
    that skip, or -1 until it is needed.
    """

    def __init__(self):
        self.roots: dict[str, int] = {}
        self.parts: list[str] = []
        self.skips: list[tuple[int, ...]] = []
        self.pieces, self.slots = np.zeros(0, np.int32), np.zeros(0, np.int32)
        # First piece, number of pieces, first slot, first candidate that may be skipped, candidates.
        self.nodes = np.zeros((5, 0), np.int64)

    def add(self, parts: list[str], skips: list[tuple[int, ...]], found: tuple, closed: bool = False) -> np.ndarray:
        """New nodes for encoded parts; closed ones have no further skips."""
        pieces, sizes, candidates = found
        first = candidates if closed else np.fromiter((s[-1] + 1 if s else 0 for s in skips), np.int64, len(skips))
        free = candidates - first
        new = np.stack([
            len(self.pieces) + np.cumsum(sizes) - sizes, sizes, len(self.slots) + np.cumsum(free) - free, first, candidates,
        ])
        ids = np.arange(len(self.parts), len(self.parts) + len(parts))
        self.parts += parts
        self.skips += skips
        self.pieces = np.concatenate([self.pieces, pieces])
        self.slots = np.concatenate([self.slots, np.full(free.sum(), -1, np.int32)])
        self.nodes = np.concatenate([self.nodes, new], axis=1)
        return ids


@dataclass
class PieceModel:
    """The vocabulary of a SentencePiece BPE model with byte fallback and no text normalisation."""

    proto: bytes
    memory: Segmentations = field(default_factory=Segmentations, repr=False)

    def __getstate__(self):
        return {"proto": self.proto, "memory": Segmentations()}

    @cached_property
    def tables(self):
        """Code point to symbol, sorted pair keys with rank and merged piece, and bytes per piece."""
        sp = sentencepiece.SentencePieceProcessor(model_proto=self.proto)
        size = sp.vocab_size()
        special = [sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) for i in range(size)]
        names = [sp.id_to_piece(i) for i in range(size)]
        ids = {p: i for i, p in enumerate(names) if not special[i]}
        if any("\n" in p or re.search(f"[^{BLANK}]{BLANK}", p) for p in ids):
            raise ValueError("the model has pieces that reach over a word's start or a line's end")
        symbol = np.arange(size, size + 0x110000, dtype=np.int64)
        for p, i in ids.items():
            if len(p) == 1:
                symbol[ord(p)] = i
        symbol[0x20], symbol[ord(BLANK)] = symbol[ord(BLANK)], size + ord(BLANK)
        pairs = {}
        for p, i in ids.items():
            for cut in range(1, len(p)):
                if (a := ids.get(p[:cut])) is not None and (b := ids.get(p[cut:])) is not None:
                    pairs[a << 32 | b] = (int(-sp.get_score(i)), i)
        keys = np.array(sorted(pairs), np.int64)
        ranks, merged = np.array([pairs[k] for k in keys.tolist()], np.int64).T
        text = [b"" if special[i] else names[i].replace(BLANK, " ").encode() for i in range(size)]
        by_byte = np.zeros(256, np.int32)
        for i in range(size):
            if sp.is_byte(i):
                by_byte[int(names[i][1:-1], 16)] = i
                text[i] = bytes([int(names[i][1:-1], 16)])
        lengths = np.array([len(t) for t in text], np.int64)
        spelled = np.frombuffer(b"".join(text), np.uint8), np.cumsum(lengths) - lengths, lengths
        return size, symbol, keys, ranks, merged, spelled, by_byte

    def encode_parts(self, parts: list[str], skipped: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pieces of all parts, their number and the number of candidates of each part.

        ``skipped`` has three flags for each character, at least as many as a part has candidates:
        whether the part's first, second, ... candidate is skipped when it comes up. All parts take
        their next candidate at the same time.
        """
        size, symbol, keys, ranks, merged, _, by_byte = self.tables
        sym = symbol[np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)]
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        part = np.repeat(np.arange(len(parts)), lengths)
        flags = 3 * (np.cumsum(lengths) - lengths)
        taken, step = np.zeros(len(parts), np.int64), 0

        def candidates(i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Rank and result of merging symbol i with the next one; NONE if barred."""
            j = np.minimum(i + 1, len(sym) - 1)
            key = sym[i] << 32 | sym[j]
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            ok = (keys[at] == key) & (part[i] == part[j]) & (i < j)
            return np.where(ok, ranks[at], NONE), merged[at]

        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank, into = candidates(np.arange(len(sym)))
        while len(sym):
            starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            best = np.minimum.reduceat(rank, starts)
            held = np.diff(np.r_[starts, len(sym)])
            over = np.repeat(best == NONE, held)
            if over.any():
                done.append((part[over], sym[over]))
                taken[part[over]] = step
                part, sym, rank, into = (x[~over] for x in (part, sym, rank, into))
                if not len(sym):
                    break
                held, best = held[best != NONE], best[best != NONE]
            hits = np.flatnonzero(rank == np.repeat(best, held))
            hits = hits[np.r_[True, part[hits[1:]] != part[hits[:-1]]]]
            skip = skipped[flags[part[hits]] + step]
            rank[hits[skip]] = NONE
            hits, step = hits[~skip], step + 1
            sym[hits] = into[hits]
            keep = np.ones(len(sym), bool)
            keep[hits + 1] = False
            hits = hits - np.arange(len(hits))
            part, sym, rank, into = (x[keep] for x in (part, sym, rank, into))
            changed = np.concatenate([hits, np.maximum(hits - 1, 0)])
            rank[changed], into[changed] = candidates(changed)
        part, sym = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, np.int64),) * 2
        order = np.argsort(part, kind="stable")
        part, sym = part[order], sym[order]
        unknown = sym >= size  # characters without a piece become the pieces of their bytes
        code = np.where(unknown, sym - size, 0)
        held = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        spelled = np.frombuffer(code[unknown].astype(np.uint32).tobytes().decode("utf-32-le").encode(), np.uint8)
        part, sym, unknown = (np.repeat(x, held) for x in (part, sym, unknown))
        sym[unknown] = by_byte[spelled]
        return sym.astype(np.int32), np.bincount(part, minlength=len(parts)), taken

    def _with_skips(self, parts: list[str], skips: list[tuple[int, ...]]) -> np.ndarray:
        """New nodes for parts whose candidates of the given numbers are skipped."""
        skipped = np.zeros(3 * sum(map(len, parts)), bool)
        first = 0
        for p, s in zip(parts, skips):
            for i in s:
                skipped[first + i] = True
            first += 3 * len(p)
        return self.memory.add(parts, skips, self.encode_parts(parts, skipped))

    def encode(self, texts: list[str], documents: list[int], dropout: float, seed: int) -> list[np.ndarray]:
        """The pieces of each text; ``documents`` are the keys that the skips are drawn by."""
        if len(self.memory.parts) > REMEMBERED:
            self.memory = Segmentations()
        memory = self.memory
        split = [PARTS.findall(" " + t) if t else [] for t in texts]
        held = np.fromiter(map(len, split), np.int64, len(split))
        parts = list(chain.from_iterable(split))
        words = [p for p in set(parts).difference(memory.roots) if len(p) <= LONGEST_REMEMBERED]
        memory.roots.update(zip(words, self._with_skips(words, [()] * len(words)).tolist()))
        node = np.fromiter(map(memory.roots.get, parts, repeat(-1)), np.int64, len(parts))
        keys = mixed(np.array(documents, np.int64).astype(np.uint64) ^ mixed(np.array([seed], np.int64).astype(np.uint64)))
        keys = mixed(np.repeat(keys, held) + ranges(np.zeros(len(held), np.int64), held).astype(np.uint64))
        if len(long := np.flatnonzero(node < 0)):
            names = [parts[i] for i in long.tolist()]
            flags = 3 * np.fromiter(map(len, names), np.int64, len(names))
            skipped = skipped_flags(keys[long], flags, dropout)
            node[long] = memory.add(names, [()] * len(names), self.encode_parts(names, skipped), closed=True)
        going, skips = np.arange(len(parts) if dropout > 0 else 0), 0
        while len(going):
            _, _, slot, first, candidates = memory.nodes[:, node[going]]
            passed = passed_over(keys[going], skips, dropout)
            on = passed < candidates - first
            passed, going = passed[on].astype(np.int64), going[on]
            slot, skip = slot[on] + passed, first[on] + passed
            new, at = np.unique(slot[memory.slots[slot] < 0], return_index=True)
            at = np.flatnonzero(memory.slots[slot] < 0)[at]
            above = node[going[at]].tolist()
            memory.slots[new] = self._with_skips(
                [memory.parts[i] for i in above], [(*memory.skips[i], k) for i, k in zip(above, skip[at].tolist())]
            )
            node[going] = memory.slots[slot]
            skips += 1
        starts, sizes = memory.nodes[:2, node]
        found = memory.pieces[ranges(starts, sizes)]
        ends = np.r_[0, np.cumsum(sizes)][np.cumsum(held)]
        return np.split(found, ends[:-1])

    def decode(self, pieces: np.ndarray) -> str:
        """The text that the pieces spell."""
        letters, starts, lengths = self.tables[5]
        return letters[ranges(starts[pieces], lengths[pieces])].tobytes()[1:].decode()


def load_model(path: str) -> PieceModel:
    """The model in a local ``.model`` file; tasks receive its bytes, not the path."""
    with open(path, "rb") as f:
        return PieceModel(f.read())


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(first, end) of neighbouring rows with about ``most`` bytes of text, one row at least."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0))
    first, held = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if held and held + n > most:
            yield first, i
            first, held = i, 0
        held += n + 1
    if first < len(sizes):
        yield first, len(sizes)


def encode_documents(
    docs: DataFrame, model: PieceModel, dropout: float = 0.1, seed: int = 0, copy: str | None = None
) -> DataFrame:
    """doc_id, pieces, n_pieces and lossless (the pieces decode to the text) of every document.

    Null and empty texts have no pieces. Repeated rows get the same pieces, unless the column that
    ``copy`` names tells them apart.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for a, b in text_slices(texts, ENCODED_BYTES):
                part = texts.slice(a, b - a).to_pylist()
                found = model.encode(part, batch.column("key").slice(a, b - a).to_pylist(), dropout, seed)
                offsets = np.r_[0, np.cumsum([len(x) for x in found])].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(a, b - a),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found))),
                        pa.array(np.diff(offsets)),
                        pa.array([model.decode(x) == t for x, t in zip(found, part)]),
                    ],
                    names=["doc_id", "pieces", "n_pieces", "lossless"],
                )

    keyed = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64("doc_id", "text", *([copy] if copy else [])).alias("key"),
    )
    return keyed.mapInArrow(encode, ENCODED)


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """doc_id and text of every row of doc_id and pieces; no pieces, or null ones, give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.decode(np.asarray(p.values)) if p.is_valid and len(p) else "" for p in batch.column("pieces")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "pieces").mapInArrow(decode, "doc_id long, text string")
