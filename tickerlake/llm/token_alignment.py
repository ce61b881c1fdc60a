"""Which tokens of two tokenizers stand for the same text, and how often over a whole corpus.

Both tokenizers spell the same bytes. Where a token of each ends at one byte, the text is cut, and
all tokens between two cuts are linked with each other. An id pair is scored by the number of
documents that hold it linked.

Documents lie in blocks, numbered within each. A pair has a posting in every block that holds it: a
compressed bitmap of its documents, of which only words with a bit are stored, and further bitmaps,
the planes, with the binary digits of how many links each document has. Merged over the blocks and
counted, the bitmaps give the documents of a pair. The postings then bring each pair's score back to
the documents they name, whose texts aren't read again.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.pieces import BLANK, ranges, text_slices
from tickerlake.llm.storage import stage, whole_text

# How a byte-level BPE model splits text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DIGITS = 6
# A block of documents is encoded in slices, so that arrays over all their tokens stay small.
SLICE_BYTES = 1_000_000
BLOCK_SLICES = 6


def byte_letters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Spelling:
    """The bytes of each token id of a vocabulary."""

    letters: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Spelling:
        sizes = np.array([len(t) for t in tokens], np.int64)
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.letters[ranges(self.starts[ids], self.sizes[ids])]


@dataclass
class Tokenizers:
    """A byte-level BPE vocabulary (``byte_json``) and a SentencePiece model (``piece_proto``)."""

    byte_json: bytes
    piece_proto: bytes

    def __getstate__(self):
        return {"byte_json": self.byte_json, "piece_proto": self.piece_proto}

    @cached_property
    def loaded(self):
        """Both encoders and the spelling of their ids."""
        vocabulary, letters = json.loads(self.byte_json)["model"]["vocab"], byte_letters()
        names = sorted(vocabulary, key=vocabulary.get)
        ranks = {bytes(letters[c] for c in name): i for i, name in enumerate(names)}
        if [vocabulary[n] for n in names] != list(range(len(names))) or len(ranks) != len(names):
            raise ValueError("the ids of the byte-level vocabulary are not the order of its merges")
        bpe = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        sp = sentencepiece.SentencePieceProcessor(model_proto=self.piece_proto)
        pieces = [
            bytes([int(p[3:-1], 16)]) if sp.is_byte(i) else p.replace(BLANK, " ").encode()
            for i, p in enumerate(sp.id_to_piece(list(range(sp.vocab_size()))))
        ]
        return bpe, Spelling.of(list(ranks)), sp, Spelling.of(pieces)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of each text, a blank before it, under either tokenizer; none if one doesn't spell it."""
        bpe, byte_spelling, sp, piece_spelling = self.loaded
        one = [bpe.encode_to_numpy(" " + t, disallowed_special=()).astype(np.int64) if t else NO_IDS for t in texts]
        other = [np.array(ids, np.int64) for ids in sp.encode(texts, num_threads=1)]
        for i, t in enumerate(texts):
            want = (" " + t).encode()
            if not t or byte_spelling.spell(one[i]).tobytes() != want or piece_spelling.spell(other[i]).tobytes() != want:
                one[i] = other[i] = NO_IDS
        return one, other


NO_IDS = np.zeros(0, np.int64)


def load_tokenizers(byte_path: str, piece_path: str) -> Tokenizers:
    """The tokenizers in two local files; tasks receive their bytes, not the paths."""
    with open(byte_path, "rb") as one, open(piece_path, "rb") as other:
        return Tokenizers(one.read(), other.read())


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and how often each occurs."""
    keys = np.sort(keys, kind="stable")
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.diff(np.r_[first, len(keys)])


def _decimals(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The digits of the numbers below ``size``, filled up with zero bytes, and their lengths."""
    texts = np.array([str(i) for i in range(size)], f"S{DIGITS}")
    return texts.view(np.uint8).reshape(size, DIGITS), np.char.str_len(texts)


def _written(ids: np.ndarray, ends: np.ndarray, last: int, decimals: tuple) -> np.ndarray:
    """Each id in decimal digits, then a comma or, at the end of its part of a group, ``last``."""
    digits, lengths = decimals
    out = np.zeros((len(ids), DIGITS + 1), np.uint8)
    out[:, :DIGITS] = digits[ids]
    out[np.arange(len(ids)), lengths[ids]] = np.where(ends, last, ord(","))
    return out


@dataclass
class Alignment:
    """The groups of a slice of texts: counts for each text, written groups, and linked id pairs."""

    counts: np.ndarray  # a row for each text: tokens of either tokenizer, groups, links
    groups: list[str]
    text: np.ndarray
    pair: np.ndarray
    links: np.ndarray


def align(one: list[np.ndarray], other: list[np.ndarray], tokenizers: Tokenizers, decimals: tuple) -> Alignment:
    """Cuts texts where tokens of both tokenizers end and links the tokens between two cuts."""
    _, byte_spelling, _, piece_spelling = tokenizers.loaded
    n = len(one)
    ids = np.concatenate([NO_IDS, *one]), np.concatenate([NO_IDS, *other])
    held = np.array([[len(x) for x in side] for side in (one, other)], np.int64).reshape(2, n)
    ends = np.cumsum(byte_spelling.sizes[ids[0]]), np.cumsum(piece_spelling.sizes[ids[1]])
    seen = np.zeros((ends[0][-1] if len(ends[0]) else 0) + 1, np.uint8)
    seen[ends[0]] = 1
    seen[ends[1]] |= 2
    last = [seen[e] == 3 for e in ends]
    group = [np.cumsum(x) - x for x in last]
    total = int(last[0].sum())
    text_of = np.repeat(np.arange(n), held[0])[last[0]]
    n_groups = np.bincount(text_of, minlength=n)

    in_group = [np.bincount(g, minlength=total) for g in group]
    through = [np.cumsum(x) for x in in_group]
    written = np.zeros((len(ids[0]) + len(ids[1]), DIGITS + 1), np.uint8)
    written[np.arange(len(ids[0])) + (through[1] - in_group[1])[group[0]]] = _written(ids[0], last[0], ord("|"), decimals)
    written[np.arange(len(ids[1])) + through[0][group[1]]] = _written(ids[1], last[1], ord(";"), decimals)
    size = np.r_[0, np.cumsum((written != 0).sum(axis=1))][np.r_[0, np.cumsum(held.sum(axis=0))]]
    flat = written[written != 0].tobytes().decode("ascii")
    groups = [flat[a : max(a, b - 1)] for a, b in zip(size[:-1].tolist(), size[1:].tolist())]

    widths = [len(s.sizes) for s in (byte_spelling, piece_spelling)]
    (a, times_a), (b, times_b) = (_counted(g * w + i) for g, w, i in zip(group, widths, ids))
    (group_a, a), (group_b, b) = np.divmod(a, widths[0]), np.divmod(b, widths[1])
    kinds = np.bincount(group_b, minlength=total)
    partner = ranges((np.cumsum(kinds) - kinds)[group_a], kinds[group_a])
    left = np.repeat(np.arange(len(a)), kinds[group_a])
    links = times_a[left] * times_b[partner]
    text = text_of[group_a[left]]
    n_links = np.bincount(text_of, weights=in_group[0] * in_group[1], minlength=n).astype(np.int64)
    return Alignment(np.stack([*held, n_groups, n_links], axis=1), groups, text, a[left] * widths[1] + b[partner], links)


def postings(pair: np.ndarray, text: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
    """pair, words, documents and planes: the bitmaps of each pair's documents in one block.

    ``words`` numbers the 64-bit words that have a bit, ``documents`` holds them, and ``planes`` holds
    as many words again for each binary digit of the links beyond the first.
    """
    by = np.lexsort((text, pair))
    pair, text, links = pair[by], text[by], links[by]
    first = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]) | (text[1:] != text[:-1])][: len(pair)])
    pair, text = pair[first], text[first]
    links = np.add.reduceat(links, first, dtype=np.int64) - 1 if len(first) else links
    bit = np.uint64(1) << (text % 64).astype(np.uint64)
    word = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]) | (text[1:] // 64 != text[:-1] // 64)][: len(pair)])
    merged = (lambda bits: np.bitwise_or.reduceat(bits, word)) if len(word) else (lambda bits: bits)
    names, held = _counted(pair[word])
    most = np.maximum.reduceat(links, np.searchsorted(pair, names)) if len(names) else links
    digits = np.ceil(np.log2(most + 1)).astype(np.int64)
    planes = np.zeros((held * digits).sum(), np.uint64)
    at = np.cumsum(held * digits) - held * digits
    starts = np.cumsum(held) - held
    for k in range(int(digits.max(initial=0))):
        rows = np.flatnonzero(digits > k)
        plane = merged(np.where(links >> k & 1, bit, np.uint64(0)))
        planes[ranges(at[rows] + k * held[rows], held[rows])] = plane[ranges(starts[rows], held[rows])]
    lists = lambda sizes, values: pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(values))
    return pa.RecordBatch.from_arrays(
        [pa.array(names), lists(held, (text[word] // 64).astype(np.int32)), lists(held, merged(bit).view(np.int64)), lists(held * digits, planes.view(np.int64))],
        names=["pair", "words", "documents", "planes"],
    )


def score_block(rows: pa.Table) -> pa.Table:
    """block, number, n_best and count_sum of the documents that a block's scored postings name."""
    rows = rows.combine_chunks()
    flat = lambda c: rows.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    held = np.array(rows.column("words").combine_chunks().value_lengths())
    digits = np.array(rows.column("planes").combine_chunks().value_lengths()) // held
    score, best = (rows.column(c).to_numpy() for c in ("score", "best"))
    row = np.repeat(np.arange(len(held)), held)
    place = np.arange(len(row)) - np.repeat(np.cumsum(held) - held, held)
    base, first = flat("words").astype(np.int64) * 64, np.cumsum(held * digits) - held * digits
    documents, planes = flat("documents").view(np.uint64), flat("planes").view(np.uint64)
    sums = np.zeros((2, (int(base.max(initial=0)) + 64)), np.int64)
    for bit in range(64):
        at = np.flatnonzero(documents >> np.uint64(bit) & np.uint64(1))
        links = np.ones(len(at), np.int64)
        for k in range(int(digits.max(initial=0))):
            more = np.flatnonzero(digits[row[at]] > k)
            r = row[at[more]]
            links[more] += (planes[first[r] + k * held[r] + place[at[more]]] >> np.uint64(bit) & np.uint64(1)).astype(np.int64) << k
        np.add.at(sums[0], base[at] + bit, links * best[row[at]])
        np.add.at(sums[1], base[at] + bit, links * score[row[at]])
    number = np.flatnonzero(sums[1])
    return pa.table({
        "block": np.full(len(number), rows.column("block")[0].as_py()), "number": number,
        "n_best": sums[0][number], "count_sum": sums[1][number],
    })


def align_tokens(docs: DataFrame, tokenizers: Tokenizers, keep: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, groups, n_best and count_sum of every row.

    Links join every token of the byte-level tokenizer with every SentencePiece token of its group.
    ``count_sum`` adds up the scores of a document's links; ``n_best`` counts links to a partner that
    no other partner of the byte-level token outscores. ``groups`` lists the ids as ``a1,a2|b1;a3|b2``;
    ``keep`` says what to store of it, for instance a digest. Texts that are null or empty, or that a
    tokenizer doesn't spell byte by byte, have no tokens: zeros and an empty ``groups``. Repeated rows
    count as documents of their own. Other columns are ignored; an empty table gives no rows.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = itertools.count(TaskContext.get().partitionId() << 32)
        decimals = _decimals(1 + max(len(s.sizes) for s in tokenizers.loaded[1::2]))
        slices = (batch.slice(a, b - a) for batch in batches for a, b in text_slices(batch.column("text"), SLICE_BYTES))
        while held := list(itertools.islice(slices, BLOCK_SLICES)):
            block, number, found = next(blocks), 0, []
            for part in held:
                n = len(part)
                got = align(*tokenizers.encode(part.column("text").to_pylist()), tokenizers, decimals)
                found.append((got.pair, (got.text + number).astype(np.int32), got.links))
                columns = [part.column("doc_id"), pa.array(np.arange(number, number + n)), *(pa.array(c) for c in got.counts.T), pa.array(got.groups, pa.string())]
                yield _padded(block, dict(zip(DOCUMENT, columns)))
                number += n
            rows = postings(*(np.concatenate(x) for x in zip(*found)))
            del found
            for at in range(0, len(rows), 100_000):
                part = rows.slice(at, 100_000)
                yield _padded(block, dict(zip(part.schema.names, part.columns)))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    found = stage(texts.mapInArrow(write, FOUND).withColumn("groups", keep(F.col("groups"))), "alignment")
    held = found.where("pair IS NOT NULL").select("block", "pair", "words", "documents", "planes")
    in_block = F.expr("aggregate(documents, 0L, (n, bits) -> n + bit_count(bits))")
    counted = stage(held.select("pair", in_block.alias("n")).groupBy("pair").agg(F.sum("n").alias("score")), "pair-scores")
    token = F.floor(F.col("pair") / len(tokenizers.loaded[3].sizes)).alias("token")
    highest = counted.groupBy(token).agg(F.max("score").alias("highest"))
    scores = counted.select("*", token).join(highest, "token").select("pair", "score", (F.col("score") == F.col("highest")).cast("long").alias("best"))
    sums = held.join(scores, "pair").groupBy("block").applyInArrow(score_block, "block long, number long, n_best long, count_sum long")
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return found.where("number IS NOT NULL").join(sums, ["block", "number"], "left").select(*(c for c in DOCUMENT if c != "number"), zero("n_best"), zero("count_sum"))


DOCUMENT = ["doc_id", "number", "n_a", "n_b", "n_groups", "n_links", "groups"]
FOUND = (
    "block long, doc_id long, number long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "pair long, words array<int>, documents array<long>, planes array<long>"
)
_KINDS = {"groups": pa.string(), "words": pa.list_(pa.int32()), "documents": pa.list_(pa.int64()), "planes": pa.list_(pa.int64())}


def _padded(block: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """Rows of the given columns with nulls in all others."""
    n = len(next(iter(columns.values())))
    names = [c.split()[0] for c in FOUND.split(", ")]
    columns = {"block": pa.array(np.full(n, block))} | columns
    return pa.RecordBatch.from_arrays([columns[c] if c in columns else pa.nulls(n, _KINDS.get(c, pa.int64())) for c in names], names=names)
