"""Phrase removal, fill-in-the-middle texts and token alignment against plain versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tickerlake.llm import fill_middle, phrase_dedup, queries

# Columns that a table of documents may have besides, named like those inside the operators.
EXTRA = "doc_id long, text string, document long, unit string, place int, form string, n string, block int"


def _table(spark, texts):
    return spark.createDataFrame([(i, t, 1, "u", 2, "f", "n", 3) for i, t in texts], EXTRA).repartition(3)


def _phrase_texts():
    rng = random.Random(4)
    words = lambda n: " ".join(rng.choice(["a", "b", "é", "Dé", "e,"]) + str(rng.randint(0, 40)) for _ in range(n))
    common, copy = words(70), words(200)
    texts = [f"{words(5)} {common} {words(rng.randint(0, 30))}" for _ in range(20)] + [copy, copy.replace(" ", "\t "), copy + " end", None, "", " \n"]
    texts += [words(12), words(13), "x " * 100, "y x " + "x " * 40, words(9) + " " + copy[300:700], copy.upper()]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    return [*rows, (None, copy), (None, copy), (3, texts[3]), (3, common), (-5, words(3) + " " + common)]


@pytest.mark.parametrize("units", (2000, 3))
def test_phrases_of_earlier_documents_go(spark, monkeypatch, units):
    monkeypatch.setattr(phrase_dedup, "UNITS_A_SHARD", units)
    rows = [(i, re.findall(r"[^ \t-\r]+", t or "")) for i, t in _phrase_texts()]
    later = lambda i: float("inf") if i is None else i
    first = defaultdict(lambda: float("inf"))
    for i, w in rows:
        for s in range(len(w) - 12):
            first[tuple(w[s : s + 13])] = min(first[tuple(w[s : s + 13])], later(i))
    want = Counter()
    for i, w in rows:
        gone = {p for s in range(len(w) - 12) if first[tuple(w[s : s + 13])] < later(i) for p in range(s, s + 13)}
        want[i, len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)] += 1
    assert Counter(map(tuple, phrase_dedup.drop_earlier_phrases(_table(spark, _phrase_texts())).collect())) == want


@pytest.mark.parametrize("firsts", ((2, 5), (5, 2)))
def test_the_earliest_document_of_a_phrase_counts(firsts):
    text = b" ".join(b"w%d" % i for i in range(13))
    phrases = [{"document": None, "number": None, "place": first, "text": text, "starts": 1} for first in firsts]
    units = [{"document": 10 * place, "number": 0, "place": place, "text": text, "starts": None} for place in (2, 5, 7)]
    found = phrase_dedup.locate(pa.Table.from_pylist(phrases + units))
    assert found.to_pylist() == [{"document": d, "number": 0, "starts": 1} for d in (50, 70)]


def test_no_documents_have_no_phrases(spark):
    assert phrase_dedup.drop_earlier_phrases(_table(spark, []).limit(0)).count() == 0


def _filled(doc_id, text):
    """A plain version of one row: units, form, characters and output."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text, text
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


def test_middles_move_and_come_back(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choice(["ab", "Z", " ", "é", "漢", "🎉", "<", ">", "P", "\n", "\x00"]) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    rows = [*enumerate(texts), (None, "no id"), (7, "same id"), (400, None), (401, ""), (402, "a <M> b"), (403, "<S" * 5), (404, "long wörd " * 150_000)]
    got = fill_middle.restore_texts(fill_middle.fill_in_middle(_table(spark, rows))).collect()
    assert Counter(map(tuple, got)) == Counter(_filled(i, t) for i, t in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_middle.restore_texts(fill_middle.fill_in_middle(_table(spark, []).limit(0))).count() == 0


def _groups(text, byte_ids, byte_tokens, piece_ids, piece_tokens):
    """A plain version of the groups: lists of ids of either tokenizer between common ends."""
    ends = [np.cumsum([len(t) for t in tokens]).tolist() for tokens in (byte_tokens, piece_tokens)]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    return [[[i for i, e in zip(ids, end) if low < e <= high] for ids, end in zip((byte_ids, piece_ids), ends)] for low, high in zip([0, *cuts], cuts)]


def test_aligned_tokens(spark):
    tokenizers = pytest.importorskip("tokenizers")
    sentencepiece = pytest.importorskip("sentencepiece")
    from tickerlake.llm import token_alignment

    folder = os.environ["TOKENIZER_DIR"]
    one = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    rng = random.Random(8)
    some = ["understanding", "naïve", "漢字", "🎉🎉", "  ", "x=1;", "<|endoftext|>", "\n\n", "don't", "12345", "ß", "\t"]
    texts = [" ".join(rng.choice(some) for _ in range(rng.randint(1, 30))) for _ in range(150)]
    rows = [*enumerate(texts), (200, None), (201, ""), (202, "▁ is no blank"), (203, "</s><unk>"), (None, texts[0]), (5, texts[5]), (204, "naïve " * 3000), (205, " " * 50), (206, "\x00")]
    letters = token_alignment.byte_letters()
    found, counts = [], Counter()
    for i, text in rows:
        if text:
            a = one.encode(" " + text, add_special_tokens=False).ids
            b = other.encode(text)
            tokens = [bytes(letters[c] for c in one.id_to_token(x)) for x in a], [
                bytes([int(other.id_to_piece(x)[3:-1], 16)]) if other.is_byte(x) else other.id_to_piece(x).replace("▁", " ").encode() for x in b
            ]
        groups = []
        if text and all(b"".join(t) == (" " + text).encode() for t in tokens):
            groups = _groups(text, a, tokens[0], b, tokens[1])
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        counts.update(links.keys())
        found.append((i, groups, links))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    want = Counter()
    for i, groups, links in found:
        written = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        sums = sum(links.values()), sum(n for p, n in links.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in links.items())
        want[i, *(sum(len(g[s]) for g in groups) for s in (0, 1)), len(groups), sums[0], written, *sums[1:]] += 1
    got = token_alignment.align_tokens(_table(spark, rows), queries.default_tokenizers())
    assert Counter(map(tuple, got.collect())) == want
    assert token_alignment.align_tokens(_table(spark, []).limit(0), queries.default_tokenizers()).count() == 0


def test_secrets_are_counted_by_kind(spark, scratch):
    # Made-up credentials; none of them opens anything.
    key, digits = "AKIA" + "X4" * 9, "0f" * 18
    texts = [
        f"password = 'hunter2hunter2' and {digits}", f"API_KEY:{key} {key}", f'"token": "abc" secret=abcdefgh1 {digits}é{digits}', None, "", f"é {key}{digits}",
        "passwd=short apikey = longenough", f"token={digits}",
    ]
    kinds = {
        "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 8),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    }
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(str(scratch / "documents.parquet"))
    for row in queries.find_secrets(spark, str(scratch)).collect():
        spans = sorted((m.start(), n, m.end(), kind) for n, (kind, (pattern, fits)) in enumerate(kinds.items()) for m in re.finditer(pattern, texts[row.doc_id] or "") if fits(m))
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s[3] == k for s in spans) for k in kinds)
        assert row.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, _, b, k in spans).encode()).hexdigest()
