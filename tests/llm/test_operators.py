"""Corpus operators against plain versions, on small rows with nulls, repeats and odd texts.

All texts, credentials and URLs here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlake.llm import exact_dedup, jaccard_join, line_dedup, mixing, passage_dedup, pieces, queries, secret_scan, storage, suffixes, toxicity, url_filter, vector_search

SCHEMA = "doc_id long, text string, source string, hash long, row string"


def _texts() -> list[tuple]:
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    long = " ".join(word() for _ in range(400))
    shared = " ".join(word() for _ in range(60))
    rows = [(1, long), (2, long.replace(" ", "  ")), (3, long + " one more"), (4, None), (5, ""), (6, " \n"), (7, "two words"), (8, "TWO\twords")]
    rows += [(9 + i, f"{word()} {shared} {word()} " + " ".join(word() for _ in range(20))) for i in range(8)]
    rows += [(30, "x " * 150), (31, "ab" * 300), (None, long), (None, "two words"), (7, "two words"), (32, shared), (33, "\n".join(["a", "b", "c", "d"] * 3))]
    return [(i, t, rng.choice(["s1", "s2", None]), 5, "clash") for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_staged_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for d in disk.localDirs() for f in Path(d.toString()).rglob("shuffle_*")}
    before, setting = shuffled(), spark.conf.get(storage.REMOVES_SHUFFLES)
    assert len(storage.stage(spark.range(1000).repartition(3, "id"), "numbers").collect()) == 1000
    deadline = time.time() + 10  # Spark removes them in the background
    while shuffled() - before and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert spark.conf.get(storage.REMOVES_SHUFFLES) == setting


def test_exact_copies(docs, empty):
    got = exact_dedup.deduplicate_table(docs).collect()
    groups: dict[str, list] = {}
    for i, t, *_ in _texts():
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", t or ""), []).append(i)
    want = Counter((i, min((x for x in ids if x is not None), default=None), len(ids)) for ids in groups.values() for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    assert exact_dedup.deduplicate_table(empty).count() == 0


def test_filters_know_all_their_keys():
    for n in (0, 1, 2, 50, 20_000):
        keys = np.unique(np.random.default_rng(n).integers(0, 2**63, n, dtype=np.uint64))
        assert exact_dedup.may_contain(keys, *exact_dedup.build_filter(keys)).all()


def test_near_copies(docs, empty):
    def shingles(text):
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    rows = [(i, shingles(t)) for i, t, *_ in _texts()]
    root = list(range(len(rows)))
    for _ in rows:
        for a, (_, x) in enumerate(rows):
            for b, (_, y) in enumerate(rows):
                if x and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    least = {r: min((i for (i, _), q in zip(rows, root) if q == r and i is not None), default=None) for r in root}
    want = Counter((i, len(s), least[r]) for (i, s), r in zip(rows, root))
    assert Counter(map(tuple, jaccard_join.near_duplicates(docs).collect())) == want
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_similar_sets_share_an_index_key():
    rng = np.random.default_rng(2)
    compared = 0
    for _ in range(4000):
        every = np.unique(rng.integers(0, 2**63, int(rng.integers(3, 500)), dtype=np.uint64))
        drop = rng.random(2) * 0.25
        x, y = (every[rng.random(len(every)) >= d] for d in drop)
        both = len(np.intersect1d(x, y))
        if min(len(x), len(y)) < 2 or 100 * both < 75 * (len(x) + len(y) - both) or both == len(x) == len(y):
            continue
        frequent = every[rng.random(len(every)) < rng.choice([0, 0.5, 0.9, 1])]
        assert len(np.intersect1d(jaccard_join.index_keys(x, frequent), jaccard_join.index_keys(y, frequent)))
        compared += 1
    assert compared > 1000


def test_parity_tells_sets_apart_that_are_almost_similar():
    rng = np.random.default_rng(5)
    told = 0
    for _ in range(200):
        every = rng.integers(0, 2**63, 171, dtype=np.uint64)
        x, y = (jaccard_join.parity(np.sort(s)) for s in (every[:146], every[25:]))  # 121 of 171 are shared
        told += 7 * sum(int(v).bit_count() for v in (x ^ y).view(np.uint64)) > 2 * 146
    assert told > 180


def test_large_similar_sets_meet_in_a_similar_part():
    rng = np.random.default_rng(6)
    compared = 0
    for _ in range(300):
        every = np.unique(rng.integers(0, 2**63, int(rng.integers(900, 9000)), dtype=np.uint64))
        x, y = (every[rng.random(len(every)) >= d] for d in rng.random(2) * 0.25)
        both = len(np.intersect1d(x, y))
        if 100 * both < 75 * (len(x) + len(y) - both):
            continue
        frequent = every[rng.random(len(every)) < rng.choice([0, 0.5, 0.9, 1])]
        parts = jaccard_join.part_count(min(len(x), len(y)))
        part = lambda s: s >> jaccard_join.PART_SHIFT & np.uint64(parts - 1)
        met = np.unique(part(np.intersect1d(jaccard_join.part_keys(x, frequent), jaccard_join.part_keys(y, frequent))))
        of = [[s[part(s) == p] for s in (x, y)] for p in met]
        assert any(7 * len(np.setxor1d(a, b)) <= len(a) + len(b) for a, b in of)
        compared += 1
    assert compared > 100


def test_large_sets_with_a_common_passage_are_no_candidates(spark):
    rng = np.random.default_rng(7)
    common = rng.integers(0, 2**63, 30, dtype=np.uint64)
    sets = [np.unique(np.r_[common, rng.integers(0, 2**63, 4000, dtype=np.uint64)]) for _ in range(12)]
    sets.append(np.delete(sets[0], np.s_[::9]))
    rows = [(i, len(s), jaccard_join.parity(s).tolist(), jaccard_join.part_sizes(s).tolist()) for i, s in enumerate(sets)]
    classes = spark.createDataFrame(rows, "set_id long, n long, parity array<long>, held array<int>")
    keys = [(k, i, len(s), i) for i, s in enumerate(sets) for k in jaccard_join.part_keys(s, common[:0]).view(np.int64).tolist()]
    found = jaccard_join.pairs_across(spark.createDataFrame(keys, "key long, set_id long, n int, root long"), classes)
    assert [tuple(r) for r in found.collect()] == [(0, 12)]


def test_index_keys_grow_with_the_text():
    shingles = np.unique(np.random.default_rng(4).integers(0, 2**63, 64_000, dtype=np.uint64))
    assert len(jaccard_join.index_keys(shingles, shingles)) < 2 * len(shingles)


@pytest.mark.parametrize("shard, size", ((3000, 1_000_000), (1, 1_000_000), (1, 1), (3, 1)))
def test_repeated_passages(docs, empty, monkeypatch, shard, size):
    monkeypatch.setattr(passage_dedup, "SHARD_FRAGMENTS", shard)
    monkeypatch.setattr(passage_dedup, "SHARD_BYTES", size)
    assert passage_dedup.drop_repeated_passages(empty).count() == 0
    texts = [(i, (t or "").encode()) for i, t, *_ in _texts()]
    seen = Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    want = Counter()
    for i, t in texts:
        out = {p for s in range(len(t) - 199) if seen[t[s : s + 200]] > 1 for p in range(s, s + 200)}
        want[i, bytes(b for p, b in enumerate(t) if p not in out), len(t), len(out), sum(p - 1 not in out for p in out)] += 1
    assert Counter((r[0], bytes(r[1]), *r[2:]) for r in passage_dedup.drop_repeated_passages(docs).collect()) == want


def test_suffix_arrays():
    rng = random.Random(1)
    for _ in range(300):
        text = bytes(rng.choice(b"ab\x00\xff"[: rng.randint(1, 4)]) for _ in range(rng.randint(0, 40))) * rng.randint(1, 3)
        letters = np.frombuffer(text, np.uint8)
        got = suffixes.suffix_array(letters, suffixes.eight_letters(letters))
        assert got.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_lines(spark, docs, empty):
    rng = random.Random(6)
    made_up = [(i, "\n".join(rng.choice("abc ") for _ in range(rng.randint(0, 9)))) for i in range(60)]
    rows = [(100, "x\nx\nx\nx"), (101, None), (None, "a\nb\nc\nd"), *made_up]
    places: dict[tuple, list] = {}
    for n, (_, text) in sorted(enumerate(rows), key=lambda r: (r[1][0] is None, r[1][0])):
        lines = (text or "").split("\n")
        for at in range(len(lines) - 2):
            if "".join(lines[at : at + 3]).strip():
                places.setdefault(tuple(lines[at : at + 3]), []).append((n, at))
    repeated = [p for p in places.values() if len(p) > 1]
    cover = lambda found: {(n, at + i) for n, at in found for i in range(3)}
    gone = cover(p for found in repeated for p in found[1:]) - cover(found[0] for found in repeated)
    want = Counter((i, "\n".join(x for at, x in enumerate((t or "").split("\n")) if (n, at) not in gone)) for n, (i, t) in enumerate(rows))
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text) for r in got) == want
    assert (100, "x\nx\nx") in want
    assert line_dedup.drop_repeated_lines(docs).count() == docs.count()
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_mix_meets_its_targets(docs, empty):
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count() and max(r.copies for r in rows) <= 3
    sizes = Counter()
    for r in rows:
        sizes[r.source] += r.size
    assert all(r.source_size == sizes[r.source] and r.target <= 3 * r.source_size for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(sizes.values()))
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix(docs).collect()), key=str)
    assert mixing.mix(empty).count() == 0


def test_pieces_equal_the_library_and_decode():
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = pieces.load_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [t or "" for _, t, *_ in _texts()] + ["  two  blanks ", "①\n\n\x00🎉 end", "Straße, naïve."]
    plain = model.encode(texts, [0] * len(texts), 0.0, 0)
    assert [x.tolist() for x in plain] == library.encode(texts)
    varied = [pieces.load_model(path).encode(texts, [v] * len(texts), 0.3, 7) for v in (1, 1, 2)]
    assert [[x.tolist() for x in v] for v in varied][0] == [x.tolist() for x in varied[1]]
    assert any(a.tolist() != b.tolist() for a, b in zip(varied[0], varied[2]))
    assert [model.decode(x) for x in varied[2]] == texts


def test_each_occurrence_of_a_word_draws_its_own_skips(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = queries.default_piece_model()
    word, count = " understanding", 3000
    one, = model.encode([word[1:] + word * (count - 1)], [1], 0.1, 0)
    assert model.decode(one) == word[1:] + word * (count - 1)
    starts = np.flatnonzero([model.tables[5][0][model.tables[5][1][p]] == 32 for p in one.tolist()])
    ways = Counter(tuple(x.tolist()) for x in np.split(one, starts[1:]))
    library = sentencepiece.SentencePieceProcessor(model_proto=model.proto)
    sampled = Counter(tuple(library.encode(word[1:], enable_sampling=True, alpha=0.1, nbest_size=-1)) for _ in range(count))
    assert len(ways) > 10
    assert all(ways[w] / count == pytest.approx(n / count, abs=0.05) for w, n in sampled.items())
    rows = spark.createDataFrame([(1, (word * 50), n) for n in (1, 1, 2)], "doc_id int, text string, copy int")
    found = lambda **by: len({tuple(r.pieces) for r in pieces.encode_documents(rows, model, **by).collect()})
    assert found() == 1 and found(copy="copy") == 2


def test_encoded_tables_decode(docs, empty):
    model = queries.default_piece_model()
    decoded = pieces.decode_documents(pieces.encode_documents(docs, model, 0.3), model)
    assert Counter(map(tuple, decoded.collect())) == Counter((i, t or "") for i, t, *_ in _texts())
    assert pieces.decode_documents(pieces.encode_documents(empty, model), model).count() == 0


def test_long_parts_are_skipped_and_decoded():
    pytest.importorskip("sentencepiece")
    model = queries.default_piece_model()
    text = "understanding" * 20
    varied = model.encode([text] * 3, [1, 1, 2], 0.2, 0)
    assert varied[0].tolist() == varied[1].tolist() != varied[2].tolist()
    assert {model.decode(x) for x in varied} == {text}
    letters, = model.encode(["understanding"], [1], 1.0, 0)
    assert len(letters) == len(" understanding")


def test_secrets(spark):
    key, hexes = "AKIA" + "Q7" * 8, "0a" * 20
    texts = ["é api_key = 'abcd1234efgh'", f"{key} and {hexes}", "secret = token: abcdefghij", "user=short https://example.org/x", f"user_name: bob https://db.example.org/ {hexes}", None]
    found = secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    spans = {r.doc_id: r.s for r in found.select("doc_id", secret_scan.spans_text(F.col("spans")).alias("s")).collect()}
    assert spans[0] == "assign:2:25" and spans[1] == "access:0:20,hex:25:65"
    assert spans[2] == spans[3] == spans[5] == ""
    assert [s.split(":")[0] for s in spans[4].split(",")] == ["account", "endpoint", "hex"]


def test_urls(spark):
    urls = ["HTTP://A.Example.NET/en/1?q", "http://example.net/de", "x", None, "https://example.com", "http://b.org/fr/", "http://notexample.com/de/"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), queries.URL_RULES).collect()
    got = {r.page_id: (r.host, r.path, r.rule) for r in rows}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/") and got[1] == ("example.net", "/de", "net/")
    assert got[2] == got[3] == ("", "", None) and got[4] == ("example.com", "", None)
    assert got[5][2] == "org/fr/" and got[6][2] is None
    assert {r.verdict for r in rows} <= {"allow", "block"}


def test_urls_are_scored_as_a_whole(spark):
    ruled = [f"http://{host}/{i}?{query}" for i in range(30) for host, query in (("a.net/x", "q=ключ_1"), ("b.org/fr", "q=слово%1"))]
    others = [f"http://c.com/1{end}" for end in ("?q=ключ_1", "?q=слово%1", "#ключ", "#слово")]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(ruled + others)), "page_id int, url string"), queries.URL_RULES).collect()
    score = {r.page_id - len(ruled): r.score for r in rows}
    assert score[0] < score[1] and score[2] < score[3]


def test_runs_of_urls_are_not_broadcast(spark, monkeypatch):
    plans, stage = {}, url_filter.stage

    def planned(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return stage(df, label)

    monkeypatch.setattr(url_filter, "stage", planned)
    pages = spark.createDataFrame([(1, "http://a.net/x"), (2, "http://b.org/fr/y"), (3, "http://c.com/z")], "page_id int, url string")
    assert url_filter.judge_urls(pages, queries.URL_RULES).count() == 3
    # Only the table of single characters, which stays small, is.
    assert plans["url-scores"].count("BroadcastHashJoin") == 1


def test_top_inner_products(spark):
    rng = np.random.default_rng(5)
    vectors = [[float(x) for x in rng.normal(size=6)] for _ in range(90)] + [[1.0] * 6] * 30
    odd = [(200, None), (201, [1.0, None]), (220, [float("nan")]), (None, [1.0]), (240, [float("inf")])]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<float>")
    x = np.floor(np.array(vectors, np.float32).astype(float) * 64)
    want = set()
    for q in range(0, len(x), 20):
        best = sorted((-int(x[q] @ v), i) for i, v in enumerate(x) if i != q)[:20]
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in vector_search.top_inner_products(table, F.col("vec_id") % 20 == 0).collect()} == want


@pytest.mark.parametrize("count", (5, 100))
def test_large_inner_products_are_exact(spark, count):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(count, 6)) * 1e6).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    x = np.floor(vectors.astype(float) * 64).astype(np.int64).astype(object)
    want = set()
    for q in range(0, count, 20):
        best = sorted((-int(x[q] @ v), i) for i, v in enumerate(x) if i != q)[:20]
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in vector_search.top_inner_products(table, F.col("vec_id") % 20 == 0).collect()} == want
    assert vector_search.top_inner_products(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_many_queries_are_never_held_against_a_whole_block():
    rng = np.random.default_rng(5)
    queries, vectors = (rng.integers(-64, 64, (n, 20)).astype(float) for n in (4000, vector_search.BLOCK))
    tracemalloc.start()
    search = vector_search._Search(np.arange(4000), queries, np.eye(20), 5)
    search.add(np.arange(len(vectors)) + 4000, vectors)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (search.scores[::100] == -np.sort(-(queries[::100] @ vectors.T), axis=1)[:, :5]).all()
    assert peak < len(queries) * len(vectors) * 8


@pytest.mark.parametrize("dropout", (0, 0.001, 0.1, 0.7, 1))
def test_skips_do_not_depend_on_what_is_remembered(monkeypatch, dropout):
    texts = ["the quick brown fox jumps " * 20, "internationalisation" * 5, "a", "", "Straße 東京 \n\n x"]
    encoded = []
    for longest in (0, 4, 1000):
        monkeypatch.setattr(pieces, "LONGEST_REMEMBERED", longest)
        model = queries.default_piece_model()
        encoded.append([x.tolist() for x in model.encode(texts, list(range(len(texts))), dropout, 7)])
        assert [model.decode(np.array(x, np.int64)) if x else "" for x in encoded[-1]] == texts
    assert encoded[0] == encoded[1] == encoded[2]


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.score_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    ranked = [(a.score > b.score) + (a.score == b.score) / 2 for a in rows if a.toxic for b in rows if not b.toxic]
    assert np.mean(ranked) > 0.7
    assert np.mean([r.predicted for r in rows if not r.toxic]) < 0.05
    assert toxicity.fit_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), labels.where("toxic = 0")).score("text") == 0


def test_toxicity_keeps_the_share_of_toxic_documents(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_PER_CLASS", 60)
    docs = spark.range(1000).selectExpr("id AS doc_id", "'the same few words' AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 10 = 0) AS toxic")
    assert toxicity.fit_toxicity(docs, labels).score("the same few words") == pytest.approx(0.1, abs=0.01)


def test_toxicity_learns_every_recurring_mark(spark):
    rng = random.Random(5)
    name = lambda: "".join(rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou") for _ in range(4))
    usual, marks = [name() for _ in range(300)], [name() for _ in range(400)]
    text = lambda toxic: " ".join(rng.sample(usual, 60) + rng.sample(marks, 20) * toxic)
    rows = [(i, text(i % 4 == 0), i % 4 == 0, "clash", 1) for i in range(800)]
    # Copies of one ordinary document that are labelled toxic do not make its words marks.
    rows += [(1000 + i, rows[1][1] + f" {name()}", i < 30, None, None) for i in range(40)]
    rows += [(2000, None, False, None, None), (2001, "", False, None, None), (None, "no id", True, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean, number string, half int")
    labels = docs.select("doc_id", F.col("toxic").cast("int"))
    model = toxicity.fit_toxicity(docs, labels)
    assert all(model.score(text(True)) > 0.5 > model.score(text(False)) for _ in range(50))
    assert all(model.score(f"{' '.join(rng.sample(usual, 60))} {' '.join(marks[i : i + 10])}") > 0.5 for i in range(0, 400, 10))
    assert model.score(rows[1][1]) < 0.5 and model.score("") < 0.5
    assert model.score((text(False) + " ") * 3000) < 0.5
    scored = docs.select(toxicity.toxicity_score(model).alias("score")).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert toxicity.fit_toxicity(docs.limit(0), labels.limit(0)).score("text") == 0


def test_pipeline_keeps_columns(spark, data_root):
    import corpus_pipeline

    docs = spark.read.parquet(str(data_root / "odd" / "documents.parquet"))
    kept = corpus_pipeline.drop_near_copies(spark, corpus_pipeline.drop_exact_copies(spark, docs, ""), "")
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
