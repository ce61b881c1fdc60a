"""Pipeline stages on rows with clashing column names and texts that differ in spacing, made up for the tests."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def _docs(spark):
    rows = [(1, "one two three", "a"), (1, "one  two three", "a"), (2, "one two\tthree", "a"), (3, None, None), (4, "", "b"), (5, "four five six", "b"), (None, "seven", "b")]
    names = ["of", "digest_of", "digest", "copies", "copy", "document"]
    return spark.createDataFrame([(*r, *range(6)) for r in rows], "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names))


def test_equal_texts_stay_once(spark):
    docs = _docs(spark)
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 3, 5, None])
    assert corpus_pipeline.drop_exact_copies(spark, docs.limit(0), "").count() == 0


def test_mix_numbers_copies(spark):
    docs = _docs(spark)
    mixed = corpus_pipeline.mix_sources(spark, docs.where("doc_id <> 1"), "")
    assert sorted(mixed.columns) == sorted(docs.columns)
    rows = [(r.doc_id, r["copy"]) for r in mixed.collect()]
    assert len(set(rows)) == len(rows) and max(n for _, n in rows) <= 3
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), "").count() == 0
