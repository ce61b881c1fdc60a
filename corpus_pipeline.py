"""Prepares a training corpus: filters, deduplicates, mixes and tokenises ``documents``.

Each stage takes what the one before kept. Its result is written as Parquet and read back, so that
a failure costs one stage. All stages but the last return the columns of ``documents``; the mix adds
the number of each copy, so that repeated documents are tokenised in different ways.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import exact_dedup, jaccard_join, mixing, pieces, queries, toxicity
from tickerlake.llm.storage import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity_score(model) < 0.5)


def _held(docs: DataFrame) -> DataFrame:
    """Each row as one column beside its doc_id, so that no name in it can clash with a stage's own."""
    return docs.select("doc_id", F.struct(*docs.columns).alias("document"), exact_dedup.text_digest("text").alias("digest"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of equal texts, the one with the smallest doc_id.

    Texts that differ only in white space are equal, also if their rows have one doc_id.
    """
    found = exact_dedup.deduplicate_table(docs).where("kept").select(F.col("doc_id").alias("of"), F.col("digest").alias("digest_of"))
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("digest_of"))
    return _held(docs).dropDuplicates(["doc_id", "digest"]).join(found, same, "left_semi").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id."""
    found = jaccard_join.near_duplicates(docs)
    others = found.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of its source takes it, up to three times.

    The column copy numbers the repetitions; it replaces one of that name.
    """
    copies = mixing.mix(docs).where("copies > 0").groupBy(F.col("doc_id").alias("of")).agg(F.max("copies").alias("copies"))
    repeated = _held(docs).join(copies, F.col("doc_id").eqNullSafe(F.col("of"))).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(*(F.col("document")[c].alias(c) for c in docs.columns if c != "copy"), "copy")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of each document."""
    return pieces.encode_documents(docs, queries.default_piece_model(), copy="copy")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mix", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
