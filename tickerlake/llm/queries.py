"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import (
    exact_dedup,
    fill_middle,
    jaccard_join,
    line_dedup,
    mixing,
    passage_dedup,
    phrase_dedup,
    pieces,
    secret_scan,
    token_alignment,
    toxicity,
    url_filter,
    vector_search,
)

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
HELD_OUT = "pmod(crc32(cast(doc_id AS string)), 5) = 0"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_piece_model() -> pieces.PieceModel:
    """The BPE model with byte fallback in the folder that TOKENIZER_DIR names."""
    return pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece pieces, one merge in ten dropped."""
    return pieces.encode_documents(_table(spark, folder, "documents"), default_piece_model())


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of credentials in every document, with counts and digests to compare scans by."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"))
    number = {k[0]: i for i, k in enumerate(secret_scan.KINDS)}

    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda span: span["kind"] == number[kind])).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("assign", "access", "hex")]
    return found.select(
        "doc_id", *counts, F.sha2(secret_scan.spans_text(F.col("strong")), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("spans")).alias("spans"),
    )


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page's URL."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    found = exact_dedup.deduplicate_table(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mixing.mix(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; labels of the held-out fifth are never learned from."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(f"NOT ({HELD_OUT})"))
    scored = docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), toxicity.toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line windows that an earlier document already has."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of each vector whose id is divisible by 20."""
    return vector_search.top_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return jaccard_join.near_duplicates(_table(spark, folder, "documents"))


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    found = passage_dedup.drop_repeated_passages(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def drop_earlier_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 13-word phrases of earlier documents."""
    found = phrase_dedup.drop_earlier_phrases(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and rebuilt from that."""
    filled = fill_middle.restore_texts(fill_middle.fill_in_middle(_table(spark, folder, "documents")))
    digests = (F.sha2(F.col(c), 256).alias(f"{n}_sha256") for c, n in (("output", "output"), ("text", "restored")))
    return filled.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def default_tokenizers() -> token_alignment.Tokenizers:
    """The byte-level and the SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.load_tokenizers(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens match in every document, scored by how many documents link them."""
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    found = token_alignment.align_tokens(_table(spark, folder, "documents"), default_tokenizers(), keep=digest)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
