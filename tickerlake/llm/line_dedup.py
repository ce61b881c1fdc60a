"""Removal of repeated lines by overlapping three-line windows.

Single lines repeat by chance; three in a row seldom do. Each run of three consecutive lines is
hashed, the first place of every repeated hash is found over all documents, and the lines that a
later occurrence covers are removed. Lines that a first occurrence covers too stay.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.storage import stage, whole_text

WINDOW = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, at, window): the hash of the three lines from line ``at`` on."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.split(whole_text(), "\n").alias("lines"))
    windows = F.transform(
        F.sequence(F.lit(1), F.size("lines") - (WINDOW - 1)),
        lambda i: F.concat_ws("\n", F.slice("lines", i, F.lit(WINDOW))),
    )
    found = lines.where(F.size("lines") >= WINDOW).select("doc_id", "text_hash", F.posexplode(windows).alias("at", "three"))
    return found.where(F.length(F.trim(F.translate("three", "\n\r\t", ""))) > 0).select(
        "doc_id", "text_hash", "at", F.unhex(F.md5("three")).alias("window")
    )


def without_lines(texts: pd.Series, later: pd.Series, first: pd.Series) -> pd.DataFrame:
    """Each text without the lines that later windows cover and first ones don't, given where they start."""
    covered = lambda starts: np.asarray(starts, np.int64)[:, None] + np.arange(WINDOW)
    rows = []
    for text, found, kept in zip(texts, later, first):
        if found is None:
            rows.append((text, 0))
            continue
        lines = np.array(text.split("\n"), dtype=object)
        stays = np.ones(len(lines), bool)
        stays[covered(found)] = False
        stays[covered(kept)] = True
        rows.append(("\n".join(lines[stays]), int((~stays).sum())))
    return pd.DataFrame(rows, columns=["text", "n_removed"])


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, text without the repeated lines, n_lines and n_removed for every document.

    Documents are ordered by doc_id, null last. The first occurrence of each repeated window stays,
    also where a later occurrence of another window, or of the same one, overlaps it. Texts under
    three lines and windows of blank lines are left alone; null counts as empty. Rows that repeat
    both doc_id and text are one document and get the same result. An empty table gives an empty one.
    """
    windows = stage(line_windows(docs).distinct(), "line-windows")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "at")
    firsts = windows.groupBy("window").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = windows.join(stage(firsts, "repeated-windows"), "window").withColumn("is_first", place == F.col("first"))
    starts = lambda which: F.collect_set(F.when(which, F.col("at")))
    covered = repeated.groupBy("doc_id", "text_hash").agg(
        starts(~F.col("is_first")).alias("later"), starts(F.col("is_first")).alias("kept")
    ).where(F.size("later") > 0).withColumnsRenamed({"doc_id": "of", "text_hash": "hash"})
    keyed = docs.select("doc_id", whole_text().alias("text"), F.xxhash64("text").alias("hash_of"))
    joined = keyed.join(covered, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("hash_of") == F.col("hash")), "left")
    n_lines = lambda text: F.when(F.length(text) > 0, F.regexp_count(text, F.lit("\n")) + 1).otherwise(0)
    remove = F.pandas_udf(without_lines, "text string, n_removed int")
    left = joined.select("doc_id", n_lines(F.col("text")).alias("n_lines"), remove("text", "later", "kept").alias("left"))
    return left.select("doc_id", "left.text", "n_lines", "left.n_removed")
