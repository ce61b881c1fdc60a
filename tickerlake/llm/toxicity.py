"""Toxicity by compression distance.

Two zstandard dictionaries are trained on labelled documents, one on toxic text and one on ordinary
text. Each holds the word forms that recur in its own class. A window of text that the toxic
dictionary compresses to fewer bytes than the ordinary one leans towards toxic text. Windows are
single words, written with two bytes a letter so that a match outweighs the frame around it;
repeated words are compressed once. How many windows pass each length difference is turned into a
score by logistic regression.

Near copies in the sample count once, or their rare words would pass for marks of their class. The
regression sees each document through dictionaries trained without it: the sample is halved, and
each half is measured by the other one's. Its intercept is then corrected to the share of toxic
documents among all labelled ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tickerlake.llm.shingles import mix, shingle_sets
from tickerlake.llm.storage import stage, whole_text

WORD = re.compile(r"\w+")
# Labelled documents of each class that the model is fitted on, at most; the rest only get scores.
SAMPLE_PER_CLASS = 4000
# A dictionary holds the words of at least this share of its class's documents, and of three of them.
# The ordinary one goes further down, so that rare ordinary words do not look toxic.
WORD_SHARE = {1: 0.02, 0: 0.005}
WORD_DOCUMENTS = 3
# Room for more words than zstandard can refer back to.
DICTIONARY_WORDS = 50_000
GAINS = 16
REMEMBERED = 300_000


@dataclass
class ToxicityModel:
    """Both dictionaries and the weights that turn length differences into a score."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray | None = None
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    memory: dict[str, int] = field(default_factory=dict, repr=False)
    compressors: tuple = field(default=(), repr=False)

    def __getstate__(self):
        return self.__dict__ | {"memory": {}, "compressors": ()}

    def gain(self, word: str) -> int:
        """Bytes that the toxic dictionary saves on a word, compared with the ordinary one."""
        if not self.compressors:
            settings = zstandard.ZstdCompressionParameters.from_level(
                19, strategy=zstandard.STRATEGY_BTOPT, min_match=3, search_log=6, target_length=64,
                window_log=18, hash_log=15, chain_log=16, write_content_size=0, write_dict_id=0,
            )
            self.compressors = tuple(
                zstandard.ZstdCompressor(
                    dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                    compression_params=settings,
                )
                for d in (self.toxic, self.ordinary)
            )
        window = f" {word} ".encode("utf-16-le")
        toxic, ordinary = (len(c.compress(window)) for c in self.compressors)
        return min(GAINS - 1, max(0, ordinary - toxic))

    def features(self, text: str) -> np.ndarray:
        """The share of windows that save at least 1, 2, ... bytes, and its logarithm.

        Shares, unlike numbers, don't grow with the text, so a very long one isn't toxic for its length.
        """
        words = WORD.findall(text.lower())
        if len(self.memory) > REMEMBERED:
            self.memory.clear()
        for w in words:
            if w not in self.memory:
                self.memory[w] = self.gain(w)
        saved = np.bincount(np.fromiter(map(self.memory.__getitem__, words), np.int64, len(words)), minlength=GAINS)
        share = saved[:0:-1].cumsum()[::-1] / (len(words) + 20)
        return np.concatenate([10 * share, np.log(share + 0.005)])

    def score(self, text: str) -> float:
        """0 to 1, higher for likelier toxic text; 0 if no model could be fitted."""
        if self.weights is None:
            return 0.0
        x = (self.features(text) - self.centre) / self.spread
        return float(1 / (1 + np.exp(-np.clip(self.weights[0] + x @ self.weights[1:], -30, 30))))


def usable_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, toxic) of every document with a label of 0 or 1."""
    return labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))


@F.pandas_udf(ArrayType(LongType()))
def _marks(texts: pd.Series) -> pd.Series:
    """Three least hashes of each text's shingles; near copies share at least one, hardly any others do."""

    def least(text: str) -> list[int]:
        found = shingle_sets([text])[0]
        return [int(mix(found ^ np.uint64(i)).min().view(np.int64)) if len(found) else 0 for i in (1, 2, 3)]

    return texts.map(least)


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(number, text, toxic, marks) of up to ``SAMPLE_PER_CLASS`` labelled documents of each class, by hash of doc_id."""
    known = usable_labels(labels)
    picked = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS) for c in (0, 1)]
    # Two ids and labels for each sampled document: small by the bound above.
    rows = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    return rows.select(F.monotonically_increasing_id().alias("number"), "text", "toxic", _marks("text").alias("marks"))


def _halves(sample: DataFrame) -> pd.DataFrame:
    """(number, toxic, half) of the sampled documents, one of near copies with the same label."""
    marks = [f"mark{i}" for i in range(3)]
    rows = sample.select("number", "toxic", *(F.col("marks")[i].alias(m) for i, m in enumerate(marks))).toPandas()
    rows = rows.sort_values(["toxic", *marks], ignore_index=True)
    copies = np.any([rows.duplicated(["toxic", m]) for m in marks], axis=0)
    rows = rows.loc[~copies, ["number", "toxic"]]
    return rows.assign(half=np.arange(len(rows)) % 2)


def word_counts(sample: DataFrame) -> DataFrame:
    """(toxic, word, first, second): how many documents of each class and half hold a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[tuple[int, int], Counter] = {}
            for text, *group in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic", "half"))):
                groups.setdefault(tuple(group), Counter()).update(set(WORD.findall(text.lower())))
            for (toxic, half), found in groups.items():
                n, zero = pa.array(list(found.values()), pa.int64()), pa.array(np.zeros(len(found), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([toxic] * len(found), pa.int32()), pa.array(list(found), pa.string()), *((zero, n) if half else (n, zero))],
                    names=["toxic", "word", "first", "second"],
                )

    counted = sample.mapInArrow(count, "toxic int, word string, first long, second long")
    return counted.groupBy("toxic", "word").agg(F.sum("first").alias("first"), F.sum("second").alias("second"))


def _dictionary(words: pd.Series, documents: int, share: float) -> bytes:
    """The words that recur among so many documents; the commonest stand last, where references are shortest."""
    words = words[words >= max(WORD_DOCUMENTS, share * documents)]
    return (" " * 8 + "".join(f" {w} " for w in reversed(words.index))).encode("utf-16-le")


def _dictionaries(counts: DataFrame, halves: pd.DataFrame) -> list[list[bytes]]:
    """The toxic and the ordinary dictionary of the first half, of the second half and of both."""
    made: list[list[bytes]] = [[], [], []]
    for c in (1, 0):
        sizes = np.bincount(halves.half[halves.toxic == c], minlength=2)
        common = counts.where((F.col("toxic") == c) & (F.col("first") + F.col("second") >= WORD_DOCUMENTS))
        found = common.orderBy(F.desc(F.col("first") + F.col("second")), "word").limit(DICTIONARY_WORDS).toPandas().set_index("word")
        for made_of, words, n in zip(made, (found["first"], found["second"], found["first"] + found["second"]), (*sizes, sizes.sum())):
            made_of.append(_dictionary(words.sort_values(ascending=False, kind="stable"), n, WORD_SHARE[c]))
    return made


def _regression(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, intercept first."""
    x = np.column_stack([np.ones(len(x)), x])
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        pull = x.T @ (y - p) - penalty @ w
        w += np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + penalty + 1e-9 * np.eye(len(w)), pull)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model fitted on a bounded sample of the labelled documents.

    Labels that are null or neither 0 nor 1 are not used, and a document labelled both ways counts
    as toxic. Unless both classes are there, as in empty tables, every score is 0. Null texts count
    as empty, long ones are read as a whole, and other columns are not looked at.
    """
    sample = stage(labelled_sample(docs, labels), "toxicity-sample")
    halves = _halves(sample)
    sizes = halves.toxic.value_counts()
    if len(sizes) < 2:
        return ToxicityModel(b" " * 8, b" " * 8)
    # One number for each sampled document.
    parts = F.broadcast(docs.sparkSession.createDataFrame(halves[["number", "half"]], "number long, half int"))
    sample = sample.join(parts, "number").select("number", "text", "toxic", "half")
    *by_half, model = (ToxicityModel(*d) for d in _dictionaries(stage(word_counts(sample), "toxicity-words"), halves))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, half = batch.column("text").to_pylist(), batch.column("half").to_pylist()
            rows = [by_half[1 - h].features(t).tolist() for t, h in zip(texts, half)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("number"), pa.array(rows, pa.list_(pa.float64())), batch.column("toxic")], names=["number", "x", "y"]
            )

    # At most SAMPLE_PER_CLASS rows of each class, unless ids repeat.
    rows = sample.mapInArrow(describe, "number long, x array<double>, y int").toPandas().sort_values("number")
    x, y = np.array(rows["x"].tolist()), rows["y"].to_numpy(float)
    model.centre, model.spread = x.mean(0), x.std(0) + 1e-9
    model.weights = _regression((x - model.centre) / model.spread, y)
    # The sample holds more of the rarer class than its share, and copies once.
    every = docs.select("doc_id").join(usable_labels(labels), "doc_id").groupBy("toxic").count().collect()
    every = {r["toxic"]: r["count"] for r in every}
    model.weights[0] += np.log(every[1] / every[0]) - np.log(sizes[1] / sizes[0])
    return model


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """The score of every whole text as a column; null counts as empty."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(model.score).astype(float)

    return scores(whole_text(text))
