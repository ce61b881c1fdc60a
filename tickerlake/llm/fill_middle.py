"""Fill-in-the-middle texts: a document's prefix, suffix and middle in another order, with marks.

All texts of a slice lie in one byte array. Two cuts divide each text into three parts, and a
difference array holds how much further every part moves than the one before it. Its running sum
gives each byte its shift, and one scatter writes all outputs. Reading back finds the marks, derives
the parts from them and gathers each byte from where it went.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.pieces import text_slices
from tickerlake.llm.storage import whole_text

# Marks before the prefix, the suffix and the middle.
MARKS = np.frombuffer(b"<P><S><M>", np.uint8).reshape(3, 3)
PREFIX, SUFFIX, MIDDLE = range(3)
# The order of the parts in each form; a plain text keeps its own order and has no marks.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PLAIN_PERCENT = 10
SPM_PERCENT = 20

LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and where each begins and the last one ends."""
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1].astype(np.int64)
    letters = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return letters[borders[0] : borders[-1]], borders - borders[0]


def as_texts(letters: np.ndarray, borders: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(borders) - 1, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(letters))


def moved(begins: np.ndarray, lands: np.ndarray, size: int) -> np.ndarray:
    """Where each of ``size`` bytes goes when parts that begin at ``begins``, in ascending order, go to ``lands``."""
    shifts = lands - begins
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, begins, np.diff(shifts, prepend=0))  # empty parts add up to the next one's shift
    return np.cumsum(steps[:size]) + np.arange(size)


def layout(sizes: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each text's parts and marks land in the output, and the output's borders.

    ``sizes`` has a row for each text: the bytes of prefix, suffix and middle.
    """
    marked = forms != "plain"
    borders = np.r_[0, np.cumsum(sizes.sum(axis=1) + 9 * marked)]
    lands = np.zeros(sizes.shape, np.int64)
    for form, order in ORDERS.items():
        rows = np.flatnonzero(forms == form)
        at = borders[rows]
        for part in order:
            lands[rows, part] = at + 3
            at = at + 3 + sizes[rows, part]
    rows = np.flatnonzero(~marked)
    lands[rows] = borders[rows, None] + np.stack([0 * rows, sizes[rows, PREFIX] + sizes[rows, MIDDLE], sizes[rows, PREFIX]], axis=1)
    return lands, (lands[marked] - 3), borders


def _in_text_order(parts: np.ndarray) -> np.ndarray:
    return parts[:, [PREFIX, MIDDLE, SUFFIX]].ravel()


def _begins(sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(_in_text_order(sizes))
    return ends - _in_text_order(sizes)


def rearrange(texts: pa.Array, cuts: np.ndarray, forms: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The output of each text and the code points of its prefix and middle.

    ``cuts`` has two random numbers for each text; taken modulo the number of its units plus one, the
    smaller ends the prefix and the larger the middle. A unit is a run of ASCII letters or any other
    single character.
    """
    data, borders = text_bytes(texts)
    letter, lead = LETTER[data], (data & 0xC0) != 0x80
    begin = lead.copy()
    begin[1:] &= ~(letter[1:] & letter[:-1])
    begin[borders[:-1][np.diff(borders) > 0]] = True
    units = np.flatnonzero(begin)
    first = np.searchsorted(units, borders)
    held = np.diff(first)
    at = np.sort(cuts % (held + 1)[:, None], axis=1)
    cut = np.where(at < held[:, None], np.r_[units, 0][np.minimum(first[:-1, None] + at, len(units))], borders[1:, None])
    sizes = np.stack([cut[:, 0] - borders[:-1], borders[1:] - cut[:, 1], cut[:, 1] - cut[:, 0]], axis=1)
    lands, marks, ends = layout(sizes, forms)
    out = np.empty(ends[-1], np.uint8)
    out[moved(_begins(sizes), _in_text_order(lands), len(data))] = data
    out[marks[:, :, None] + np.arange(3)] = MARKS
    points = np.r_[0, np.cumsum(lead)]
    chars = np.stack([points[cut[:, 0]] - points[borders[:-1]], points[cut[:, 1]] - points[cut[:, 0]]], axis=1)
    return as_texts(out, ends), np.c_[held, chars]


def restore(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    """The text that each output was made from."""
    data, borders = text_bytes(outputs)
    sizes = np.zeros((len(forms), 3), np.int64)
    sizes[:, PREFIX] = np.diff(borders)
    opened = np.flatnonzero((data[:-2] == 60) & (data[2:] == 62)) if len(data) > 2 else np.zeros(0, np.int64)
    for form, order in ORDERS.items():
        rows = np.flatnonzero(forms == form)
        found = [opened[data[opened + 1] == MARKS[part, 1]] for part in order]
        at = [f[np.searchsorted(f, borders[rows])] if len(rows) else rows for f in found]
        for part, here, following in zip(order, at, [*at[1:], borders[rows + 1]]):
            sizes[rows, part] = following - here - 3
    lands, _, _ = layout(sizes, forms)
    size = int(sizes.sum())
    return as_texts(data[moved(_begins(sizes), _in_text_order(lands), size)], np.r_[0, np.cumsum(sizes.sum(axis=1))])


def _forms(part: pa.RecordBatch) -> np.ndarray:
    return np.array(part.column("form").to_pylist(), "U5")


def fill_in_middle(docs: DataFrame, seed: str = "1") -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars and output of every row.

    Cuts and forms are drawn from the SHA-256 of ``seed:doc_id``, so a document gets the same output
    on every run; rows with one doc_id share their draws, and a missing one counts as an empty name.
    Texts that are empty or null, that contain a mark, and one in ten others stay plain, without
    counts of characters. One in five of the rest has the suffix first. Other columns are ignored;
    an empty table gives no rows. Long texts are handled whole, in a slice of their own.
    """
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"), name.alias("name")).select(
        "doc_id", "text", *(F.conv(F.substring("name", 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4))
    )
    plain = (F.col("text") == "") | F.col("text").rlike("<[PSM]>") | (F.col("h3") % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < SPM_PERCENT, "spm").otherwise("psm")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column("text")):
                part = batch.slice(a, b - a)
                forms = _forms(part)
                cuts = np.stack([part.column(c).to_numpy() for c in ("h1", "h2")], axis=1)
                outputs, counts = rearrange(part.column("text"), cuts, forms)
                whole = forms == "plain"
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts[:, 0]), part.column("form"), *(pa.array(counts[:, i], mask=whole) for i in (1, 2)), outputs],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    rows = drawn.select("doc_id", "text", "h1", "h2", form.alias("form"))
    return rows.mapInArrow(write, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(filled: DataFrame) -> DataFrame:
    """``filled`` with the column text, rebuilt from output and form alone."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column("output")):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, restore(part.column("output"), _forms(part))], names=[*part.schema.names, "text"])

    kept = filled.drop("text")
    return kept.mapInArrow(read, T.StructType([*kept.schema.fields, T.StructField("text", T.StringType())]))
