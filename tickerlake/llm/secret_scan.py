"""Secret scan with multipart credential linking.

Strong patterns (a named assignment, a cloud access key, a long hexadecimal string) are reported
wherever they match. Weak ones (an account name, a service address, a long random-looking string)
are common in harmless text. They are reported only when the parts complement each other: a secret
next to the identifier or endpoint that it opens. Parts are linked by an interval join: each secret
reaches ``REACH`` characters to both sides, and intervals meet in blocks of that length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.storage import stage, whole_text

REACH = 200
# Name, pattern, group whose length counts, its least length, role and whether it stands alone.
KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, "secret", True),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16, "identifier", True),
    ("hex", r"[0-9a-f]{32,}", 0, 32, "secret", True),
    ("account", r"""(?i)(?:client_?id|user_?name|login|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""", 1, 3, "identifier", False),
    ("endpoint", r"""https?://[^\x20\x09-\x0D"'<>]{4,}""", 0, 4, "endpoint", False),
    ("opaque", r"[A-Za-z0-9+/]{40,}={0,2}", 0, 40, "secret", False),
)
PLACE = ["doc_id", "text_hash"]


def _matches(kind: int) -> Column:
    """For each match of a kind: the characters before it since the last one, its length, and
    whether it is long enough. The text between matches gives their places."""
    _, pattern, group, least, _, _ = KINDS[kind]
    whole = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) if group else whole
    gaps = F.transform(F.split("text", pattern, -1), F.length)
    parts = F.arrays_zip(gaps.alias("gap"), F.transform(whole, F.length).alias("size"), F.transform(counted, F.length).alias("counted"))
    rows = F.transform(
        parts,
        lambda p, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("nth"), p["gap"].alias("gap"), p["size"].alias("size"), (p["counted"] >= least).alias("fits")
        ),
    )
    return F.when(F.regexp_like("text", F.lit(pattern)), F.filter(rows, lambda p: p["size"].isNotNull())).otherwise(
        F.array().cast("array<struct<kind:int,nth:int,gap:int,size:int,fits:boolean>>")
    )


def credential_parts(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, kind, start, end) of every match, in code points, end exclusive."""
    found = F.flatten(F.array(*(_matches(k) for k in range(len(KINDS)))))
    texts = docs.select("doc_id", whole_text().alias("text"))
    rows = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(found).alias("m")).select(*PLACE, "m.*")
    upto = Window.partitionBy(*PLACE, "kind").orderBy("nth")
    # Rows that repeat both doc_id and text would be counted twice.
    once = rows.repartition(*PLACE).dropDuplicates([*PLACE, "kind", "nth"])
    placed = once.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(upto))
    return placed.where("fits").select(*PLACE, "kind", (F.col("end") - F.col("size")).alias("start"), "end")


def _of(test) -> list[int]:
    return [i for i, k in enumerate(KINDS) if test(k)]


def linked_parts(parts: DataFrame) -> DataFrame:
    """The weak parts that stand within reach of a complementary part."""
    block = lambda reach: F.explode(F.sequence(
        F.floor((F.greatest(F.col("start") - reach, F.lit(0))) / REACH), F.floor((F.col("end") + reach) / REACH)
    )).alias("block")
    secrets = parts.where(F.col("kind").isin(_of(lambda k: k[4] == "secret"))).select("*", block(REACH))
    others = parts.where(F.col("kind").isin(_of(lambda k: k[4] != "secret"))).select("*", block(0))

    def near(weak: DataFrame, by: DataFrame) -> DataFrame:
        a, b = weak.where(F.col("kind").isin(_of(lambda k: not k[5]))).alias("a"), by.alias("b")
        apart = (F.col("a.start") >= F.col("b.end")) | (F.col("b.start") >= F.col("a.end"))
        close = (F.col("a.start") <= F.col("b.end") + REACH) & (F.col("b.start") <= F.col("a.end") + REACH)
        same = F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("a.text_hash") == F.col("b.text_hash"))
        return a.join(b, same & (F.col("a.block") == F.col("b.block")) & apart & close, "left_semi").drop("block")

    return near(secrets, others).unionByName(near(others, secrets)).distinct()


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, strong and all spans of every document, as ``array<struct<start, kind, end>>``.

    Spans are sorted by start, then kind, and name kinds by their number in ``KINDS``. Null texts
    count as empty, and repeated rows get equal results.
    """
    parts = stage(credential_parts(docs), "credential-parts")
    strong = F.col("kind").isin(_of(lambda k: k[5]))
    # Where a weak and a strong pattern match the same text, the strong one names it.
    reported = parts.where(strong).unionByName(linked_parts(parts)).groupBy(*PLACE, "start", "end").agg(F.min("kind").alias("kind"))
    span = F.struct("start", "kind", "end")
    spans = reported.groupBy(*PLACE).agg(
        F.sort_array(F.collect_list(F.when(strong, span))).alias("strong"), F.sort_array(F.collect_list(span)).alias("spans")
    ).withColumnsRenamed({"doc_id": "of", "text_hash": "hash"})
    keyed = docs.select("doc_id", F.xxhash64(whole_text()).alias("text_hash"))
    joined = keyed.join(spans, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("hash")), "left")
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return joined.select("doc_id", F.coalesce("strong", none).alias("strong"), F.coalesce("spans", none).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*(F.lit(k[0]) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
