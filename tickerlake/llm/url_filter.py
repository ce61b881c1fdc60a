"""URL filter: host and path rules, and a character language-model ratio for all other URLs.

URLs that a rule accepts or rejects train two language models over the characters of whole URLs. A
character is predicted from the five before it, mixed with shorter contexts where that context was
rarely seen. The difference of both log-likelihoods for each character, against a threshold
calibrated on the ruled URLs, decides about the rest. The models are a table of character runs with
their counts, which grows with the URLs and is joined to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.storage import stage

# Lengths of the character runs that are counted: the last character and its context.
RUNS = (1, 3, 6)
# The chance of a character that was never seen.
UNSEEN = 1 / 256
# How many sightings of a context weigh as much as the next shorter context.
PRIOR = 5.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_part(url: Column, group: int) -> Column:
    """The host (1), lower-cased, or path (2) after the first ``://``; empty if there is none."""
    part = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part, UPPER, LOWER) if group == 1 else part


def longest_rule(rules: dict[str, str]) -> Column:
    """The longest rule, like ``example.net/en/``, that fits the host or a parent domain and the
    beginning of the path; null if none fits."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, path = rule.partition("/")
        fits = (F.col("host") == domain) | F.col("host").endswith(f".{domain}")
        found = F.when(fits & F.col("path").startswith(f"/{path}"), F.lit(rule)).otherwise(found)
    return found


def character_runs(url: Column) -> Column:
    """Each character of a URL with the five before it; line feeds stand before the first one."""
    most = max(RUNS)
    padded = F.concat(F.lit("\n" * (most - 1)), F.translate(url, UPPER, LOWER))
    runs = F.transform(F.sequence(F.lit(1), F.length(url)), lambda i: F.substring(padded, i, F.lit(most)))
    return F.when(F.length(url) > 0, runs).otherwise(F.array().cast("array<string>"))


def run_weights(runs: DataFrame) -> DataFrame:
    """(run, weight): log P(last character | allowed) - log P(last character | blocked), in millionths.

    ``runs`` has a row for each character of all URLs; those without a rule are not counted, but
    their runs get a weight too. Whole numbers have the same sum in any order.
    """
    count = lambda v: F.sum(F.when(F.col("ruled") == v, 1).otherwise(0)).alias(v)
    counted = stage(runs.groupBy("run").agg(count("allow"), count("block")), "url-runs")
    rated, chance = counted.select("run"), {"allow": F.lit(UNSEEN), "block": F.lit(UNSEEN)}
    for n in RUNS:
        end = F.substring("run", max(RUNS) - n + 1, n)
        seen = counted.groupBy(end.alias(f"end{n}")).agg(*(F.sum(v).alias(f"{v}{n}") for v in chance))
        before = F.substring(f"end{n}", 1, n - 1).alias("before")
        contexts = seen.groupBy(before).agg(*(F.sum(f"{v}{n}").alias(f"{v}_before{n}") for v in chance))
        seen = seen.withColumn("before", before).join(contexts.hint("merge"), "before").drop("before")
        # There are few single characters, each at the end of many runs.
        rated = rated.withColumn(f"end{n}", end).join(F.broadcast(seen) if n == 1 else seen.hint("merge"), f"end{n}")
        chance = {v: (F.col(f"{v}{n}") + PRIOR * p) / (F.col(f"{v}_before{n}") + PRIOR) for v, p in chance.items()}
    return rated.select("run", F.round((F.log(chance["allow"]) - F.log(chance["block"])) * 1e6).cast("long").alias("weight"))


def _threshold(ruled: DataFrame) -> DataFrame:
    """One row: the score that parts allowed from blocked URLs with the fewest errors by class."""
    upto = Window.orderBy("at")
    total = Window.partitionBy()
    share = lambda v: F.sum(v).over(upto) / F.greatest(F.sum(v).over(total), F.lit(1))
    steps = ruled.groupBy(F.round("score", 2).alias("at")).agg(
        *(F.sum(F.when(F.col("ruled") == v, 1).otherwise(0)).alias(v) for v in ("allow", "block"))
    )
    return steps.select("at", (share("block") - share("allow")).alias("gain")).agg(
        F.coalesce(F.max_by("at", F.struct("gain", -F.abs("at"))), F.lit(0.0)).alias("cut")
    )


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """page_id, host, path, rule, verdict and score of every URL.

    ``rules`` maps rules to ``allow`` or ``block``; the longest that fits decides. Other URLs are
    allowed if their score lies above the calibrated threshold. URLs that are null or have no
    ``://`` have an empty host and path; null and empty ones score 0. Repeated rows are judged alike.
    """
    parts = pages.select("page_id", "url", url_part(F.col("url"), 1).alias("host"), url_part(F.col("url"), 2).alias("path"))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    split = parts.withColumn("rule", longest_rule(rules)).withColumn("ruled", verdicts[F.col("rule")])
    split = stage(split.withColumn("row", F.monotonically_increasing_id()), "urls")
    runs = split.select("row", "ruled", F.explode(character_runs(F.col("url"))).alias("run"))
    # Stored URLs are small, their runs are not: without hints Spark would broadcast them.
    totals = runs.join(run_weights(runs).hint("merge"), "run").groupBy("row").agg((F.sum("weight") / F.count("weight") / 1e6).alias("mean"))
    scored = split.join(totals.hint("merge"), "row", "left").withColumn("score", F.coalesce("mean", F.lit(0.0)))
    scored = stage(scored.drop("row", "url", "mean"), "url-scores")
    cut = _threshold(scored.where("ruled IS NOT NULL")).scalar()
    judged = F.when(F.col("score") > cut, F.lit("allow")).otherwise(F.lit("block"))
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"), "score")
