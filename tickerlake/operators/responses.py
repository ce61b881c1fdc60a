"""Validation answers and fetch responses: current rows, keyed fetches, unions and retries.

A provider is either a response table (answers are looked up with joins, the default) or a
callable that Spark runs per partition (see :mod:`tickerlake.sources.providers`). Keys never
reach the driver: they stay DataFrames throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.schema import MAX_FETCH_CALLS
from tickerlake.session import materialize


def valid_symbols(validations: DataFrame) -> DataFrame:
    """Distinct symbols whose latest answer, by ``validated_at``, is true.

    Among answers at the same instant any true suffices; false, null or no answer rejects.
    One aggregate with a map-side partial step, so a symbol checked very often costs no more
    than the rows it has.
    """
    latest = validations.groupBy("symbol").agg(
        F.max(
            F.struct(
                F.col("validated_at").alias("at"),
                F.coalesce(F.col("valid"), F.lit(False)).alias("ok"),
            )
        ).alias("latest")
    )
    return latest.where(F.col("latest.ok")).select("symbol")


def filter_valid(keys: DataFrame, validations: DataFrame) -> DataFrame:
    """The rows of ``keys`` whose symbol is valid."""
    return keys.join(valid_symbols(validations), "symbol", "left_semi")


def current_rows(module: DataFrame, key: str = "symbol", at: str = "fetched_at") -> DataFrame:
    """Rows of a response table at their key's latest fetch; duplicates there are kept.

    Spark drops older rows of a key within each task before the shuffle, so a key with very many
    rows reaches its task as a few. Rows without a key or a fetch time are never current.
    """
    latest = F.rank().over(Window.partitionBy(key).orderBy(F.desc(at)))
    dated = module.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    return dated.withColumn("_age", latest).where("_age = 1").select(*module.columns)


def answers_for(module: DataFrame, keys: DataFrame, key: str = "symbol") -> DataFrame:
    """A table provider's current answer for each requested key; keys with no row give none,
    and rows of keys not asked for never appear. ``keys`` may repeat: a semi-join needs no
    distinct build side, so the key set is shared with other consumers as it is."""
    asked = module.join(keys.select(key), key, "left_semi").select(*module.columns)
    return current_rows(asked, key)


def fetch_modules(
    keys: DataFrame, quote_type: DataFrame, profile: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Quote-type and summary-profile answers for ``keys``; either may omit a symbol."""
    return answers_for(quote_type, keys), answers_for(profile, keys)


def fetch_quotes(keys: DataFrame, quotes: DataFrame) -> DataFrame:
    """Quote answers for ``keys``, exact duplicates kept."""
    return answers_for(quotes, keys)


def pending_keys(keys: DataFrame, response: DataFrame, key: str = "symbol") -> DataFrame:
    """Requested keys that a response left out."""
    return keys.join(response.select(key), key, "left_anti")


def union_attempts(responses: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of partial responses by column name; absent columns are null."""
    if not responses:
        raise ValueError("at least one response is needed")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), responses)


def union_modules(responses: Sequence[Mapping[str, DataFrame]]) -> dict[str, DataFrame]:
    """Multi-module responses unioned module by module across attempts."""
    modules: dict[str, list[DataFrame]] = {}
    for response in responses:
        for name, frame in response.items():
            modules.setdefault(name, []).append(frame)
    return {name: union_attempts(frames) for name, frames in modules.items()}


def label_modules(modules: Mapping[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    """One frame of all modules' rows, each labelled with its module name."""
    parts = [
        frame.select(F.lit(name).alias("module"), *columns) for name, frame in modules.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


Fetch = Callable[[int, DataFrame], DataFrame]


def retry_until_complete(
    keys: DataFrame,
    fetch: Fetch,
    max_calls: int = MAX_FETCH_CALLS,
    key: str = "symbol",
) -> tuple[DataFrame, DataFrame]:
    """Asks ``fetch`` repeatedly, each time only for the keys still unanswered.

    ``fetch(call, missing_keys)`` returns answer rows holding ``key``. Calls stop when no key is
    missing or after ``max_calls``. Returns the answered rows with ``answered_on`` (the call
    that answered them) and the keys never answered. Each call's answers are checkpointed, so a
    provider whose answers change is asked exactly once per call; the missing keys are then a
    short chain of anti-joins over checkpointed answers. Only an emptiness test reaches the
    driver.
    """
    missing = materialize(keys.select(key).distinct())
    answered: list[DataFrame] = []
    for call in range(1, max_calls + 1):
        if call > 1 and missing.isEmpty():
            break
        got = materialize(
            fetch(call, missing)
            .join(missing, key, "left_semi")
            .withColumn("answered_on", F.lit(call).cast(T.IntegerType()))
        )
        answered.append(got)
        missing = missing.join(got.select(key), key, "left_anti")
    return union_attempts(answered), missing
