"""Callable providers: a user function that answers keys, run by Spark in every partition.

When answers come from a service rather than a stored table, the keys stay distributed: each
task slices its Arrow batches into requests of at most 500 keys and calls the function once per
request. The partition count of the keys caps how many requests run at once, which is how a
job bounds the load it puts on the service. Answers should be checkpointed (as
:func:`tickerlake.operators.responses.retry_until_complete` does) so that a retried task or a
second action does not ask again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickerlake.schema import MAX_KEYS_PER_REQUEST

Provider = Callable[[pd.DataFrame], pd.DataFrame | None]


def fetch_with(
    keys: DataFrame,
    provider: Provider,
    schema: T.StructType,
    key: str = "symbol",
    max_keys: int = MAX_KEYS_PER_REQUEST,
    concurrency: int | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Answers of ``provider`` for the distinct ``keys``, as a DataFrame of ``schema``.

    ``provider`` receives a pandas frame of at most ``max_keys`` rows with the column ``key`` and those
    that ``carry`` names, and returns answer rows (or None for none). The keys are spread over
    ``concurrency`` tasks first, by default as many as Spark runs at once.
    """
    if max_keys < 1:
        raise ValueError("max_keys must be at least 1")
    names = schema.names
    asked = keys.select(key, *carry).dropDuplicates([key])
    asked = asked.repartition(concurrency or keys.sparkSession.sparkContext.defaultParallelism)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), max_keys):
                answer = provider(batch.iloc[start : start + max_keys].reset_index(drop=True))
                if answer is not None and len(answer):
                    yield answer.reindex(columns=names)

    return asked.mapInPandas(run, schema)
