"""Row identity: which incoming rows are not stored yet, and one row per stored identity.

A catalog row's identity is ``symbol, exchange, type, short_name, long_name, market,
underlying_symbol``. Nulls are frequent in it (no long name, no market), and a plain equi-join
never matches a null, which would store such rows again on every run. Identities are therefore
compared null-safely; Spark still plans this as a shuffled equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.schema import IDENTITY_COLUMNS


def delta_rows(
    batch: DataFrame, stored: DataFrame, identity: Sequence[str] = IDENTITY_COLUMNS
) -> DataFrame:
    """Batch rows whose identity equals no stored row's identity, nulls comparing equal.

    Repeated batch rows stay repeated. A changed name or market is a new identity; a change in
    any other column (sector, address) is not.
    """
    known = stored.select(*[F.col(c).alias(f"stored_{c}") for c in identity])
    match = reduce(
        lambda a, b: a & b,
        [batch[c].eqNullSafe(known[f"stored_{c}"]) for c in identity],
    )
    return batch.join(known, match, "left_anti")


def rows_to_append(
    batch: DataFrame, stored: DataFrame, identity: Sequence[str] = IDENTITY_COLUMNS
) -> DataFrame:
    """Whole-row-distinct batch rows with a new identity: what an idempotent append stores.

    Two different rows with one new identity are both kept.
    """
    return delta_rows(batch.distinct(), stored, identity)


def first_added_per_identity(
    rows: DataFrame, identity: Sequence[str] = IDENTITY_COLUMNS, added: str = "added"
) -> DataFrame:
    """One row per identity (nulls equal): the row with the smallest ``added``.

    Ties on ``added`` go to the smallest remaining values, so the result is deterministic. A
    single aggregate with a partial step: an identity appended many times is combined before
    the shuffle.
    """
    rest = [c for c in rows.columns if c not in identity and c != added]
    first = rows.groupBy(*identity).agg(F.min(F.struct(added, *rest)).alias("first"))
    return first.select(*identity, "first.*").select(*rows.columns)
