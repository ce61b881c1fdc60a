"""Writing the Parquet catalog: layout, idempotent appends and whole rewrites.

Files are zstd Parquet in ``type=/market=/exchange=`` folders, at most 1,000,000 rows per file
and 100,000 per row group, each file sorted by exchange, then symbol.

Rows are range-partitioned on ``(type, market, exchange, symbol)`` before the write. A hash
repartition on the three partition columns would send every row of one folder to one task, so
an exchange holding a third of the catalog would be written by a single task; range
partitioning splits such a folder by symbol ranges across tasks and still gives each file a
contiguous, sorted run of rows.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.columns import empty_to_null
from tickerlake.operators.delta import delta_rows
from tickerlake.operators.normalize import conform_schema
from tickerlake.schema import (
    CATALOG_SCHEMA,
    IDENTITY_COLUMNS,
    MAX_ROWS_PER_FILE,
    MAX_ROWS_PER_ROW_GROUP,
    PARTITION_COLUMNS,
)
from tickerlake.session import materialize
from tickerlake.sinks.writers import hadoop_path, sole_writer
from tickerlake.sources.catalog import read_catalog

# The folder name that stands for a null partition value and is read back as null.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
PARQUET_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": str(MAX_ROWS_PER_FILE),
    "parquet.block.row.count.limit": str(MAX_ROWS_PER_ROW_GROUP),
}


def storage_rows(rows: DataFrame) -> DataFrame:
    """Rows as the catalog stores them: the 30 declared columns, and an empty ``market`` or
    ``exchange`` as null, which is what a partition folder reads back as anyway."""
    overrides = {c: empty_to_null(c) for c in ("market", "exchange") if c in rows.columns}
    return conform_schema(rows, CATALOG_SCHEMA, overrides)


def clustered(
    rows: DataFrame,
    partition_columns: Sequence[str] = PARTITION_COLUMNS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Rows range-partitioned and sorted by the partition columns, then symbol.

    The writer sorts rows again, by the partition columns alone, unless it can tell that they are
    sorted; such a sort loses the order of symbols when it spills. It can tell only if no partition
    column is nullable or constant. So nulls get the name that their folder has anyway, and the
    partition's number, which no plan can fold, hides constants.
    """
    unfolded = {
        c: F.when(F.spark_partition_id() >= 0, F.coalesce(F.col(c), F.lit(NULL_FOLDER))).otherwise(NULL_FOLDER)
        for c in partition_columns
    }
    named = rows.withColumns(unfolded)
    order = [F.col(c).asc() for c in (*partition_columns, "symbol")]
    if num_partitions:
        spread = named.repartitionByRange(num_partitions, *order)
    else:
        spread = named.repartitionByRange(*order)
    return spread.sortWithinPartitions(*order)


def write_partitioned(
    rows: DataFrame,
    path: str,
    mode: str = "append",
    num_partitions: int | None = None,
    partition_columns: Sequence[str] = PARTITION_COLUMNS,
) -> None:
    """Writes catalog rows as sized, sorted, zstd Parquet partitioned by type, market, exchange."""
    out = clustered(storage_rows(rows), partition_columns, num_partitions)
    out.write.mode(mode).partitionBy(*partition_columns).options(**PARQUET_OPTIONS).parquet(path)


def _of_types(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored rows of the types that a batch has, so that only their folders are read."""
    types = [r.type for r in batch.select("type").distinct().collect()]
    known = F.col("type").isin([t for t in types if t is not None])
    return stored.where(known | F.col("type").isNull() if None in types else known)


def append_log(catalog_path: str) -> str:
    """The folder beside a catalog that holds its writer's lease and the rows of unfinished appends.

    Appends made with ``keep_log`` leave their rows there. Rewriting the catalog doesn't touch them,
    so a stream over the log sees every row once.
    """
    return f"{catalog_path.rstrip('/')}.appends"


def _open_appends(spark: SparkSession, catalog_path: str) -> list[str]:
    """Saved appends, complete in the log, whose results nobody has taken yet."""
    fs, log = hadoop_path(spark, append_log(catalog_path))
    if not fs.exists(log):
        return []
    names = {f.getPath().getName() for f in fs.listStatus(log)}
    saved = sorted(n for n in names if not n.startswith("_") and f"_done-{n}" not in names)
    # Others broke off before the catalog was touched.
    return [n for n in saved if fs.exists(hadoop_path(spark, f"{append_log(catalog_path)}/{n}/_SUCCESS")[1])]


def _saved_rows(spark: SparkSession, catalog_path: str, name: str) -> DataFrame:
    return spark.read.schema(CATALOG_SCHEMA).parquet(f"{append_log(catalog_path)}/{name}")


def finish_appends(spark: SparkSession, catalog_path: str) -> None:
    """Stores what is missing of appends that broke off while they wrote.

    Every append first saves its rows beside the catalog. If it fails, some of its files may be
    stored and others not; a novelty check by symbol would then take the symbol for known. Rows
    saved completely are compared as whole rows, and the missing ones are written. An append that is
    still running is waited for, not finished.
    """
    if not _open_appends(spark, catalog_path):
        return
    with sole_writer(spark, append_log(catalog_path)):
        for name in _open_appends(spark, catalog_path):
            fs, stored_mark = hadoop_path(spark, f"{append_log(catalog_path)}/_stored-{name}")
            if fs.exists(stored_mark):
                continue
            rows = _saved_rows(spark, catalog_path, name)
            stored = read_catalog(spark, catalog_path)
            missing = materialize(rows.subtract(_of_types(stored, rows).select(*rows.columns)))
            if not missing.isEmpty():
                write_partitioned(missing, catalog_path)
            fs.create(stored_mark).close()


def open_catalog(spark: SparkSession, catalog_path: str) -> DataFrame:
    """The stored catalog, earlier appends finished: what an ingest checks novelty against.

    Raises if a rewrite broke off between moving the old files away and the new ones in, when the
    catalog would look empty.
    """
    fs, catalog = hadoop_path(spark, catalog_path)
    if not fs.exists(catalog):
        aside = fs.globStatus(hadoop_path(spark, f"{catalog_path.rstrip('/')}.replaced-*")[1])
        if aside:
            raise FileNotFoundError(f"{catalog_path} is missing; a rewrite left its files in {aside[0].getPath()}")
    finish_appends(spark, catalog_path)
    return read_catalog(spark, catalog_path)


def delta_append(
    rows: DataFrame,
    catalog_path: str,
    identity: Sequence[str] = IDENTITY_COLUMNS,
    report: Callable[[DataFrame], None] | None = None,
    keep_log: bool = False,
) -> DataFrame:
    """Appends the rows whose identity is not stored yet and returns exactly those rows.

    The batch is made whole-row distinct and checkpointed, so its plan runs once, and compared
    with the stored identities null-safely, reading only the folders of the batch's types. Other
    writers wait meanwhile, so jobs that overlap store each row once. The new rows are saved beside
    the catalog before the append, as :func:`finish_appends` needs them if the write fails. Appending
    the same batch again adds nothing.

    If an earlier append broke off, nobody has seen its rows: they are returned along with the new
    ones. ``report`` is called with all of them, for instance to store metrics; if it fails too, the
    next append returns and reports them again.
    """
    spark = rows.sparkSession
    log = append_log(catalog_path)
    batch = materialize(storage_rows(rows).distinct())
    with sole_writer(spark, log):
        stored = _of_types(open_catalog(spark, catalog_path), batch)
        earlier = _open_appends(spark, catalog_path)
        new = materialize(delta_rows(batch, stored.select(*identity), identity))
        name, appended = uuid.uuid4().hex, new
        new.write.parquet(f"{log}/{name}")
        if not new.isEmpty():
            write_partitioned(new, catalog_path, mode="append")
        for other in earlier:
            appended = appended.unionByName(_saved_rows(spark, catalog_path, other))
        if report:
            report(appended)
        for done in [*earlier, name] if keep_log else earlier:
            fs, mark = hadoop_path(spark, f"{log}/_done-{done}")
            fs.create(mark).close()
        if not keep_log:
            fs, own = hadoop_path(spark, f"{log}/{name}")
            fs.delete(own, True)
    return appended


def replace_catalog(rows: DataFrame, catalog_path: str, rows_per_file: int = MAX_ROWS_PER_FILE) -> str:
    """Rewrites the catalog at ``catalog_path`` with ``rows`` and returns where the old files went.

    The new files are written completely to a sibling folder first; only then is the old
    folder renamed aside and the new one renamed into place. The old files are kept under the
    returned path for the caller to inspect or drop. Tasks are sized from a row count so that a
    folder with many rows gets files near ``rows_per_file`` rows, not many small ones. ``rows`` must
    not have been read before a running append ended; appends wait while the catalog is replaced.
    """
    spark = rows.sparkSession
    with sole_writer(spark, append_log(catalog_path)):
        return _replace(spark, rows, catalog_path, rows_per_file)


def _replace(spark: SparkSession, rows: DataFrame, catalog_path: str, rows_per_file: int) -> str:
    staged = materialize(rows)
    # Ranges are only roughly even; aiming at the limit would leave remainders in files of their own.
    partitions = max(1, math.ceil(staged.count() / (0.7 * rows_per_file)))
    run = uuid.uuid4().hex
    staging = f"{catalog_path.rstrip('/')}.rewrite-{run}"
    write_partitioned(staged, staging, mode="errorifexists", num_partitions=partitions)
    fs, current = hadoop_path(spark, catalog_path)
    _, new = hadoop_path(spark, staging)
    backup = f"{catalog_path.rstrip('/')}.replaced-{run}"
    _, old = hadoop_path(spark, backup)
    if fs.exists(current) and not fs.rename(current, old):
        raise OSError(f"could not move {catalog_path} aside; the new files are in {staging}")
    if not fs.rename(new, current):
        raise OSError(f"could not move {staging} to {catalog_path}; the old files are in {backup}")
    return backup
