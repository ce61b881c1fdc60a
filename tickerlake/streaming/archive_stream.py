"""Streaming archive of raw search hits: each hit once, however often it is delivered.

Hits that are equal but for the time they landed are one hit. Each micro-batch adds the hits that the
archive lacks, comparing only with those fetched on the same days, so a hit may be delivered again
after any time and no watermark drops late ones. A replayed batch finds its rows stored and adds
nothing. Hits of an unknown asset type go to a quarantine under the same rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickerlake.functions.columns import is_asset_type, normalized_type, utc_date
from tickerlake.operators.delta import delta_rows
from tickerlake.schema import LOOKUP_HITS_SCHEMA
from tickerlake.session import materialize
from tickerlake.sinks.writers import hadoop_path

DAY = "fetched_day"
_CONTENT = [c for c in LOOKUP_HITS_SCHEMA.names if c != "landed_at"]
_STORED = T.StructType([*LOOKUP_HITS_SCHEMA.fields, T.StructField(DAY, T.DateType())])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived hits; an archive that doesn't exist yet is empty."""
    fs, folder = hadoop_path(spark, path)
    return spark.read.schema(_STORED).parquet(path) if fs.exists(folder) else spark.createDataFrame([], _STORED)


def archive_hits(hits: DataFrame, path: str) -> None:
    """Adds the hits that the archive at ``path`` lacks, each with its first landing time."""
    once = hits.groupBy(*_CONTENT).agg(F.min("landed_at").alias("landed_at")).withColumn(DAY, utc_date("fetched_at"))
    batch = materialize(once)
    days = [r[0] for r in batch.select(DAY).distinct().collect()]
    stored = read_archive(hits.sparkSession, path).where(F.col(DAY).isin(days))
    new = materialize(delta_rows(batch, stored, _CONTENT))
    new.repartitionByRange(DAY, "symbol", "term").write.mode("append").partitionBy(DAY).parquet(path)


def start_hit_archive(hits: DataFrame, archive: str, quarantine: str, checkpoint_location: str) -> StreamingQuery:
    """Archives what has landed of a stream of hits and stops; started again, it goes on from there."""

    def each(batch: DataFrame, batch_id: int) -> None:
        usable = F.coalesce(is_asset_type(normalized_type("requested_type")), F.lit(False))
        archive_hits(batch.where(usable), archive)
        archive_hits(batch.where(~usable), quarantine)

    writer = hits.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_location)
    return writer.trigger(availableNow=True).start()
