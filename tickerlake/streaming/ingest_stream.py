"""Streaming ingest: landed search hits in, new enriched catalog rows appended per micro-batch.

Hits are read as a file stream with their declared schema, oldest files first. There is no
watermark: novelty never expires, so the only state is the catalog itself, and late hits are
processed like any other. Each micro-batch runs discovery for the hits it holds (every term,
known types only) against the catalog as it stands and appends rows with an unseen identity.

Progress lives in the checkpoint location. ``foreachBatch`` may replay a micro-batch after a
failure; opening the catalog first finishes an append that broke off, and the identity check makes
the replay add nothing more, so the catalog ends the
same as if every batch had run once, and the same as one discovery over all hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickerlake.operators.search import distinct_symbols
from tickerlake.plans.enrich import AsOf, enrich
from tickerlake.schema import LOOKUP_HITS_SCHEMA
from tickerlake.sinks.catalog_writer import delta_append, open_catalog
from tickerlake.sources.tables import Sources


def landed_hits(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of search hits from Parquet files landing under ``landing_path``."""
    reader = spark.readStream.schema(LOOKUP_HITS_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_path)


def ingest_micro_batch(hits: DataFrame, sources: Sources, catalog_path: str, as_of: AsOf = None) -> DataFrame:
    """Appends the new enriched rows that one batch of hits finds; returns them."""
    spark = hits.sparkSession
    candidates = distinct_symbols(hits)
    rows = enrich(candidates, sources, open_catalog(spark, catalog_path), as_of)
    return delta_append(rows, catalog_path)


def start_incremental_ingest(
    hits: DataFrame,
    sources: Sources,
    catalog_path: str,
    checkpoint_location: str,
    as_of: AsOf = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Starts the streaming ingest of ``hits`` (a streaming frame, see :func:`landed_hits`).

    With ``available_now`` it processes what has landed and stops; otherwise it runs on a
    ``processing_time`` trigger until stopped. ``sources.hits`` is not used: hits come from the
    stream.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest_micro_batch(batch, sources, catalog_path, as_of)

    writer = hits.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
