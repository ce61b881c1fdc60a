"""Streaming export: each appended catalog row is written once, across a restart."""

from __future__ import annotations

from compare import normalized
from pyspark.sql import functions as F

from tickerlake.sinks.export import read_export
from tickerlake.sources.tables import read_source
from tickerlake.streaming import export_stream


def test_export_resumes_without_loss_or_repeats(spark, data_root, scratch):
    rows = read_source(spark, str(data_root / "sf0.001"), "catalog_rows")
    early = rows.where(F.col("added") < F.lit("2025-07-01").cast("date"))
    late = rows.where(F.col("added") >= F.lit("2025-07-01").cast("date"))
    landing, out, checkpoint = str(scratch / "landing"), str(scratch / "out"), str(scratch / "ckpt")

    early.coalesce(1).write.parquet(landing)
    stream = export_stream.appended_catalog_rows(spark, landing)
    export_stream.start_catalog_export(stream, out, checkpoint).awaitTermination()
    assert read_export(spark, out, "json").count() == early.count()

    late.coalesce(1).write.mode("append").parquet(landing)
    stream = export_stream.appended_catalog_rows(spark, landing)
    export_stream.start_catalog_export(stream, out, checkpoint).awaitTermination()
    assert normalized(read_export(spark, out, "json").collect()) == normalized(rows.collect())

    stream = export_stream.appended_catalog_rows(spark, landing)
    export_stream.start_catalog_export(stream, out, checkpoint).awaitTermination()
    assert read_export(spark, out, "json").count() == rows.count()
