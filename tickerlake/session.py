"""Where jobs keep intermediate and scratch output.

Jobs that must cut lineage (a fetch whose answers may change, a delta that its own append would
empty) use ``DataFrame.checkpoint()``, which writes to the session's checkpoint directory. On a
cluster that directory is shared storage named by ``spark.checkpoint.dir``; it is only filled in
here when it is unset and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint directory of the session, set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name shared storage when Spark runs on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="tickerlake-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint directory for output of one run."""
    return f"{checkpoint_root(spark).rstrip('/')}/tickerlake/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the checkpoint directory, its lineage cut.

    Used where a plan is read by several later steps, or where its inputs are about to change
    (a delta before its own append, a provider's answers). Survives the loss of executors,
    unlike a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
