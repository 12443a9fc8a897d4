"""Shared scratch space for materialised intermediate tables.

Intermediate results that must survive the loss of an executor are written
under the folder the cluster names in ``spark.checkpoint.dir``.  Only when
that setting is absent and Spark runs in local mode is a private temporary
folder used instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set on the session if only the conf names it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current is not None:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a shared folder; intermediate tables are written there"
        )
    folder = tempfile.mkdtemp(prefix="airgrid-checkpoint-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/airgrid/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Cut the lineage of ``df`` by writing it as a Parquet table in the shared
    checkpoint folder and reading it back.

    Used before a result is read by several later actions, so the upstream
    plan runs exactly once (a reliable RDD checkpoint would compute it twice)
    and a lost executor does not force recomputing it.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
