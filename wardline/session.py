"""Session helpers: output folders and the settings the jobs rely on."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

OUTPUT_FOLDER = "wardline"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write their tables, manifests and stream checkpoints under it, so every
    executor and a restarted driver see the same files.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


NAMESPACE_KEY = "wardline.namespace"
# Bumped whenever the layout of written tables changes, so a new layout never
# resumes from tables or checkpoints written in an older one.
STORAGE_VERSION = "v2"


def namespace(spark: SparkSession) -> str:
    """The session's output namespace (``wardline.namespace``, default the storage
    version), which keeps the tables of separate environments or runs apart."""
    return spark.conf.get(NAMESPACE_KEY, STORAGE_VERSION)


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for one job over one input folder.

    The same job over the same input in the same namespace always lands in the
    same place, which is what makes re-runs idempotent and stream restarts
    resume from their checkpoint.
    """
    tag = hashlib.sha256(source.encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/{OUTPUT_FOLDER}/{namespace(spark)}/{job}/{tag}"



def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the shared folder with the SparkContext so ``checkpoint()`` can use it."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/{OUTPUT_FOLDER}/_rdd")
