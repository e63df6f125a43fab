"""Session settings every job relies on, and the shared scratch location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the operators depend on for correct results:
# - all instants are rendered and truncated in UTC;
# - a JSON object that repeats a key keeps the last value, as JavaScript does.
_REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the library needs; safe to call repeatedly."""
    for key, value in _REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-owned tables.

    It is taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Only a local-mode session without one gets a fresh private
    folder; a cluster session without it is refused, because executors on
    other machines could not see a machine-local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="loglens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder under the checkpoint root for one job run.

    Spark creates the folder with the first table written below it.
    """
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
