"""Session settings and shared storage locations."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC session clock, adaptive execution with skew
# handling, and Arrow for the few pandas hand-offs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "switchboard",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and quarantine written by the jobs.

    This is the cluster's ``spark.checkpoint.dir``.  Where the session names
    none, a folder under the SQL warehouse is registered as the checkpoint
    folder, so both reliable checkpoints and written tables share one place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_switchboard"
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: reuse the cluster's folder if set."""
    if spark.sparkContext.getCheckpointDir():
        return
    root = storage_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")


def dataset_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable location for one job's output over one input folder.

    Re-running a job over the same input lands in the same place, which is
    what makes partition overwrites and checkpoint resumes idempotent.
    """
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/{job}/{digest}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A location no earlier run has used, for jobs that must start empty."""
    return f"{storage_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
