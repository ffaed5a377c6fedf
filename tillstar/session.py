"""Session settings and the shared scratch location.

Jobs never invent storage locations on their own: intermediate results that
must survive the loss of an executor go under the shared folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting
gets a private temporary folder, which is how tests and laptop runs work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every tillstar job relies on: UTC dates and timestamps, adaptive
# execution (runtime broadcast of small join sides, skewed partition splits,
# partition coalescing) and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let Spark prune a large join side by the keys of a small one where it
    # expects to gain from it.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # Keep small shuffles (a few days of a small extract) spread over the
    # cores instead of coalescing them into one task; large shuffles still
    # coalesce towards the advisory partition size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


def build_session(master: str | None = None, app_name: str = "tillstar",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            # Static settings of a session built elsewhere stay as they are.
            pass


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, setting a private one only for local sessions."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder for "
            "intermediate results")
    local = tempfile.mkdtemp(prefix="tillstar-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def scratch_root(spark: SparkSession, purpose: str = "work") -> str:
    """A fresh folder name under the shared checkpoint folder for this run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tillstar-{purpose}-{uuid.uuid4().hex[:12]}"
