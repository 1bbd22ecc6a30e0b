"""Where jobs put the tables, stages and checkpoints they write.

All durable scratch space lives under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster), so that a lost
executor or a restarted driver finds every staged table again.  When that
setting is absent and Spark runs in local mode (tests, a laptop), a fresh
temporary folder is created once and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    """Return the shared folder for this session's durable scratch data."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    root = tempfile.mkdtemp(prefix="cdplake-")
    sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job (never reused, never cleared)."""
    return f"{scratch_root(spark)}/cdplake-runs/{name}-{uuid.uuid4().hex[:12]}"


# SQL settings that matter for these jobs at scale; all can change at run time.
SCALE_SETTINGS = {
    # re-plan from real shuffle sizes: coalesce small partitions, split skewed ones
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # a scan task reads at most this much Parquet
    "spark.sql.files.maxPartitionBytes": "256m",
    # timestamps render and parse as UTC unless a job names a zone
    "spark.sql.session.timeZone": "UTC",
    # partition folder values are text ("0042" stays "0042")
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def tune(spark: SparkSession, shuffle_partitions: int | None = None) -> SparkSession:
    """Apply the settings above (and the shuffle partition count, if given)."""
    for k, v in SCALE_SETTINGS.items():
        spark.conf.set(k, v)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return spark
