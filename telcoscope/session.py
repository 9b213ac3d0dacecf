"""Session construction and shared working folders."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar dates, adaptive execution with skew
# splitting, and a modest broadcast threshold so dimension tables only broadcast
# while they are genuinely small.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "telcoscope", master: str | None = None,
                  shuffle_partitions: int | None = None, extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the reports assume.

    On a cluster leave ``master`` unset so spark-submit decides; ``shuffle_partitions``
    should then be sized so each partition holds roughly 128-256 MB of shuffle data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Outputs that must survive lost executors (streaming checkpoints, lineage cuts,
    rollup state) live here.  When the setting is absent a local-mode session gets a
    fresh temporary folder; a cluster session without it is refused, because a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="telcoscope-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
        return root
    raise ValueError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) first")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """The name of a fresh folder below :func:`shared_root` for one run of ``name``; Spark creates it."""
    root = shared_root(spark)
    return f"{root}/telcoscope/{name}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder below :func:`shared_root` that every run of ``name`` over ``data_dir`` shares.

    A rerun replaces its output there, and a stream or rollup finds where it stopped.
    """
    digest = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/telcoscope/{name}/{digest}"


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds anything at ``path``; errors other than a missing path are raised."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True
