"""Session settings and shared storage locations.

Every date key and month label in the warehouse is a UTC calendar value, so
jobs pin the session time zone to UTC. Jobs that write tables put them under
a warehouse root that all executors can reach: the ``ordermart.warehouse.dir``
setting when present, else a folder inside ``spark.checkpoint.dir``, the
shared folder the cluster names for lineage cuts.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "ordermart.warehouse.dir"


def build_session(master: str = "local[*]", app_name: str = "ordermart",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs expect (UTC, adaptive execution)."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Date keys and month labels are UTC; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session. Only a local-mode session without one gets a fresh
    temporary folder, since on a cluster such a folder would not be shared.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="ordermart-checkpoint-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/ordermart-warehouse"


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder of its own for one run of a job, under the warehouse root."""
    return f"{warehouse_root(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"
