"""Spark session settings and the shared working folder.

The settings favour large inputs: adaptive execution re-plans joins and
partition counts from real shuffle sizes, skewed join partitions are split,
and timestamps are compared in UTC so that wall-clock columns never shift.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every storemart job relies on.  They are applied only when the
# caller has not chosen a value already.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


# Sizing for a cluster reading large inputs: start from many shuffle
# partitions and let adaptive execution coalesce them towards 256 MB each,
# read files in 256 MB splits, and broadcast sides up to 64 MB (adaptive
# execution re-checks the real size before it broadcasts).
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # streaming state (seen event ids, per-order latest events) kept on local
    # disk in RocksDB instead of executor memory
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "storemart",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  cluster: bool | None = None) -> SparkSession:
    """Create (or reuse) a session with the storemart defaults.

    ``master`` is left to the cluster manager when None.  The cluster sizing
    applies unless the master is local (override with ``cluster``).  The web
    UI is off: batch jobs have no use for it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder.config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    on_cluster = cluster if cluster is not None else not (master or "").startswith("local")
    settings = dict(DEFAULT_CONF, **(CLUSTER_CONF if on_cluster else {}))
    for key, value in settings.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime-settable defaults to an existing session."""
    for key, value in DEFAULT_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # a static setting fixed by the cluster stays as it is
            pass


COMPRESSION = "zstd"   # of stored tables and intermediate results

_FALLBACK_DIRS: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    On a cluster this is ``spark.checkpoint.dir``, which every executor can
    reach; a cluster session without it fails here, before rows could be left on
    the executors' own disks.  Only a local session gets a fresh local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base and not spark.sparkContext.master.startswith("local[") \
            and spark.sparkContext.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not base:
        key = id(spark.sparkContext)
        base = _FALLBACK_DIRS.get(key)
        if base is None:
            base = tempfile.mkdtemp(prefix="storemart-")
            _FALLBACK_DIRS[key] = base
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    return base


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def stash(df, purpose: str = "stash"):
    """Write ``df`` as Parquet to a fresh folder under the shared folder and
    return the stored rows.

    This cuts the lineage like a checkpoint, but keeps the columnar format:
    later reads are vectorised, prune columns and push filters down.  A lost
    executor recomputes nothing upstream of the stored table.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.parquet(path)
