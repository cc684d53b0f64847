"""Session helpers: a sensibly configured SparkSession and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Off-heap, disk-backed store for streaming state (dedupe sets, running aggregates).
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "adoptlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and a UTC session clock.

    Adaptive execution coalesces small shuffle partitions and splits skewed ones at run
    time, which matters because one package can hold a large share of all downloads.
    Streaming state lives in RocksDB: the star stream keeps every event id it has seen
    (a redelivery may come at any time), which must not sit on the executor heap.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables, streaming checkpoints and lineage cuts all go here so that any
    executor (and a restarted job) can see them.  A machine-local folder is never used.
    """
    value = None
    try:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if not value:
            value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    if not value:
        try:
            value = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            value = None
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/rdd")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/adoptlens/{job}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """The folder under the shared folder in which every run of ``job`` over ``inputs`` keeps its tables."""
    key = hashlib.sha256("\n".join(text.rstrip("/") for text in inputs).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/adoptlens/{job}/{key}"
