"""Session construction and the shared working folder for checkpoints, models and written tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "tabulark",
    extra_conf: dict[str, str] | None = None,
    local_memory: str = "16g",
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution, UTC time and no web UI.

    On a cluster, pass ``master=None`` and size ``shuffle_partitions`` to the data: about
    128-256 MB of shuffle data per partition. Adaptive execution coalesces small partitions,
    splits skewed join partitions and turns joins into broadcasts only after measuring a side.
    In local mode every task runs inside the driver process, so its heap is ``local_memory``
    (it only takes effect when this call starts the JVM).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if master and master.startswith("local"):
        conf["spark.driver.memory"] = local_memory
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for checkpoints, saved models and written tables.

    It is the shared folder named by ``spark.checkpoint.dir``. A local-mode session without
    that setting gets a fresh temporary folder, which is then registered as its checkpoint
    folder; a cluster session without it is an error, since executors cannot share a local disk.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="tabulark-")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set("spark.checkpoint.dir", base)
    return os.path.join(base, *parts) if parts else base


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder for one run's outputs under :func:`work_dir`: ``<parts>/<time>-<random>``.

    Names sort by creation time, so the newest run is the largest name; nothing from earlier
    runs is overwritten or removed.
    """
    import time
    import uuid

    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]
    return work_dir(spark, *parts, stamp)


def table_tag(location: str) -> str:
    """Short stable name for a table folder, used to keep per-dataset outputs apart."""
    import hashlib

    clean = location.rstrip("/")
    return os.path.basename(clean).replace(".", "_") + "-" + hashlib.md5(clean.encode()).hexdigest()[:8]
