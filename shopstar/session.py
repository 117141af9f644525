"""Session settings and the shared working folder.

Jobs that write tables, stream checkpoints or lineage cuts put them under one
working root. On a cluster that root must be shared storage, so it is taken
from ``spark.checkpoint.dir`` as the cluster sets it. Only a local session
without that setting (tests, a laptop) gets a fresh private folder instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", app_name: str = "shopstar", **conf: str) -> SparkSession:
    """A session with the settings the jobs are designed for: adaptive query
    execution (partition coalescing, skew-join splitting, runtime broadcast
    conversion), UTC time and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        # Noting the Python line of every column expression makes large plans several times slower to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for this application's tables and checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/") + "/shopstar"
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="shopstar-")
        sc.setCheckpointDir(root + "/rdd")
        _LOCAL_ROOTS[app] = root
    return _LOCAL_ROOTS[app]


def new_run_id() -> str:
    """A unique name for one run's output folders."""
    return uuid.uuid4().hex[:12]
