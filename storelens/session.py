"""Spark session and working-folder helpers.

Analyses never create their own session: callers pass one in.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, conf: dict[str, str] | None = None
) -> SparkSession:
    """A session on this machine, for scripts and tests: UTC, no web UI; `conf` adds settings.

    Jobs submitted to a cluster use `SparkSession.builder.getOrCreate()`, which keeps its settings.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName("storelens")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    On a local master with no such setting, a fresh folder under the system temp directory is
    created and registered as the checkpoint folder. On a cluster the setting is required,
    because executors on other machines cannot see a machine-local folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    if id(sc) in _LOCAL_FOLDERS:
        return _LOCAL_FOLDERS[id(sc)]
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="storelens-")
    sc.setCheckpointDir(os.path.join(folder, "rdd"))
    _LOCAL_FOLDERS[id(sc)] = folder
    return folder


_LOCAL_FOLDERS: dict[int, str] = {}


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A new, unique sub-folder of the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"
