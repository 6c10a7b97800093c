"""Session settings and shared storage locations.

Jobs write their tables under one output root on shared storage. The root is
the session setting ``spark.matchflow.warehouse`` when set, else Spark's own
``spark.sql.warehouse.dir``; on a cluster both name a shared file system, never
a machine-local folder. Outputs of different input datasets are kept apart by a
short digest of the input folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WAREHOUSE_KEY = "spark.matchflow.warehouse"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "matchflow") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def output_root(spark: SparkSession, data_dir: str | None = None) -> str:
    """Folder holding the tables written for the dataset at ``data_dir``."""
    root = spark.conf.get(WAREHOUSE_KEY, None) or spark.conf.get("spark.sql.warehouse.dir")
    root = root.rstrip("/") + "/matchflow"
    if data_dir is None:
        return root
    normalized = os.path.normpath(_strip_scheme(str(data_dir)))
    digest = hashlib.sha1(normalized.encode("utf-8")).hexdigest()[:12]
    return f"{root}/{os.path.basename(normalized) or 'data'}-{digest}"


def ensure_checkpoint_dir(spark: SparkSession, data_dir: str | None = None) -> str:
    """Return the checkpoint folder, setting one only when the session has none.

    A cluster names its shared checkpoint folder in ``spark.checkpoint.dir``;
    that setting always wins. Only where it is unset (as in local tests) is a
    folder under the output root used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or output_root(spark, data_dir) + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
