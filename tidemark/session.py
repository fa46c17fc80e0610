"""Session helpers: building a session and finding shared scratch storage.

Jobs that cut lineage or keep state (stream checkpoints, replica state,
quarantine tables) write under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be shared storage on a cluster;
only when it is unset (a laptop, a unit test) does :func:`work_root` fall back
to a fresh local folder and record it in the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app: str = "tidemark",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and state, from ``spark.checkpoint.dir``.

    ``spark.checkpoint.dir`` is fixed when the session starts.  When it is
    absent, the SparkContext's checkpoint folder is used; when that is unset
    too, a new local folder becomes the checkpoint folder, so later calls
    agree; this fallback exists only for local sessions.  On a cluster the
    setting must name shared storage.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session has no SparkContext: the setting
        # is the only source.
        if not root:
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder on shared storage")
        return root
    root = root or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a folder on shared storage: state and "
                "checkpoints must survive the loss of any one machine"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under :func:`work_root`."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")
