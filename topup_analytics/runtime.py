"""Session settings and the folders where jobs keep checkpoints and outputs.

Jobs never invent storage locations of their own on a cluster: checkpoints,
stream state and job outputs live under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a fresh
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a session for these jobs should carry; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "topup-analytics", **conf: str) -> SparkSession:
    """Get or create a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


# Folders made for local sessions that name no checkpoint folder, by application id.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and outputs, from ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder (once per
    application), which also becomes its ``DataFrame.checkpoint()`` folder. A
    cluster session without the setting is an error: executors need a folder
    they all reach.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.applicationId not in _LOCAL_ROOTS:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="topup-analytics-")
    return _LOCAL_ROOTS[sc.applicationId]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under :func:`checkpoint_root`."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job, under :func:`checkpoint_root`."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
