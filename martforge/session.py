"""Session helpers: where jobs keep lineage checkpoints and scratch data.

Iterative jobs (the pointer walks in :mod:`martforge.operators.lineage`) and
streaming jobs need a folder every executor can reach. On a cluster that is the
shared folder named by ``spark.checkpoint.dir``; this module reads it from the
session. Only a local-mode session without the setting gets a fresh folder of
its own, because there the whole "cluster" is one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class MissingCheckpointDir(RuntimeError):
    """Raised on a cluster session that names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, as a URI or path.

    A local-mode session without ``spark.checkpoint.dir`` gets a new temporary
    folder, which is then set on the session so every later job agrees on it.
    A cluster session without the setting raises: a machine-local folder is not
    reachable from executors and would not survive their loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise MissingCheckpointDir(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="martforge-checkpoints-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root for one run's data."""
    app = spark.sparkContext.applicationId
    return f"{checkpoint_root(spark)}/martforge/{app}/{purpose}-{uuid.uuid4().hex[:12]}"
