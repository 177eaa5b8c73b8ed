"""Where jobs keep durable files: the session's checkpoint folder.

Reports, stream checkpoints and incrementally merged tables must live on
storage every executor and a restarted driver can reach.  That is the folder
the cluster names in ``spark.checkpoint.dir``.  When the session has none and
runs in local mode (tests, a laptop), a fresh local folder is created and
registered; on a cluster without the setting the job refuses to run rather
than write to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Connect) one."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local runs if unset."""
    sc = _context(spark)
    root = (sc.getCheckpointDir() if sc is not None else None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc is not None and sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return (sc.getCheckpointDir() if sc is not None else None) or root
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "reports and stream state cannot live on one machine's disk"
        )
    local = tempfile.mkdtemp(prefix="adlens-checkpoints-")
    if sc is not None:
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir()
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def parallelism(spark: SparkSession, default: int = 8) -> int:
    """Task slots of the session, for sizing driver-side job concurrency."""
    sc = _context(spark)
    return sc.defaultParallelism if sc is not None else default


def new_output_dir(spark: SparkSession, purpose: str) -> str:
    """A path under the checkpoint folder that no earlier run has used."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
