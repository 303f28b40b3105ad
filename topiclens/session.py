"""Session settings and shared scratch space.

Jobs that need a place for checkpoints or intermediate tables use the folder
named by ``spark.checkpoint.dir``, which on a cluster is shared storage.  Only
a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings this library is tuned for.  Adaptive execution re-plans joins with
#: runtime sizes (broadcasting only sides measured small) and splits skewed
#: shuffle partitions; ANSI mode stays on.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``.  A local-mode session without it gets a
    fresh temporary folder, registered as its checkpoint directory; a cluster
    session without it is refused, because executors cannot share a local
    folder.
    """
    sc = spark.sparkContext
    current = (sc.getCheckpointDir()
               or spark.conf.get("spark.checkpoint.dir", None)
               or sc.getConf().get("spark.checkpoint.dir", None))
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="topiclens-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
