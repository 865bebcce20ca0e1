"""Session settings and the shared work folder.

Jobs that must cut lineage or store intermediate tables write under the
folder the cluster names in ``spark.checkpoint.dir``; on a cluster that is
shared storage, so a lost executor never takes stored work with it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

# Settings that the jobs rely on: adaptive execution re-plans joins from
# measured sizes and splits skewed partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(app_name: str = "shopstar", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  Reliable checkpoints go to the
    same place, so it is also registered with the SparkContext when the
    context has none yet.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not root and current:
        root = current
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage "
            "so that stored intermediate tables survive the loss of an executor"
        )
    if not current:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work folder for one run."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/shopstar/{label}-{stamp}-{uuid.uuid4().hex[:8]}"
