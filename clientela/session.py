"""Where jobs keep their intermediate and output folders.

Jobs that write snapshots, checkpoints or stream state need a folder every
executor can reach. It comes from the session's ``spark.checkpoint.dir`` (the
cluster's shared folder). Only a local-mode session without that setting gets
a fresh folder of its own, since there the local disk is the whole cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's job outputs and checkpoints."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors before running jobs"
            )
        root = tempfile.mkdtemp(prefix="clientela-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder name no earlier run used, under the shared folder."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, path: str, compression: str | None = None):
    """Write ``df`` once to ``path`` (Parquet) and return a DataFrame reading it.

    Cuts the lineage like a reliable checkpoint, but computes ``df`` a single
    time, and the result survives the loss of any executor.
    """
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
