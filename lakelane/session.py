"""Session helpers: where jobs may write their own files.

On a cluster every executor must see the folder a job writes to, so scratch
output and lineage cuts go under the shared folder named by
``spark.checkpoint.dir``. Only a local session may fall back to a private
temporary folder, and then it records it as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job output of this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="lakelane-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/lakelane/{label}-{uuid.uuid4().hex[:16]}"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet file holding table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan
    only once (a checkpoint of an unpersisted plan computes it twice), keeps
    column pruning and statistics for later reads, and survives the loss of
    any executor. Values computed per row, such as generated ids, are fixed
    by the write.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
