"""Where jobs that write keep their outputs when no path is given.

Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir``, or else under the session's warehouse, which all
nodes share as well. They survive the loss of an executor and are visible to
every node. Each call gets a fresh sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; the warehouse when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/pollwise/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable, not local)."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)
