"""Where jobs put their tables and checkpoints.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir`` (read from
the session); a session without one uses its warehouse folder. Each job run takes a fresh
sub-folder, so runs never overwrite or delete each other's output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def root(spark: SparkSession) -> str:
    """The shared folder for this library's outputs."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/topicland"


def new_run(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{root(spark)}/{job}/{uuid.uuid4().hex[:16]}"
