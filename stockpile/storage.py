"""Where jobs keep intermediate and scratch data.

Jobs never use a machine-local temporary folder: on a cluster every
executor must see the same files. Scratch space lives under the session's
checkpoint directory, the shared folder the cluster names in
``spark.checkpoint.dir`` (or that the application set with
``SparkContext.setCheckpointDir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint directory; raises if none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a shared folder "
            "(or call SparkContext.setCheckpointDir) before running jobs"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the checkpoint directory, named after ``label``."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
