"""Where jobs keep durable intermediate data.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, and
streaming jobs keep offsets and state; both belong in the shared folder the
cluster names in ``spark.checkpoint.dir``.  That setting is read from the
session.  Only a local session without it gets a fresh folder of its own,
because on a cluster a machine-local folder would not survive the loss of
that machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for ``DataFrame.checkpoint()``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        configured = tempfile.mkdtemp(prefix="cohortkit-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
