"""Session settings the model relies on.

The model partitions every table by the scenario key ``(entity, scenario)``
once and keeps that partitioning through all later joins, windows and
aggregations, which are all keyed by the scenario plus something else (a
year, an instrument, a creditor). Spark only reuses a partitioning on a
subset of the join keys when ``requireAllClusterKeysForCoPartition`` is off;
with it on, every join on ``(entity, scenario, year)`` would shuffle again.

A union counts as unpartitioned: Spark otherwise zips its partitions with those of
a join's other side even where their numbers differ, and the query fails.

A few shuffled bytes of a scenario grow into many ledger rows within the same
task. So partitions are kept small, and their number grows with the input.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "2000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the model's plans are designed for."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the session has a reliable checkpoint folder, and return it.

    The folder the cluster names in ``spark.checkpoint.dir`` is used when set.
    Only a local-mode session without one gets a fresh folder of its own; on a
    cluster a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(named or tempfile.mkdtemp(prefix="debtflow-checkpoints-"))
    return sc.getCheckpointDir()


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, the same in every session.

    Spark's own checkpoint folder lies in it, under a name that is new in each session.
    """
    return ensure_checkpoint_dir(spark).rstrip("/").rpartition("/")[0]


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that does not exist yet, where all executors can write."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
