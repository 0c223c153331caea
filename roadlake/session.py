"""Session settings and the shared working folder.

Event times in the feeds carry no offset and are read as UTC, so every job pins the
session time zone to UTC.  Jobs that land tables or keep streaming checkpoints write
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), which every
executor can reach and which survives the loss of any one machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
}

SCALE_SETTINGS = {
    # Re-plan joins and aggregations at runtime from real sizes; split skewed join keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


STATE_SETTINGS = {
    # Keyed streaming state (seen record ids, incidents, devices) grows with the data:
    # keep it in RocksDB on local disk rather than in executor heap, and checkpoint only
    # the changes of each micro-batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every roadlake job relies on: UTC session zone, adaptive
    execution, and a disk-backed state store for streaming state.

    The state store setting applies to queries started from a fresh checkpoint; a
    checkpoint keeps the store it was created with.
    """
    for key, value in {**UTC_SETTINGS, **SCALE_SETTINGS, **STATE_SETTINGS}.items():
        spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set in ``spark.checkpoint.dir``.

    Raises when the session names none: landed tables and checkpoints must live on
    storage every executor and a restarted driver can see.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...)"
        )
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_folder(spark)}/roadlake/{job}/{uuid.uuid4().hex}"
