"""Where jobs keep their working state, read from the Spark session.

Checkpoints go to the folder the cluster names in ``spark.checkpoint.dir``
(or the SparkContext's checkpoint directory). Only when neither is set does
a job fall back to a folder under ``spark.sql.warehouse.dir``, which is
shared storage on a cluster as well. Warehouse tables live under
``wardflow.warehouse.dir`` or, by default, under the Spark warehouse.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "wardflow.warehouse.dir"


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def warehouse_root(spark: SparkSession) -> str:
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit
    return os.path.join(_strip_scheme(spark.conf.get("spark.sql.warehouse.dir")), "wardflow")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a shared one only if none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = os.path.join(warehouse_root(spark), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stable_checkpoint_root(spark: SparkSession) -> str:
    """A checkpoint folder that stays the same across sessions, for streaming progress.

    ``SparkContext.setCheckpointDir`` adds a fresh subfolder per context, which
    suits lineage cuts but not a stream that must resume where it stopped;
    streams therefore use the configured folder itself.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    return os.path.join(warehouse_root(spark), "_checkpoints")


def full_path(folder: str) -> str:
    """An absolute form of a folder's path; one with a scheme (``s3a://...``) is one already."""
    return folder if "://" in folder else os.path.abspath(_strip_scheme(folder))


def folder_token(*folders: str) -> str:
    """A short stable name for one or more folders, used to key state that belongs to them."""
    return hashlib.sha1("|".join(map(full_path, folders)).encode()).hexdigest()[:12]
