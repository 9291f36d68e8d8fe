"""Where jobs write their tables, checkpoints and models.

Jobs write under the cluster's shared checkpoint folder, the one named by
``spark.checkpoint.dir``. Only when the session names none (a local run or a
test) does this module create a private folder and register it as the
checkpoint folder. Every run takes a fresh sub-folder, so nothing is ever
overwritten or deleted.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a private one only on a single machine that names none."""
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named
    try:
        sc = spark.sparkContext
    except Exception:  # a remote (Connect) session exposes only its conf
        sc = None
    root = sc.getCheckpointDir() if sc is not None else None
    if not root:
        if not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="wattline-")
        if sc is not None:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return _join(checkpoint_root(spark), "wattline", f"{job}-{uuid.uuid4().hex[:12]}")


def stable_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for stores that runs append to; it outlives the application if ``spark.checkpoint.dir`` is set."""
    return _join(checkpoint_root(spark), "wattline", *parts)


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)
