"""Shared folders for job outputs, state and streaming checkpoints.

Jobs write under the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``). Only a local session without that setting
gets a fresh temporary folder, which is then registered as its checkpoint
folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set for local sessions only."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="branchlens-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "branchlens", job, uuid.uuid4().hex)
