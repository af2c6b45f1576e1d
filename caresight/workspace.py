"""Where jobs keep their stored tables, checkpoints and outputs by default.

Jobs that write take an explicit folder. When none is given they use a fresh
folder under the shared checkpoint folder named by ``spark.checkpoint.dir``, so
every executor and a restarted driver see the same files. A machine-local
temporary folder is used only when Spark runs in local mode without that
setting.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir`` (or the folder given to
    ``SparkContext.setCheckpointDir``); in local mode a temporary folder if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    try:
        context = spark.sparkContext
    except Exception:
        context = None  # a remote session: only the session setting is visible
    if context is not None:
        root = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        if root:
            return root
        if context.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="caresight-")
            context.setCheckpointDir(root)
            return root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; pass an explicit output folder on a shared file system"
    )


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under :func:`shared_root` named after ``purpose``."""
    return os.path.join(shared_root(spark), "caresight", f"{purpose}-{uuid.uuid4().hex}")
