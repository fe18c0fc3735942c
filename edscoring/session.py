"""Where jobs keep the tables, checkpoints and files they write.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` so that every executor, and a restarted driver,
sees the same files.  Only a local-mode session without that setting gets a
fresh folder of its own, which is then also made the session's checkpoint
directory.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder for job output, setting one up in local mode."""
    folder = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs need a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="edscoring-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty location under the shared folder for one run of job ``name``."""
    return f"{shared_folder(spark)}/edscoring/{name}-{uuid.uuid4().hex[:12]}"


def lasting_folder(spark: SparkSession, name: str, *inputs: str) -> str:
    """The one location that job ``name`` keeps its state in for these ``inputs``.

    Every run over the same inputs finds what the runs before it stored.
    """
    digest = hashlib.sha1("\n".join(i.rstrip("/") for i in inputs).encode("utf-8")).hexdigest()
    return f"{shared_folder(spark)}/edscoring/{name}-of-{digest[:12]}"
