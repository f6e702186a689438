"""Where jobs keep their outputs, quarantines and streaming checkpoints.

Jobs write into the shared folder that the cluster names in
``spark.checkpoint.dir``, so that every executor, and a restarted job, sees the
same files. When a local session has no such folder, a fresh one is made for
the session; a cluster session must name one.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, made for local sessions if unset.

    The configured ``spark.checkpoint.dir`` comes first: it names the same
    folder for every application, so a restarted job finds its earlier
    checkpoints. When the folder was set on the context alone, it is the parent of
    ``SparkContext.getCheckpointDir``, which is a fresh subfolder per application.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception as err:  # a remote session has no local context to ask
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share") from err
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyframe-"))
    return sc.getCheckpointDir().rstrip("/").rpartition("/")[0]


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A folder for one job reading one source, stable across reruns."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/tallyframe/{job}/{tag}"
