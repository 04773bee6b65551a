"""Shared storage for checkpoints, loaded tables and committed results.

Everything a job persists lives under the folder the cluster names in
``spark.checkpoint.dir``: it is shared by all executors and survives the loss
of any of them. When the setting is absent and Spark runs in local mode (a
laptop or a test), a private temporary folder is created once per session and
registered as the checkpoint folder; on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


class WorkspaceNotConfigured(RuntimeError):
    """No shared checkpoint folder is configured on a cluster session."""


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local runs when missing."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None)
    if not root and sc.getCheckpointDir():
        # setCheckpointDir() registers <folder>/<application uuid>; keep <folder>.
        root = sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise WorkspaceNotConfigured(
                f"set {CHECKPOINT_KEY} to a shared folder (HDFS, object store) before running persistent jobs"
            )
        root = tempfile.mkdtemp(prefix="urbanmove-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder for one job's persistent state, keyed by the inputs it reads.

    The same job over the same inputs always lands in the same folder, which
    is what lets a re-run resume or skip finished work.
    """
    key = hashlib.sha1("\x00".join(os.path.abspath(i) if "://" not in i else i for i in inputs).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/urbanmove/{job}/{key}"


def delivery_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder for results of the inputs as they are now: changed, added or removed files lead to another folder."""
    jvm = spark.sparkContext._jvm
    seen = []
    for path in inputs:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
        while files.hasNext():
            status = files.next()
            seen.append(f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}")
    return f"{job_folder(spark, job, *inputs)}/{hashlib.sha1(chr(10).join(sorted(seen)).encode()).hexdigest()[:16]}"


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder in the shared workspace that no other run uses, for results a job writes and reads back."""
    return f"{checkpoint_root(spark)}/urbanmove/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists on the path's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when the path names a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())
