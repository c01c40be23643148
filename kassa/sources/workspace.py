"""Where jobs keep the tables they write.

On a cluster the shared folder named by ``spark.checkpoint.dir`` is used; it
must be reachable by every executor. Only when a local session has no such
setting does a job make its own folder and register it as the checkpoint
directory, so that ``DataFrame.checkpoint`` works as well.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

from kassa.sources.schemas import REQUEST_LOGS


def shared_root(spark: SparkSession) -> str:
    """The session's shared work folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        found = spark.sparkContext.getCheckpointDir()
        if found:
            root = os.path.dirname(found.rstrip("/"))
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="kassa-work-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str, source: str, *, grows: bool = False) -> str:
    """The folder where ``job`` keeps its snapshots for input ``source``.

    The name is derived from the input's path and its files but for request logs, so
    a rerun after a stop finds what earlier runs published, a request log that
    has grown goes on from there, and a refreshed export starts anew. An input that ``grows`` while the job follows it is known by its path
    alone."""
    known = os.path.abspath(source)
    if not grows:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = fs.listStatus(path) if fs.exists(path) else []
        logs = {f"{name}.parquet" for name in REQUEST_LOGS}
        known += "".join(sorted(f"|{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}"
                                for f in files if f.getPath().getName() not in logs))
    digest = hashlib.sha1(known.encode("utf-8")).hexdigest()[:16]
    return os.path.join(shared_root(spark), "kassa", job, digest)
