"""Session helpers: where jobs keep checkpoints, models and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints, saved models and job outputs go below it so that every executor can reach
    them. When the setting is absent in a local session, a private folder is created and
    registered as the checkpoint directory; on a cluster that is an error, since executors do
    not see the driver's folders.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="featurelens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, pointing it at the shared root if needed."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/checkpoints")


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the shared root for one job's output."""
    return f"{shared_root(spark)}/featurelens/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, base: str, name: str):
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stream_path(base: str, name: str) -> str:
    """Where a stream reads table ``name``, be it one file or a folder of part files.

    The braces make it a pattern with one match; a plain path must be a folder.
    """
    return f"{base.rstrip('/')}/{{{name}}}.parquet"


def ensure_importable(spark: SparkSession) -> None:
    """Ship this package to the executors' Python workers once per session.

    Operators that run Python on executors (``mapInPandas``, ``applyInPandas``) refer to
    functions of this package, so a zip of it is added with ``addPyFile``, which Spark
    distributes to every executor (the driver cannot tell what the executors have
    installed). The zip is written below the shared folder when that is a local path.
    """
    sc = spark.sparkContext
    if getattr(sc, "_featurelens_shipped", False):
        return
    import os
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = shared_root(spark)
    local_root = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local_root or not os.path.isdir(local_root):
        local_root = tempfile.mkdtemp(prefix="featurelens-pkg-")
    target = os.path.join(local_root, f"featurelens-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for dirpath, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    sc._featurelens_shipped = True
