"""Where jobs keep the tables, models and stream checkpoints they write.

Everything the library writes lives under one shared folder: the session
setting ``spark.tillcast.workspace`` when given, else ``tillcast/`` inside the
cluster's ``spark.checkpoint.dir``. Only a local session may do without one:
there the library sets a ``_checkpoints`` folder inside the warehouse
directory. On a cluster it raises an error, since executors could not read
what others wrote to their own disks.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

_SUBDIR = "tillcast"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting one if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # setCheckpointDir adds a random child folder; keep its parent as root.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


WORKSPACE_CONF = "spark.tillcast.workspace"


def workspace(spark: SparkSession, *parts: str) -> str:
    """Path under the library's folder (by default inside the shared checkpoint root)."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    base = root.rstrip("/") if root else f"{checkpoint_root(spark)}/{_SUBDIR}"
    return "/".join([base, *parts])


def output_path(spark: SparkSession, kind: str, name: str, data_dir: str) -> str:
    """Default destination of a job's output: a new folder for every run.

    No run replaces what another returned, whatever its input and parameters.
    """
    tag = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return fresh_path(spark, kind, f"{name}-{tag}")


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, never used path under the workspace (for immutable outputs)."""
    return workspace(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place))


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used before iterative fits and before a frame is read several times, so a
    lost executor recomputes from the checkpoint, not from the raw tables.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
