"""Session helpers: where jobs put the folders they create.

Jobs that write (wide tables, quarantines, stream checkpoints) need a folder
that every executor can reach.  On a cluster that is the shared folder named by
``spark.checkpoint.dir``; the same setting is what ``DataFrame.checkpoint``
uses to cut lineage.  Only a local-mode session without that setting gets a
fresh temporary folder, so tests and laptops work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job output, from ``spark.checkpoint.dir``.

    Raises on a cluster session that has no checkpoint folder, because a
    machine-local folder would be invisible to the other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="widewright-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: give the session a shared folder "
        "(for example an object-store or HDFS path) for job output"
    )


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused location under :func:`shared_root` for one job's output."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of input table ``name`` under ``tables_dir`` (one Parquet file or folder each)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and ``path`` as its own path object.

    Stores and credentials are those of the session's own settings, as for Spark's readers and writers.
    """
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), target


def remove_location(spark: SparkSession, path: str) -> None:
    """Delete a folder that the running job made itself with :func:`fresh_location`."""
    files, target = file_system(spark, path)
    files.delete(target, True)


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh location and read it back: computed once, and a lost executor costs no more than that."""
    location = fresh_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
