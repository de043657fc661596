"""Where jobs write intermediate and output tables.

Written tables go under the shared folder the cluster names in
``spark.checkpoint.dir`` so that every executor can read them and a lost
executor loses nothing. Only a local session without that setting gets a
private temporary folder, which is then also registered as its checkpoint
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for written tables, read from the session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster needs a shared folder for "
            "written tables and checkpoints"
        )
    root = tempfile.mkdtemp(prefix="matchlens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the shared root, one per call."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def kept_folder(spark: SparkSession, name: str) -> str:
    """A folder under the shared root that keeps its name, and so its content, from one application to the next."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir") or checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def publish(spark: SparkSession, written: str, path: str) -> None:
    """Give a folder that this application has written its lasting name at once, so that nobody reads half of it."""
    source, goal = spark._jvm.org.apache.hadoop.fs.Path(written), spark._jvm.org.apache.hadoop.fs.Path(path)
    files = source.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(goal.getParent())
    files.rename(source, goal)


def _delete_at_end(spark: SparkSession, path: str) -> None:
    """Have Hadoop delete a folder written by this application when its driver exits."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


def materialize(df, purpose: str):
    """Write ``df`` as Parquet to a fresh folder under the shared root and read it back.

    Cuts the lineage (and with it the optimizer's work on long plans) while
    keeping a file scan that prunes columns, pushes filters and gives
    adaptive execution real sizes. The folder survives executor loss and is
    deleted when the application ends.
    """
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    _delete_at_end(spark, path)
    return spark.read.schema(df.schema).parquet(path)
