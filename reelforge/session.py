"""Session-level settings the jobs read: where tables and checkpoints live."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES_DIR_CONF = "spark.reelforge.tables.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table_root(spark: SparkSession) -> str:
    """Folder that holds the tables the jobs replace.

    ``spark.reelforge.tables.dir`` wins when set; otherwise the session's warehouse
    folder is used, which on a cluster points at shared storage.
    """
    root = spark.conf.get(TABLES_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    return f"{table_root(spark)}/{name}"


def checkpoint_root(spark: SparkSession) -> str:
    """The application's own folder below ``spark.checkpoint.dir``.

    Spark gives every application a folder of its own there, so all copies of
    one run lie together and can be removed together once the run's results
    have been written.  Only a local session, as in tests, may leave the
    setting out; it then uses a folder under the table root.  On a cluster the
    default would be a disk that executors do not share, so that is an error.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if not conf:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            conf = f"{table_root(spark)}/_checkpoints"
        sc.setCheckpointDir(conf)
    return sc.getCheckpointDir().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Used where one intermediate result is read by several later steps: the
    result is computed in a single pass (an eager ``checkpoint()`` without a
    cache computes it twice), the lineage is cut, and the files live on the
    shared storage that survives the loss of an executor.  Shuffle files that
    only served the write are removed by Spark after it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    return spark.read.parquet(path)
