"""Lineage cuts and work folders on the cluster's shared storage.

Intermediate tables are written below the folder that the cluster names in
``spark.checkpoint.dir``.  A session on one machine that names none uses a folder
below its warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables that the driver and all executors reach."""
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not named and not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
    return (named or spark.conf.get("spark.sql.warehouse.dir") + "/checkpoints").rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _located(spark: SparkSession, path: str) -> tuple:
    """A path's file system, and the path as it takes it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, in whatever file system it names."""
    system, found = _located(spark, path)
    return system.exists(found)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files below a folder."""
    system, found = _located(spark, path)
    return system.getContentSummary(found).getLength()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint, which survives the loss of executors."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table of its own in the shared folder and read it back.

    Like :func:`cut_lineage`, and Spark then also knows the table's size and
    broadcasts it in joins exactly when it is small.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write ``df`` replacing exactly the partitions it holds, leaving the others untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
