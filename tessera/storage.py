"""Where jobs put the files they write.

Jobs that store output (Parquet folders, managed tables, stream progress)
write below the folder that the cluster names in ``spark.checkpoint.dir``.
That folder is shared by every executor, so a job survives the loss of any
one machine; a machine-local temporary folder would not.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

PACKAGE_FOLDER = "tessera"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, or else the
    checkpoint folder set on the session's SparkContext."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example on HDFS or an object store)"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder name for one run of a job.

    Each call returns a fresh name, so reruns never collide with files that an
    earlier run left behind and concurrent runs never share output.
    """
    return f"{shared_folder(spark)}/{PACKAGE_FOLDER}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Work before this point is not repeated when an executor is lost, and Spark
    knows the size of the result when it plans the joins that follow.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_name(prefix: str) -> str:
    """A catalog-safe name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of a stored table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"
