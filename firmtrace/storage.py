"""Where jobs keep intermediate and published data.

Lineage is cut by writing intermediate tables to the folder the cluster
names in ``spark.checkpoint.dir`` (shared storage), never with local
checkpoints.  A session without a checkpoint folder gets one under its
warehouse folder, which executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Folders for intermediate data made by this process and not yet released.
_written: list[str] = []


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` or the warehouse if unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None)
                            or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir()


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan a
    single time (an eager checkpoint of an unpersisted plan computes it twice)
    and gives the optimizer real file sizes for its broadcast decisions.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_dir(spark: SparkSession, label: str, keep: bool = False) -> str:
    """A fresh, unused folder path under the shared checkpoint folder, kept by :func:`release` if asked to."""
    base = checkpoint_dir(spark).rstrip("/")
    path = f"{base}/firmtrace-{label}-{uuid.uuid4().hex}"
    if not keep:
        _written.append(path)
    return path


def mark() -> int:
    """A point in time for :func:`release`: the number of intermediate folders so far."""
    return len(_written)


def release(spark: SparkSession, since: int = 0) -> None:
    """Delete the intermediate folders this process made after ``since``; published builds stay.

    Call it when the DataFrames that read them have been written or collected.
    """
    while len(_written) > since:
        target = spark._jvm.org.apache.hadoop.fs.Path(_written.pop())
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
