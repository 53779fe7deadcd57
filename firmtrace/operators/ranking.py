"""Dense 1-based positions over a whole DataFrame without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the frame is range-partitioned and sorted by Spark, each row records
its partition id and its index inside the partition, the table is
written once so those numbers are fixed, and a position is the row's index
plus the number of rows in earlier partitions.  Only one row per partition
is aggregated on the way.  A row-order tiebreak spreads identical rows over
several range partitions, so copies of one row never pile up in one task;
being identical, their relative order does not change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmtrace.storage import materialize


def with_position(df: DataFrame, order: list[Column], col: str = "position") -> DataFrame:
    """``df`` plus ``col``: 1-based position in ``order``; ties take neighbouring positions."""
    cols = df.columns
    spread = df.withColumn("__tie", F.monotonically_increasing_id())
    ordered = spread.sort(*order, F.col("__tie").asc())
    tagged = ordered.select(*[F.col(c) for c in cols],
                            F.spark_partition_id().alias("__pid"),
                            F.monotonically_increasing_id().alias("__mid"))
    tagged = materialize(tagged)
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "__pid")
            .select(*[F.col(c) for c in cols], (F.col("__off") + local + F.lit(1)).alias(col)))


def small_with_position(df: DataFrame, order: list[Column], col: str = "position") -> DataFrame:
    """Positions for a frame already bounded in size (a capped hit list)."""
    return df.withColumn(col, F.row_number().over(Window.orderBy(*order)).cast("long"))
