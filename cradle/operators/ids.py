"""Dense 0..n-1 row numbers in a global order, without a global window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cradle.session import checkpoint_root


def dense_index(df: DataFrame, order: list[Column], name: str = "row_id") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    The rows are sorted with a range-partitioned sort, each row is tagged with
    its partition and its position inside it, and the sorted table is
    checkpointed to the shared checkpoint folder so that both passes below see
    the same partitions.  Per-partition counts (one row per partition) give
    running offsets, which are broadcast back.  ``order`` must be a total
    order (end with a unique key) for the numbering to be reproducible.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_off")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local).cast("bigint"))
        .drop("_pid", "_mid", "_off")
    )
