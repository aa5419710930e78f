"""Named Parquet tables under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# A table of fewer splits is small: each holds at most spark.sql.files.maxPartitionBytes.
SMALL_TABLE_SPLITS = 32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    A table stored in fewer splits than the cluster has cores (a small file
    with one row group cannot be split) is spread round-robin over the
    cores, so row-wise parsing and checks run in parallel.  Tables of
    ``SMALL_TABLE_SPLITS`` or more are left as they are on any cluster, so no
    large table is shuffled for this.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, SMALL_TABLE_SPLITS):
        df = df.repartition(cores)
    return df
