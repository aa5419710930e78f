"""Reading stored Parquet tables as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the rows of table ``name`` under ``data_dir``.

    A table stored as a folder is watched as a folder: new files are new
    micro-batches.  A table stored as one file is read through a pattern that
    matches just that file.  ``max_files`` bounds the files per micro-batch.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    source = path if _is_dir(spark, path) else f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)
