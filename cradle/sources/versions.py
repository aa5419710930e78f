"""Stored tables that are replaced as a whole and never missing in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    """A table of which every version has its own folder below ``path``.

    Spark marks a folder as complete once all of its files are in place, so the newest
    marked folder is the table.  A writer that stops half-way leaves the version before
    it as it was, also for DataFrames that still read it.  The last two versions are
    kept; older ones are removed if this object wrote them.  ``compression`` is that of the
    files, Spark's own choice if not given.
    """

    def __init__(self, spark: SparkSession, path: str, compression: str | None = None):
        self.spark, self.path, self.compression = spark, path, compression
        self._written: list[int] = []

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _hadoop(self, path: str):
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), place

    def versions(self) -> list[int]:
        """Numbers of the complete versions, oldest first."""
        files, root = self._hadoop(self.path)
        if not files.exists(root):
            return []
        names = [entry.getPath().getName() for entry in files.listStatus(root)]
        numbers = sorted(int(name.partition("=")[2]) for name in names if name.startswith("version="))
        return [n for n in numbers if files.exists(self._hadoop(f"{self._folder(n)}/_SUCCESS")[1])]

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest version, or the newest below ``before``; None where there is none."""
        found = [n for n in self.versions() if before is None or n < before]
        return self.spark.read.parquet(self._folder(found[-1])) if found else None

    def write(self, table: DataFrame, version: int | None = None) -> DataFrame:
        """Store ``table`` as the next version, or as ``version``, and return it read back.

        A number given again, as by a repeated micro-batch, replaces that version.
        """
        version = max(self.versions(), default=-1) + 1 if version is None else version
        table.write.mode("overwrite").parquet(self._folder(version), compression=self.compression)
        self._written = [*(n for n in self._written if n != version), version]
        for old in self._written[:-2]:
            files, folder = self._hadoop(self._folder(old))
            files.delete(folder, True)
        self._written = self._written[-2:]
        return self.spark.read.parquet(self._folder(version))
