"""A keyed Parquet table that streaming micro-batches merge into.

The table is split into parts by a hash of the key (or by another expression of it).
Parquet has no in-place update, so a merge writes the parts that its rows touch anew, to
``<path>/v=<batch id>/part=<part>``: the part's previous rows without the batch's keys, plus the
batch's rows.  Other parts keep the files they have.  A version counts once Spark's job commit has
written its ``_SUCCESS`` marker; the table consists of each part's newest version.  Version ``N``
is always built from versions *before* ``N``, so when a micro-batch is replayed after a failure it
writes the same rows in the same place: merges are idempotent and readers only ever see whole
versions.  Replaced files are left in place for readers still using them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and its path object."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


@dataclass(frozen=True)
class KeyedTable:
    """Versions of a table with unique ``keys`` under ``path``.

    ``split`` is a SQL expression of the keys that gives the part of a row; by default their hash
    modulo ``parts``.
    """

    path: str
    keys: tuple[str, ...]
    split: str | None = None
    parts: int = 32

    def versions(self, spark: SparkSession) -> list[int]:
        """Committed version ids, ascending."""
        fs, root = file_system(spark, f"{self.path}/v=*/_SUCCESS")
        return sorted(int(found.getPath().getParent().getName()[2:]) for found in fs.globStatus(root) or [])

    def _version(self, version: int) -> str:
        return f"{self.path.rstrip('/')}/v={version:012d}"

    def _part(self) -> Column:
        return (F.expr(self.split) if self.split else F.pmod(F.hash(*self.keys), F.lit(self.parts))).cast("string")

    def folders(self, spark: SparkSession, before: int | None = None) -> dict[str, str]:
        """The folder that holds each part now (or did before version ``before``)."""
        committed = {v for v in self.versions(spark) if before is None or v < before}
        fs, parts = file_system(spark, f"{self.path}/v=*/part=*")
        found = ((int(p.getParent().getName()[2:]), p.getName()[5:], p.toString()) for p in (s.getPath() for s in fs.globStatus(parts) or []))
        return {part: folder for version, part, folder in sorted(found) if version in committed}

    def read(self, spark: SparkSession, before: int | None = None, only: list[str] | None = None) -> DataFrame | None:
        """The table (before version ``before`` if given), or only some parts of it; None without rows."""
        folders = self.folders(spark, before)
        wanted = [folder for part, folder in folders.items() if only is None or part in only]
        return spark.read.parquet(*wanted) if wanted else None

    def parts_of(self, rows: DataFrame) -> list[str]:
        """The parts that ``rows`` belong to."""
        return [r.part for r in rows.select(self._part().alias("part")).distinct().collect()]

    def merge(self, updates: DataFrame, version: int) -> None:
        """Write version ``version``: rows of ``updates`` replace rows with the same keys."""
        updates = updates.persist()
        previous = self.read(updates.sparkSession, version, self.parts_of(updates))
        merged = updates
        if previous is not None:
            merged = previous.join(updates.select(*self.keys), list(self.keys), "left_anti").unionByName(updates.select(*previous.columns))
        merged.withColumn("part", self._part()).repartition("part").write.mode("overwrite").partitionBy("part").parquet(self._version(version))
        updates.unpersist()
