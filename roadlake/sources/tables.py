"""The project's tables: one Parquet table per name inside one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadlake.sources.transport import MessageTable


@dataclass(frozen=True)
class Tables:
    """Tables stored as ``<folder>/<name>.parquet``."""

    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))

    def messages(self) -> MessageTable:
        """The broker export ``feed_messages`` as a message transport."""
        return MessageTable(self.folder.rstrip("/"), "feed_messages.parquet")
