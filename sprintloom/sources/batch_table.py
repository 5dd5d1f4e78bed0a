"""Parquet tables that are written one batch at a time."""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sprintloom.sources.storage import (
    list_committed_dirs,
    has_success_marker,
    write_table,
)
from sprintloom.sources.tables import create_literal_df


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with one `batch=<id>` partition directory per batch.

    Writes are idempotent: a rerun overwrites its own partition and readers skip uncommitted ones,
    so a job can fail at any point without losing or duplicating rows. Use `read_all` when batches
    append rows, and `read_last` when each batch is a full snapshot of a small result.
    """

    spark: SparkSession
    output: str
    name: str
    schema: str

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Conform `df` to the table schema, write it as one batch and return the written rows."""
        return write_table(
            df.to(StructType.fromDDL(self.schema)), self._folder, f"batch={batch_id}"
        )

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those less than `before`."""
        batch_dirs = list_committed_dirs(
            self.spark, posixpath.join(self._folder, "batch=*")
        )
        committed_ids = (int(batch_dir.rpartition("=")[2]) for batch_dir in batch_dirs)
        return sorted(
            batch_id
            for batch_id in committed_ids
            if before is None or batch_id < before
        )

    def read_all(self, before: int | None = None) -> DataFrame:
        """Read all committed batches."""
        return self._read(self.batch_ids(before))

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest committed batch, skipping the directory listing if batch `before - 1` is committed."""
        if before and has_success_marker(
            self.spark, posixpath.join(self._folder, f"batch={before - 1}")
        ):
            return self._read([before - 1])
        return self._read(self.batch_ids(before)[-1:])

    @property
    def _folder(self) -> str:
        return posixpath.join(self.output, self.name)

    def _read(self, batch_ids: list[int]) -> DataFrame:
        if not batch_ids:
            return create_literal_df(self.spark, [], self.schema)
        batch_dirs = (
            posixpath.join(self._folder, f"batch={batch_id}") for batch_id in batch_ids
        )
        return self.spark.read.schema(self.schema).parquet(*batch_dirs)
