"""State tables partitioned by key range, so that a batch reads and rewrites only the affected partitions."""

import posixpath
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, shiftright, zeroifnull
from pyspark.sql.types import StructType

from sprintloom.sources.batch_table import BatchTable
from sprintloom.sources.storage import write_partitions
from sprintloom.sources.tables import create_literal_df

RANGE_BITS = 12

# Key ranges map to partitions modulo this value, which caps both the partition count and the index row count.
MAX_PARTS = 4_096

_INDEX_SCHEMA = "part int, batch_id int"


@dataclass(frozen=True)
class RangeTable:
    """A copy-on-write table partitioned by ranges of 2^`range_bits` consecutive values of the integer `key`.

    A batch rewrites each affected partition in full to `<name>/batch=<id>/part=<n>`, then commits an
    index, `<name>_index`, that maps each partition to the batch holding it. Every write therefore
    compacts the partition, and its older versions are never read again. A batch that fails before
    committing its index is invisible to readers, and a rerun overwrites its own output.
    """

    spark: SparkSession
    output: str
    name: str
    schema: str
    key: str
    range_bits: int = RANGE_BITS

    @property
    def index(self) -> BatchTable:
        """The index table, with one snapshot of the partition-to-batch mapping per batch."""
        return BatchTable(self.spark, self.output, f"{self.name}_index", _INDEX_SCHEMA)

    def part(self) -> Column:
        """Return the partition ID derived from the key column. Null keys map to partition 0."""
        return (
            pmod(shiftright(zeroifnull(self.key), self.range_bits), lit(MAX_PARTS))
            .cast("int")
            .alias("part")
        )

    def parts_of(self, rows: DataFrame) -> set[int]:
        """Return the IDs of the partitions that `rows` map to."""
        return {row.part for row in rows.select(self.part()).distinct().collect()}

    def version(self, before: int | None = None) -> "RangeVersion":
        """Return the latest committed version, optionally considering only batch IDs less than `before`."""
        return RangeVersion(self, dict(self.index.read_last(before).collect()))


@dataclass(frozen=True)
class RangeVersion:
    """A snapshot of a `RangeTable`. `holders` maps each partition ID to the batch that last wrote it."""

    table: RangeTable
    holders: dict[int, int]

    def read(self, partition_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing or opening any other files."""
        spark = self.table.spark
        table_dir = self._folder
        schema = self.table.schema
        selected = (
            (part, batch_id)
            for part, batch_id in self.holders.items()
            if partition_ids is None or part in partition_ids
        )
        paths = [
            posixpath.join(table_dir, f"batch={batch_id}", f"part={part}")
            for part, batch_id in selected
        ]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(spark, [], schema)
        )

    def replace(
        self, batch_id: int, partition_ids: Collection[int], rows: DataFrame
    ) -> "RangeVersion":
        """Commit a new version that overwrites the given partitions with `rows`, which must all map to them."""
        table = self.table
        partitioned_df = rows.to(StructType.fromDDL(table.schema)).select(
            "*", table.part()
        )
        new_index = {
            part: prior_batch_id
            for part, prior_batch_id in self.holders.items()
            if part not in partition_ids
        }
        new_index |= dict.fromkeys(
            write_partitions(partitioned_df, self._folder, f"batch={batch_id}"),
            batch_id,
        )
        table.index.write(
            batch_id,
            create_literal_df(
                table.spark, list(new_index.items()), _INDEX_SCHEMA
            ).coalesce(1),
        )
        return RangeVersion(table, new_index)

    @property
    def _folder(self) -> str:
        return posixpath.join(self.table.output, self.table.name)
