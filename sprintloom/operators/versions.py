"""Deduplication and upserts for repeatedly exported records, where the latest version wins.

The effect of a batch is represented as a changelog: a row with `sign` 1 inserts a version of a record,
and a row with `sign` -1 retracts it. Additive aggregates can be updated incrementally from the changelog alone.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, desc, inline, lit, struct

from sprintloom.operators.ranking import top_k_rows_per_group
from sprintloom.session import checkpoint_to_parquet
from sprintloom.sources.range_table import RangeTable


def get_latest_versions(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Return the row with the highest `version_col` per key. Rows tied on key and version must be exact duplicates."""
    return top_k_rows_per_group(df, [key], [desc(version_col)], 1, "_recency").drop(
        "_recency"
    )


def compute_changes(
    batch_df: DataFrame, existing_df: DataFrame, key: str, version_col: str
) -> DataFrame:
    """Return the changelog for upserting `batch_df` into `existing_df`, ignoring rows that are not newer."""
    # Structs compare field by field, so putting the version first makes max() return the latest record.
    record = struct(
        version_col,
        *(name for name in batch_df.columns if name not in (key, version_col))
    )
    new_df = batch_df.select(key, record.alias("new"))
    old_df = existing_df.select(key, record.alias("old"))
    combined_df = new_df.unionByName(old_df, allowMissingColumns=True)
    latest_df = combined_df.groupBy(key).agg(
        F.max("new").alias("new"), F.max("old").alias("old")
    )

    new, old = col("new"), col("old")
    changes = array_compact(
        array(new.withField("sign", lit(1)), old.withField("sign", lit(-1)))
    )
    changes_df = latest_df.filter(
        old.isNull() | (new[version_col] > old[version_col])
    ).select(key, inline(changes))
    return changes_df.select(*batch_df.columns, "sign")


def apply_changes(existing_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Apply the retractions and inserts in `changes_df` to `existing_df`, keeping the columns of `existing_df`."""
    retracted_keys = changes_df.filter(col("sign") == -1).select(
        col(key).alias("_withdrawn")
    )
    unchanged_df = existing_df.join(
        retracted_keys, col(key).eqNullSafe(col("_withdrawn")), "left_anti"
    )
    return unchanged_df.unionByName(
        changes_df.filter(col("sign") == 1).select(existing_df.columns)
    )


def upsert_latest(
    table: RangeTable, batch_id: int, batch_df: DataFrame, version_col: str
) -> DataFrame:
    """Upsert a batch into a table that stores the latest record per key, and return the changelog."""
    previous = table.version(before=batch_id)
    changes_df = checkpoint_to_parquet(
        compute_changes(
            batch_df, previous.read(table.parts_of(batch_df)), table.key, version_col
        )
    )
    partitions = table.parts_of(changes_df)
    previous.replace(
        batch_id,
        partitions,
        apply_changes(previous.read(partitions), changes_df, table.key),
    )
    return changes_df
