"""The stored input tables and their declared schemas."""

import posixpath
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sprintloom.sources.storage import exists

_WORK_ITEM_SCHEMA = """
    pk_id bigint, sprint_id bigint, sprint_num double, num_weeks double, num_developers double,
    time_spent_value double, start_date date, end_date date, category_id bigint, category_name string
"""
_SOURCE_FILE_SCHEMA = "file_id bigint, kind string, file_name string, delivered_at timestamp_ntz, file_bytes binary"

SCHEMAS = {
    "block_snapshots": """
        bbid bigint, bb_ref_category string, bb_ref_name string, snapshot_id bigint, snapshot_name string,
        snapshot_status string, snapshot_start_date date, snapshot_end_date date, engagement_id bigint,
        engagement_name string, solution_id bigint, solution_name string, person_hours double,
        sub_items string, exported_at timestamp_ntz
    """,
    "sprints": """
        pkid bigint, engagement_id bigint, team string, health string, planned_points string,
        budget_hours double, opened_at timestamp_ntz, closed_at timestamp_ntz
    """,
    "app_features": f"{_WORK_ITEM_SCHEMA}, business_value double, exported_at timestamp_ntz",
    "dev_tasks": f"{_WORK_ITEM_SCHEMA}, complexityvalue double, exported_at timestamp_ntz",
    "feature_requests": """
        bbid bigint, featureexplanation string, businesspurpose string, altsolutions string,
        followup int, triage int, engagement_id bigint, submitted_at timestamp_ntz
    """,
    "stop_words": "word string",
    "csv_files": _SOURCE_FILE_SCHEMA,
    "workbook_files": _SOURCE_FILE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stop words table, falling back to Spark's default English list if it does not exist."""
    if exists(spark, table_path(data_dir, "stop_words")):
        return read_table(spark, data_dir, "stop_words")
    words = StopWordsRemover.loadDefaultStopWords("english")
    return create_literal_df(spark, [(word,) for word in words], SCHEMAS["stop_words"])


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so it needs no Python worker and has size statistics."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
