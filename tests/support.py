"""Helpers for building small tables and comparing results."""

import json
import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sprintloom.plans.catalog import load_sql_definitions
from sprintloom.sources.batch_table import BatchTable
from sprintloom.sources.tables import SCHEMAS, create_literal_df, table_path


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sort_rows(map(tuple, rows))


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def evaluate_column_function(spark, column_func, values, data_type="string"):
    """Apply a column function to the values and return a dict mapping each value to its result."""
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_func(col("value"))).collect())


def write_input(data_dir, table_name, rows, part=None):
    """Write dict rows as a Parquet input table, or as one `part` file of it. Missing columns are null."""
    path = Path(table_path(str(data_dir), table_name))
    if part is not None:
        path = path / f"part-{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )


def write_files(base_dir, contents):
    """Write files under `base_dir` from a mapping of relative paths to bytes."""
    for relative_path, content in contents.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_bytes(content)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the input tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(table_path(str(data_dir), table_name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return pa.table(connection.sql(statement))


def run_sql_definition(data_dir, query_name):
    """Run the named query's SQL definition in DuckDB and return an Arrow table."""
    return run_sql(data_dir, load_sql_definitions()[query_name])


def assert_same_rows(df, expected):
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _normalize_for_comparison(actual)
    expected = _normalize_for_comparison(expected)
    for name in actual.column_names:
        assert actual[name].type == expected[name].type, name
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def measuring(spark):
    """Collect `rows_read`, `rows_shuffled` and per-table scan counts from Spark's event log for jobs in the block."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    metrics = Counter()
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(log_path.stat().st_size)
        yield metrics
        listener_bus.waitUntilEmpty()
        for event in map(json.loads, log_file):
            if task_metrics := event.get("Task Metrics"):
                metrics["rows_read"] += task_metrics["Input Metrics"]["Records Read"]
                metrics["rows_shuffled"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
            elif event["Event"].endswith("SQLExecutionStart"):
                metrics.update(
                    re.findall(
                        r"^Location: .*/(.+)]$",
                        event["physicalPlanDescription"],
                        re.MULTILINE,
                    )
                )


@contextmanager
def stopping_during_write(table_name, batch_id):
    """Simulate a crash that leaves a batch's files without a `_SUCCESS` marker, and expect the job to fail."""
    original_write = BatchTable.write

    def write_and_fail(table, current_batch_id, df):
        result = original_write(table, current_batch_id, df)
        if (table.name, current_batch_id) == (table_name, batch_id):
            Path(table.output, table.name, f"batch={batch_id}", "_SUCCESS").unlink()
            raise RuntimeError("stopped for the test")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(BatchTable, "write", write_and_fail)
        yield


def _normalize_for_comparison(table):
    """Join list columns into strings, then sort rows by the non-float columns followed by the rounded floats."""
    columns = [
        (
            pc.binary_join(column.cast(pa.list_(pa.string())), "\0")
            if pa.types.is_list(column.type)
            else column
        )
        for column in table.columns
    ]
    exact_columns = [
        column for column in columns if not pa.types.is_floating(column.type)
    ]
    rounded_columns = [
        column.cast(pa.float32())
        for column in columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            str(index): column
            for index, column in enumerate(exact_columns + rounded_columns)
        }
    )
    sorted_indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns, table.column_names).take(sorted_indices)
