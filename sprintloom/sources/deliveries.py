"""Source file ingestion and the validation shared by CSV files and workbooks.

A source file table has one row per file: `file_id`, `kind`, `file_name`, `delivered_at`, `file_bytes`
and any read error in `problem`. Files are validated independently, so a bad file never fails a load.
"""

import posixpath
import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    url_decode,
    when,
    xxhash64,
)

from sprintloom.sources.layouts import MISSING_MARKERS, Field, Layout
from sprintloom.sources.storage import (
    absolute_path,
    iter_hidden_files,
    is_directory,
    list_input_files,
    escape_glob,
)
from sprintloom.sources.tables import SCHEMAS, create_literal_df, read_table

MAX_DISCOVERED_COLUMNS = 2_000

_MAX_BYTES_CONFIG_KEY = "spark.sql.sources.binaryFile.maxLength"


def read_source_files(
    spark: SparkSession, data_dir: str, name: str, kind: str | None = None
) -> DataFrame:
    """Read the raw files under `<data_dir>/<name>`, or the stored table if that directory does not exist.

    Pass `kind` to read only one kind of file. A raw file's kind is its top-level directory under the
    root, and its name is the rest of its path. Files that Spark cannot read have null bytes and a
    `problem` of 'hidden_name' or 'too_large'.
    """
    root = posixpath.join(data_dir, name)
    if not is_directory(spark, root):
        stored_df = with_null_problem(read_table(spark, data_dir, name))
        return stored_df if kind is None else stored_df.filter(col("kind") == kind)
    directory = posixpath.join(root, kind or "")
    if not is_directory(spark, directory):
        return with_null_problem(create_literal_df(spark, [], SCHEMAS[name]))
    return to_source_files(list_raw_files(spark, directory), root).unionByName(
        find_skipped_files(spark, root, directory)
    )


def with_null_problem(df: DataFrame) -> DataFrame:
    """Add a null `problem` column to a stored source file table, whose file contents are always available."""
    return df.withColumn("problem", lit(None).cast("string"))


def list_raw_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively load the files under `directory` with the `binaryFile` data source."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escape_glob(directory))
    )


def to_source_files(files: DataFrame, root: str) -> DataFrame:
    """Convert batch or streaming `binaryFile` rows for the files under `root` to the source file schema."""
    within_limit = col("length") <= int(
        files.sparkSession.conf.get(_MAX_BYTES_CONFIG_KEY)
    )
    oversized = (
        files.filter(~within_limit)
        .drop("content")
        .withColumn("problem", lit("too_large"))
    )
    return _extract_file_metadata(
        files.filter(within_limit).unionByName(oversized, allowMissingColumns=True),
        root,
    )


def find_skipped_files(spark: SparkSession, root: str, directory: str) -> DataFrame:
    """Return the files under `directory` that Spark skips: empty files and hidden files named `_*` or `.*`."""
    files = list_raw_files(spark, directory)
    decoded_uri = url_decode(replace("uri", lit("+"), lit("%2B")))
    listed_paths = list_input_files(files).select(_strip_scheme(decoded_uri))
    empty_files = listed_paths.join(
        files.select(_strip_scheme(col("path"))), "path", "left_anti"
    )
    hidden_files = create_literal_df(
        spark, [(path,) for path in iter_hidden_files(spark, directory)], "path string"
    )
    skipped_files = empty_files.withColumn("content", lit(b"")).unionByName(
        hidden_files.withColumn("problem", lit("hidden_name")), allowMissingColumns=True
    )
    return _extract_file_metadata(
        skipped_files.withColumn("modificationTime", lit(None)), root
    )


def header_indices(layouts: Mapping[str, Layout]) -> Column:
    """Return the first zero-based index in `header` of each field of the file's `kind`, or -1 if absent."""
    expected = _headers_for_kind(
        {kind: [field.header for field in layout] for kind, layout in layouts.items()}
    )
    return transform(
        expected, lambda header: array_position("header", header).cast("int") - 1
    )


def missing_headers(layouts: Mapping[str, Layout]) -> Column:
    """Return the required headers of the file's `kind` that are missing from `header`, in code point order."""
    required = {
        kind: sorted(field.header for field in layout if field.required)
        for kind, layout in layouts.items()
    }
    return array_except(_headers_for_kind(required), "header")


def is_valid_file(layouts: Mapping[str, Layout]) -> Column:
    """Return whether a parsed file's kind is in `layouts` and the file has all required headers."""
    return array_size(missing_headers(layouts)) == 0


def discover_extra_fields(parsed_files: DataFrame, kind: str, layout: Layout) -> Layout:
    """Return a string field for each undeclared header found in valid files of `kind`, in code point order.

    Fields are named by position, so a header can never collide with another column name.
    """
    undeclared = array_except("header", lit([field.header for field in layout]))
    headers = (
        parsed_files.filter(is_valid_file({kind: layout}))
        .select(explode(undeclared))
        .distinct()
    )
    indexed_headers = enumerate(collect_columns(headers, kind))
    return tuple(
        Field(header, f"further_{index}", "string", required=False)
        for index, (header,) in indexed_headers
    )


def collect_columns(columns_df: DataFrame, kind: str) -> list[tuple]:
    """Collect and sort the discovered columns (one per row). Raise ValueError above `MAX_DISCOVERED_COLUMNS`."""
    rows = sorted(columns_df.limit(MAX_DISCOVERED_COLUMNS + 1).collect())
    if len(rows) > MAX_DISCOVERED_COLUMNS:
        raise ValueError(
            f"The {kind} files have over {MAX_DISCOVERED_COLUMNS} distinct headers; do some lack a header?"
        )
    return rows


def find_invalid_cells(
    records: DataFrame, layout: Layout, cast_cell: Callable[[Column, str], Column]
) -> DataFrame:
    """Return the `header` and `raw_value` of non-missing `cells` (one per field) that `cast_cell` turns into null."""

    def check_cell(cell: Column, field: Field) -> Column:
        cast_failed = (
            null_if_missing(cell).isNotNull()
            & cast_cell(cell, field.data_type).isNull()
        )
        return when(
            cast_failed,
            struct(lit(field.header).alias("header"), cell.alias("raw_value")),
        )

    checks = [
        check_cell(get("cells", i), field)
        for i, field in enumerate(layout)
        if field.data_type != "string"
    ]
    return records.select(
        "file_id", "kind", "record_number", inline(array_compact(array(*checks)))
    )


def build_intake_report(
    parsed_files: DataFrame, layouts: Mapping[str, Layout]
) -> DataFrame:
    """Report each file's validation status based on its `kind`, `problem`, `header` and `n_records`."""
    missing = missing_headers(layouts)
    status = col("status")
    status_expr = (
        when(~col("kind").isin(*layouts), "unknown_kind")
        .when(col("problem").isNotNull(), col("problem"))
        .when(size(missing) > 0, "missing_column")
        .when(col("n_records") == 0, "no_records")
        .otherwise("ok")
    )
    return parsed_files.withColumn("status", status_expr).select(
        "file_id",
        "kind",
        "file_name",
        "status",
        when(status == "missing_column", array_join(missing, ",")).alias(
            "missing_columns"
        ),
        when(status == "ok", col("n_records"))
        .otherwise(0)
        .cast("bigint")
        .alias("n_records"),
    )


def null_if_missing(cell: Column) -> Column:
    """Return the cell's text, or null if it exactly matches one of `MISSING_MARKERS`."""
    return when(~cell.isin(*MISSING_MARKERS), cell)


def _extract_file_metadata(files: DataFrame, root: str) -> DataFrame:
    prefix = re.escape(absolute_path(files.sparkSession, root))
    relative_path = regexp_replace(_strip_scheme(col("path")), f"^{prefix}/", "")
    return files.select(
        xxhash64(relative_path).alias("file_id"),
        regexp_extract(relative_path, "^([^/]*)/", 1).alias("kind"),
        regexp_replace(relative_path, "^[^/]*/", "").alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("delivered_at"),
        col("content").alias("file_bytes"),
        "problem",
    )


def _strip_scheme(path: Column) -> Column:
    return regexp_replace(path, "^[^/]*:(//[^/]*)?", "").alias("path")


def _headers_for_kind(headers_by_kind: Mapping[str, list[str]]) -> Column:
    branches = (
        when(col("kind") == kind, lit(headers))
        for kind, headers in headers_by_kind.items()
    )
    return coalesce(*branches).cast("array<string>")
