"""Helpers for reading and writing results on any Hadoop-compatible file system.

Writes are idempotent: each overwrites the previous result of the same name, so rerunning a job, even
after a failure, leaves one complete copy. Nothing else in the output location is modified, and a target
directory that contains anything other than Spark's own output files is never overwritten.
"""

import posixpath
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sprintloom.session import temporary_setting

# Multiline CSV files are not splittable and are each read by a single task, so cap the rows per file.
MAX_CSV_FILE_ROWS = 1_000_000

# Standard CSV: embedded quotes are doubled, and whitespace and line breaks in cells are preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(
    df: DataFrame, output: str, name: str, **options: str | int
) -> DataFrame:
    """Write `df` as Parquet to `<output>/<name>` and return a DataFrame that reads it back."""
    path = _resolve_result_dir(df.sparkSession, output, name)
    df.write.mode("overwrite").options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitions(df: DataFrame, output: str, name: str) -> list[int]:
    """Write `df` as Parquet to `<output>/<name>`, partitioned by `part`, and return the partition values."""
    path = _resolve_result_dir(df.sparkSession, output, name)
    writer = (
        df.hint("rebalance", "part")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    writer.partitionBy("part").parquet(path)
    fs, hadoop_path = _get_fs_and_path(df.sparkSession, path)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [
        int(name.removeprefix("part=")) for name in names if name.startswith("part=")
    ]


def write_csv(df: DataFrame, output: str, name: str, separator: str = ",") -> str:
    """Write `df` to `<output>/<name>` as CSV files, each with a header, and return the directory path.

    Nulls and empty strings are both written as empty cells, and timestamps have second precision.
    Column names that differ only by case are allowed.
    """
    path = _resolve_result_dir(df.sparkSession, output, name)
    writer = df.write.mode("overwrite").options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss"
    )
    with temporary_setting(df.sparkSession, "spark.sql.caseSensitive", "true"):
        writer.option("maxRecordsPerFile", MAX_CSV_FILE_ROWS).csv(
            path, sep=separator, emptyValue=""
        )
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    separator: str = ",",
    by_position: bool = False,
) -> DataFrame:
    """Read `write_csv` output, failing on malformed cells and, unless `by_position` is set, on header mismatches."""
    # charToEscapeQuoteEscaping defaults to NUL, which would strip NUL characters from quoted cells.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, charToEscapeQuoteEscaping='"'
    )
    return reader.csv(
        path, sep=separator, multiLine=True, enforceSchema=by_position, mode="FAILFAST"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def get_file_fingerprint(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a file's size and modification time, for change detection."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


def has_success_marker(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` contains the _SUCCESS marker that Spark creates when a write commits."""
    return exists(spark, posixpath.join(directory, "_SUCCESS"))


def list_committed_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """List the directories that match a glob pattern and contain a _SUCCESS marker."""
    fs, marker_glob = _get_fs_and_path(spark, posixpath.join(pattern, "_SUCCESS"))
    return [
        marker.getPath().getParent().toString() for marker in fs.globStatus(marker_glob)
    ]


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path without the URI scheme and authority."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `uri` of each input file of `df`, without copying the file list from the JVM to Python."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return type(df)(uri_dataset.toDF(), spark).toDF("uri")


def iter_hidden_files(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the files under `directory` that Spark skips because a file or subdirectory name starts with `_` or `.`."""
    fs, level_glob = _get_fs_and_path(spark, escape_glob(directory))
    while fs.globStatus(level_glob):
        for hidden_entry in fs.globStatus(level_glob.suffix("/[_.]*")):
            files = fs.listFiles(hidden_entry.getPath(), True)
            while files.hasNext():
                yield files.next().getPath().toString()
        level_glob = level_glob.suffix("/[^_.]*")


def _resolve_result_dir(spark: SparkSession, output: str, name: str) -> str:
    path = posixpath.join(output, name)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        parts_and_markers = fs.globStatus(hadoop_path.suffix("/{part-,part=,_,.}*"))
        if len(fs.listStatus(hadoop_path)) > len(parts_and_markers):
            raise FileExistsError(
                f"{path} holds files that are not an earlier result. Choose another output location."
            )
    return path


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
