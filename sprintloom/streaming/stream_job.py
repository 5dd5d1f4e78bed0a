"""Base class and file sources shared by all streaming jobs."""

import math
import posixpath
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from sprintloom.session import choose_parallelism
from sprintloom.sources.deliveries import to_source_files, list_raw_files
from sprintloom.sources.storage import (
    get_file_fingerprint,
    has_success_marker,
    is_directory,
    escape_glob,
    write_table,
)
from sprintloom.sources.tables import SCHEMAS, create_literal_df, read_table, table_path

# Target number of micro-batches for the files that already exist when a stream starts.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

_FINGERPRINT_SCHEMA = "n_bytes bigint, modified_at bigint"


class StreamJob(ABC):
    """Base class for jobs that incrementally update the tables in one output location.

    Spark checkpoints to `<output>/progress` and, on restart, replays the unfinished micro-batch with
    the same batch ID. `update` depends only on batches before that ID, so replays are idempotent.
    There is no watermark, so late rows are never dropped.
    """

    output_mode = "append"

    def __init__(self, output: str) -> None:
        self.output = output

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before its micro-batches are passed to `update`."""
        return stream

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job with a trigger such as `processingTime="5 minutes"`."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.update)
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=posixpath.join(self.output, "progress")
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the stored result."""
        query = self.start(stream, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


def stream_table(
    spark: SparkSession, data_dir: str, name: str, output: str
) -> DataFrame:
    """Read a Parquet table as a file stream.

    A directory is streamed in place, and files added later are picked up by the next run. A
    single-file table would form one huge micro-batch, so it is first split into `<output>/backlog`.
    The split happens only once, so a later run fails if the source file has changed.
    """
    path = table_path(data_dir, name)
    if not is_directory(spark, path):
        path = _split_into_backlog_files(
            read_table(spark, data_dir, name), path, output
        )
    return _build_rate_limited_reader(
        spark.read.schema(SCHEMAS[name]).parquet(path)
    ).parquet(path)


def stream_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively stream the files under `root` as source file rows, reading each file once."""
    reader = (
        _build_rate_limited_reader(list_raw_files(spark, root))
        .format("binaryFile")
        .option("recursiveFileLookup", True)
    )
    return to_source_files(reader.load(escape_glob(root)), root)


def _build_rate_limited_reader(backlog: DataFrame) -> DataStreamReader:
    """Build a stream reader with the schema of `backlog` that spreads its files over several micro-batches."""
    n_files = len(backlog._jdf.inputFiles())
    files_per_batch = min(
        math.ceil(n_files / BACKLOG_BATCHES) or MAX_FILES_PER_BATCH, MAX_FILES_PER_BATCH
    )
    # By default Spark skips files over a week older than the newest, which could drop files restored from an archive.
    reader = backlog.sparkSession.readStream.schema(backlog.schema).option(
        "maxFileAge", "36500d"
    )
    return reader.option("maxFilesPerTrigger", files_per_batch)


def _split_into_backlog_files(table: DataFrame, source_path: str, output: str) -> str:
    """Copy the table into enough files for one per core in each micro-batch, and return their directory."""
    spark = table.sparkSession
    backlog_dir = posixpath.join(output, "backlog")
    fingerprint = get_file_fingerprint(spark, source_path)
    if not has_success_marker(spark, backlog_dir):
        write_table(
            create_literal_df(spark, [fingerprint], _FINGERPRINT_SCHEMA),
            output,
            "backlog_source",
        )
        n_files = BACKLOG_BATCHES * choose_parallelism(table)
        write_table(
            table,
            output,
            "backlog",
            maxRecordsPerFile=math.ceil(table.count() / n_files),
        )
    elif (
        spark.read.schema(_FINGERPRINT_SCHEMA)
        .parquet(posixpath.join(output, "backlog_source"))
        .first()
        != fingerprint
    ):
        raise RuntimeError(
            f"{source_path} has changed since it was streamed. Add files to a folder, or use a new output."
        )
    return backlog_dir
