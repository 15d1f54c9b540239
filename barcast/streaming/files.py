"""Streaming ingestion of price files from an input directory."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barcast.sources.folders import list_files, write_folder
from barcast.sources.price_files import parse_files, skipped_files
from barcast.sources.storage import qualify_path
from barcast.sources.tables import read_table
from barcast.sources.upsert_table import UpsertTable
from barcast.streaming.job import StreamJob, deliveries
from barcast.workspace import resolve_output_dir

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class FileIngestStream(StreamJob):
    """Ingests each file in ``input_dir`` exactly once, using the same reader as the batch load.

    Spark's file source is only used as a trigger. Each load commits the new file paths first, then their bars and
    finally their validation results, so an interrupted load resumes with the same files.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        input_dir: str,
        date_formats: Sequence[str] = (),
    ):
        super().__init__(spark, output_dir)
        self.input_dir = input_dir
        self.date_formats = date_formats
        self.claimed = UpsertTable(spark, f"{output_dir}/claimed_files")
        self.loaded = UpsertTable(spark, f"{output_dir}/bars", compacts=False)
        self.verdicts = UpsertTable(spark, f"{output_dir}/file_verdicts")

    def watch(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or restart the streaming query on the input directory."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        reader = reader.options(
            maxFileAge="36500d", pathGlobFilter="*.txt", recursiveFileLookup=True
        )
        return self.start(
            reader.load(
                re.sub(
                    r"[][{}*?\\]", r"\\\g<0>", qualify_path(self.spark, self.input_dir)
                )
            ),
            trigger_interval,
        )

    def catch_up(self) -> None:
        """Ingest all currently available files, then stop."""
        query = self.watch()
        query.awaitTermination()
        if not any(
            "addBatch" in progress.durationMs for progress in query.recentProgress
        ):
            # Files that Spark's file source ignores do not trigger a micro-batch, so load them explicitly.
            self._load_new_files()

    def process(self, batch: DataFrame, label: str) -> None:
        self._load_new_files()

    def bars(self) -> DataFrame:
        """Return the bars ingested so far."""
        return self.loaded.read()

    def skipped_files(self) -> DataFrame:
        """Return the files skipped so far and the reason for each."""
        return skipped_files(self.verdicts.read())

    def _load_new_files(self) -> None:
        files = list_files(self.spark, self.input_dir)
        if self.claimed.exists():
            files = files.join(self.claimed.read(), "file_path", "left_anti")
        self.claimed.upsert(files, f"load-{len(self.claimed.labels())}")
        for label in self.claimed.labels()[len(self.verdicts.labels()) :]:
            parsed = parse_files(
                self.claimed.read_commit(label), self.input_dir, self.date_formats
            )
            self.loaded.upsert(parsed.bars(), label)
            self.verdicts.upsert(parsed.files, label)


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the price files in modification time order, and summarise the stored bars per ticker."""
    output_dir = resolve_output_dir(spark, output_dir, "file-stream")
    job = FileIngestStream(spark, output_dir, f"{output_dir}/inbox")
    for file_batch in deliveries(
        read_table(spark, data_dir, "price_files"), "modified_at"
    ):
        write_folder(file_batch, job.input_dir)
        job.catch_up()
    return (
        job.bars()
        .groupBy("ticker")
        .agg(
            F.count_distinct("file_path").alias("file_count"),
            F.count("*").alias("row_count"),
            F.count_distinct("bar_time").alias("bar_count"),
            F.min("bar_time").alias("first_time"),
            F.max("bar_time").alias("last_time"),
            F.sum("volume").alias("total_volume"),
        )
    )
