"""Feeds: append-only directories that one job writes and another reads as a stream."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gaugehouse.functions import json_text
from gaugehouse.session import PARQUET_SETTINGS, scoped_settings
from gaugehouse.sources.files import Folder

_READ_OPTIONS = {"parquet": {}, "json": json_text.READ_OPTIONS}
_WRITE_OPTIONS = {"parquet": {"compression": "snappy"}, "json": json_text.WRITE_OPTIONS}
FORMATS = tuple(_WRITE_OPTIONS)


@dataclass(frozen=True)
class Feed:
    """A fixed-schema dataset stored as Parquet or JSON Lines. Both formats are lossless.

    Use either a single streaming writer (``writer``) or batch writers (``append``), never both:
    once a stream has written to the feed, readers see only the files that the stream committed.
    """

    spark: SparkSession
    path: str
    schema: StructType
    format: str = "parquet"

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(f"format must be one of {FORMATS}, not {self.format!r}")

    def read(self) -> DataFrame:
        """Read the feed's current contents as a batch DataFrame."""
        return self.spark.read.load(
            self.path, self.format, self.schema, **_READ_OPTIONS[self.format]
        )

    def stream(
        self, max_files_per_batch: int | None = None, **options: str
    ) -> DataFrame:
        """Read the feed as a stream, oldest files first. The stream can start before the first write."""
        Folder(self.spark, self.path).create()
        reader = self.spark.readStream.options(**_READ_OPTIONS[self.format], **options)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.load(self.path, self.format, self.schema)

    def append(self, rows: DataFrame) -> None:
        """Append a batch of rows to the feed."""
        with scoped_settings(rows.sparkSession, PARQUET_SETTINGS):
            rows.select(self.schema.fieldNames()).write.save(
                self.path, self.format, "append", **_WRITE_OPTIONS[self.format]
            )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends each row exactly once, even across restarts."""
        writer = stream_df.select(self.schema.fieldNames()).writeStream.format(
            self.format
        )
        return writer.options(path=self.path, **_WRITE_OPTIONS[self.format])
