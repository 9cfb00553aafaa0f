"""Partitioned Parquet tables, updated using Spark's dynamic partition overwrite."""

import json
import secrets
from collections import Counter
from collections.abc import Callable, Collection
from contextlib import AbstractContextManager
from datetime import datetime
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from gaugehouse.functions.instants import (
    EPOCH,
    MICROSECOND,
    as_utc,
    to_micros,
    in_time_range,
)
from gaugehouse.operators.joins import null_safe_join
from gaugehouse.schemas import STRING, schema_of
from gaugehouse.session import (
    PARQUET_SETTINGS,
    SPLIT_BYTES,
    cached,
    empty_frame,
    scoped_settings,
)
from gaugehouse.sources.files import Folder
from gaugehouse.sources.layouts import ByHash, ByTime, Layout
from gaugehouse.sources.pruning import TimeCoverage, MatchKeys

MAX_ROWS_PER_FILE = 5_000_000

_SMALL_FILE_BYTES = 8 << 20
_MOST_NOTED = 1000
_SCHEMA_FILE = "_schema.json"
_GRAIN_FILE = "_grain.json"
_STAMPS_FILE = "_stamps.json"
_COMPANIONS = "_companions"
_STAGING = "_staging"
_PENDING_FILE = "pending.json"
_ALL_PARTITIONS = ""
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WRITE_SETTINGS = PARQUET_SETTINGS | {
    # Stateful streaming disables adaptive query execution, but output file sizing depends on it.
    "spark.sql.adaptive.enabled": "true",
    # Concurrent file writers avoid sorting by partition columns in addition to sorting by time.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}
# On a local disk, listing directories on the driver is faster than launching a parallel listing job.
_LOCAL_READ_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"
}


class ParquetTable:
    """A partitioned Parquet table that supports one writer at a time.

    Updates read and rewrite only the affected partitions. Overwriting multiple partitions is not
    atomic, so the new data is staged first. After an interruption, the next writer republishes the
    staged rows before doing anything else. Until then, readers load them from the staging directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout,
        max_rows_per_file: int = MAX_ROWS_PER_FILE,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.layout = self._as_created(layout) if self.exists() else layout
        self.max_rows_per_file = max_rows_per_file

    def exists(self) -> bool:
        return self.folder.has_file(_SCHEMA_FILE)

    def prepare(self) -> "ParquetTable":
        """Create the table if it does not exist, and finish publishing any pending commit."""
        if self.exists():
            self.layout = self._as_created(self.layout)
            if staging := self._unpublished():
                self._publish(staging)
        elif set(self.folder.find("[!.]*")) - {_GRAIN_FILE}:
            raise FileExistsError(f"{self.folder.path} holds files but is not a table")
        else:
            self.folder.write_text(_GRAIN_FILE, json.dumps(self.layout.grain))
            self.folder.write_text(_SCHEMA_FILE, self.layout.schema.json())
        return self

    @property
    def schema(self) -> StructType:
        """The current table schema, including columns added after creation."""
        schema_json = self.folder.read_text(_SCHEMA_FILE)
        if schema_json is None:
            raise FileNotFoundError(f"there is no table at {self.folder.path}")
        return StructType.fromJson(json.loads(schema_json))

    def add_column(self, name: str, kind: DataType) -> None:
        """Add a nullable column without rewriting data files. The column is null for existing rows."""
        self.folder.write_text(
            _SCHEMA_FILE, schema_of(self.schema, **{name: kind}).json()
        )

    def companion(self, name: str, layout: Layout) -> "ParquetTable":
        """Return a companion table stored under this one, so any job using this table can locate it."""
        return ParquetTable(self.spark, self.folder / f"{_COMPANIONS}/{name}", layout)

    def partitions(self) -> list[str]:
        """List the existing partition paths, relative to the table root."""
        return self.folder.find(
            "/".join(f"{name}=*" for name in self.layout.partitions.types)
        )

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read all rows, or only the time range ``[since, until)`` using partition pruning."""
        if since is None and until is None:
            return self._read_whole(lambda: [_ALL_PARTITIONS])
        in_range = in_time_range(self.layout.partitions.time, since, until)
        return self._read_whole(lambda: self._folders_between(since, until)).filter(
            in_range
        )

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream existing and newly appended rows. Rows in rewritten partitions are emitted again."""
        reader = self.spark.readStream.schema(self.schema)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return reader.parquet(self.folder.path, recursiveFileLookup=True)

    def read_processed_since(self, since: datetime) -> DataFrame:
        """Read rows whose ``_processed_at`` is at or after ``since``, pruning partitions by high-water mark."""
        watermarks = self._stamps()
        if not watermarks:
            return self.read().filter(in_time_range("_processed_at", since, None))
        updated = {
            path
            for path, watermark in watermarks.items()
            if watermark >= to_micros(as_utc(since) - EPOCH)
        }
        rows = self._read_whole(
            lambda: (
                [_ALL_PARTITIONS]
                if _ALL_PARTITIONS in updated
                else self._stored(updated)
            )
        )
        # Exclude rows newer than the high-water marks read above, as the selected partitions may miss some.
        return rows.filter(
            in_time_range(
                "_processed_at",
                since,
                EPOCH + (max(watermarks.values()) + 1) * MICROSECOND,
            )
        )

    def read_around(self, rows: DataFrame, same: MatchKeys = ()) -> DataFrame:
        """Read existing rows within the ``TimeCoverage`` of ``rows``. The result may include extra rows."""
        if self.is_unwritten():
            return self._read([])
        coverage = TimeCoverage(
            rows, self.layout.partitions.time, self._folder_name().alias("folder")
        )
        candidates_df = self._read_whole(
            lambda: self._stored({span.folder for span in coverage.spans})
        )
        return coverage.narrow(candidates_df, same)

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the existing partitions that ``rows`` map to. Intended for the table's writer."""
        return self.prepare()._read(self._stored_partitions_of(rows))

    def is_unwritten(self) -> bool:
        """Return whether the table has never had rows written to it."""
        return not (self._outer_folders() or self._unpublished())

    def append(self, rows: DataFrame, among: DataFrame | None = None) -> None:
        """Append ``rows``, minimizing the number of output files.

        ``among`` is an optional, cheaper-to-compute superset of ``rows`` used to update the high-water marks.
        """
        self.prepare()._write(rows, "append", among=among)

    def load(self, rows: DataFrame) -> None:
        """Append ``rows`` without a shuffle, assuming each input file spans only a few partitions.

        The rows are still shuffled if there are too few input files to fully use the cluster.
        """
        needs_shuffle = (
            len(rows.inputFiles()) < self.spark.sparkContext.defaultParallelism
        )
        self.prepare()._write(rows, "append", regroup=needs_shuffle)

    def write_batch(self, rows: DataFrame, batch: str) -> None:
        """Write a micro-batch to a ``per_batch`` table, overwriting any previous attempt of that batch."""
        self.prepare()._write(rows, "overwrite", batch)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions that ``rows`` map to. ``rows`` must not be derived from this table."""
        self.prepare()._write(rows, "overwrite")

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the entire table. ``rows`` must not be derived from this table."""
        existing_partitions = set(self.prepare().partitions())
        if not existing_partitions:
            self._write(rows, "append")
            return
        with cached(rows):
            self._write(rows, "overwrite")
            self._empty(existing_partitions - self._partitions_of(rows))

    def upsert(self, rows: DataFrame, moving: DataFrame | None = None) -> None:
        """Insert ``rows``, replacing any existing rows with the same key.

        If the key does not determine the partition, pass the existing rows that may be replaced as ``moving``.
        """
        if self.prepare().is_unwritten():
            self._write(rows, "append")
            return
        with self._staging() as staging:
            self._stage(rows, staging)
            updates_df = self._staged(staging)
            insert_partitions = self._stored_partitions_of(updates_df)
            delete_partitions = (
                set() if moving is None else self._stored_partitions_of(moving)
            )
            if affected_partitions := insert_partitions | delete_partitions:
                keys = updates_df.select(*self.layout.key)
                keys = keys.distinct() if self.layout.key_repeats else keys
                self._stage(
                    null_safe_join(
                        self._read(affected_partitions), keys, keys.columns, "left_anti"
                    ),
                    staging,
                )
            self._commit(staging, may_empty=delete_partitions - insert_partitions)

    def revise_partitions(
        self, rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions that ``rows`` map to by applying ``transform`` to their contents."""
        existing_partitions = self.prepare()._stored_partitions_of(rows)
        self._rewrite(
            transform(self._read(existing_partitions)), may_empty=existing_partitions
        )

    def replace_where(self, condition: Column, rows: DataFrame) -> None:
        """Replace the existing rows that match ``condition`` with ``rows``."""
        if self.prepare().is_unwritten():
            self._write(rows, "append")
            return
        with cached(rows):
            delete_partitions = self._stored_partitions_of(
                self.read().filter(condition)
            )
            insert_partitions = self._stored_partitions_of(rows)
            retained_df = self._read(delete_partitions | insert_partitions).filter(
                ~condition.eqNullSafe(True)
            )
            self._rewrite(
                retained_df.unionByName(self._conform(rows)),
                may_empty=delete_partitions - insert_partitions,
            )

    def delete_between(self, since: datetime | None, until: datetime | None) -> None:
        """Delete rows in the time range ``[since, until)``. ``None`` means unbounded."""
        self.prepare()
        delete_condition = in_time_range(self.layout.partitions.time, since, until)
        affected_partitions = self._partitions_of(self.read(since, until))
        if affected_partitions:
            self._rewrite(
                self._read(affected_partitions).filter(~delete_condition),
                may_empty=affected_partitions,
            )

    def merge_small_files(
        self, since: datetime | None, until: datetime, most_files: int = 8
    ) -> None:
        """Compact partitions that end at or before ``until`` and have more than ``most_files`` small files."""
        depth = len(self.layout.partitions.types)
        active_path = self.layout.partitions.folder_at(until)
        file_counts = Counter(
            file.rpartition("/")[0]
            for path in self.prepare()._folders_between(since, until)
            for file in self.folder.find(
                path + "/*" * (depth - path.count("/")), max_bytes=_SMALL_FILE_BYTES
            )
        )
        if to_compact := [
            path
            for path, count in file_counts.items()
            if count > most_files and path != active_path
        ]:
            self._rewrite(self._read(to_compact), may_empty=())

    def _conform(self, rows: DataFrame) -> DataFrame:
        return self.layout.conform(rows, self.schema)

    def _folder_types(self) -> dict[str, DataType]:
        return self.layout.partitions.types | (
            {"batch": STRING} if self.layout.per_batch else {}
        )

    def _as_created(self, layout: Layout) -> Layout:
        return layout.with_grain(
            **json.loads(self.folder.read_text(_GRAIN_FILE) or "{}")
        )

    def _outer_folders(self) -> list[str]:
        return self.folder.find(f"{next(iter(self.layout.partitions.types))}=*")

    def _folders_between(
        self, since: datetime | None, until: datetime | None, prefix: str = ""
    ) -> list[str]:
        """List partition paths covering the time range, recursing only into those that contain a boundary."""
        folder_at = self.layout.partitions.folder_at
        partitions = []
        first = since and folder_at(since)
        last = until and folder_at(until - MICROSECOND)
        for path in self.folder.find(f"{prefix}[!_.]*=*"):
            if any(bound and bound.startswith(f"{path}/") for bound in (first, last)):
                partitions += self._folders_between(since, until, f"{path}/")
            elif _NULL_PARTITION not in path and (first or path) <= path <= (
                last or path
            ):
                partitions.append(path)
        return partitions

    def _folder_name(self) -> Column:
        return F.concat_ws(
            "/",
            *(
                partition_folder_name(*level)
                for level in self.layout.partitions.values().items()
            ),
        )

    def _partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition paths of ``rows``: at most one per day, hour or bucket."""
        return {
            path for (path,) in rows.select(self._folder_name()).distinct().collect()
        }

    def _stored(self, partitions: Collection[str]) -> set[str]:
        return set(filter(self.folder.has_folder, partitions))

    def _stored_partitions_of(self, rows: DataFrame) -> set[str]:
        return set() if self.is_unwritten() else self._stored(self._partitions_of(rows))

    def _stamps(self) -> dict[str, int]:
        return json.loads(self.folder.read_text(_STAMPS_FILE) or "{}")

    def _note_stamps(self, rows: DataFrame) -> None:
        """Update partition high-water marks before ``rows`` are written, so a crash leaves none untracked."""
        watermarks = self._stamps()
        max_processed_at = F.unix_micros(F.max("_processed_at"))
        watermarks_df = rows.groupBy(self._folder_name()).agg(max_processed_at)
        if not watermarks:
            # The initial write is not tracked, so its rows could be in any partition.
            watermarks_df = watermarks_df.union(
                self.read().agg(F.lit(_ALL_PARTITIONS), max_processed_at)
            )
        for path, watermark in watermarks_df.collect():
            if watermark is not None:
                watermarks[path] = max(watermark, watermarks.get(path, watermark))
        latest_first = sorted(watermarks.items(), key=itemgetter(1), reverse=True)
        # Collapse older partitions into one entry to bound the size of the metadata file.
        fallback = [
            (_ALL_PARTITIONS, watermark)
            for _, watermark in latest_first[_MOST_NOTED : _MOST_NOTED + 1]
        ]
        self.folder.write_text(
            _STAMPS_FILE, json.dumps(dict(fallback + latest_first[:_MOST_NOTED]))
        )

    def _read_whole(self, list_partitions: Callable[[], Collection[str]]) -> DataFrame:
        """Read at least the listed partitions in full, even while a commit is only partially published."""
        if not self._unpublished():
            rows = self._read(list_partitions())
            if not self._unpublished():
                return rows
        if (staging := self._unpublished()) is None:
            return self._read_whole(list_partitions)
        staged_df = self._staged(staging)
        replaced_partitions = self._partitions_of(staged_df) | self._may_empty(staging)
        return self._read(set(self.partitions()) - replaced_partitions).union(staged_df)

    def _read(self, paths: Collection[str]) -> DataFrame:
        schema = self.schema
        return (
            self._scan(sorted(paths), schema).select(schema.names)
            if paths
            else empty_frame(self.spark, schema)
        )

    def _scan(self, partitions: list[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(
            schema_of(schema, **self._folder_types())
        ).option("basePath", self.folder.path)
        with scoped_settings(
            self.spark, _LOCAL_READ_SETTINGS if self.folder.is_local else {}
        ):
            return reader.parquet(
                *(self.folder / partition for partition in partitions)
            )

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        batch: str | None = None,
        regroup: bool = True,
        among: DataFrame | None = None,
    ) -> None:
        if self.layout.per_batch != (batch is not None):
            raise ValueError(
                "write_batch is the way to write a per_batch table, and no other"
            )
        partition_columns = self.layout.partitions.values() | (
            {"batch": F.lit(batch)} if batch else {}
        )
        settings = _WRITE_SETTINGS | {
            "spark.sql.files.maxRecordsPerFile": self.max_rows_per_file,
            # Parquet files can only be split across read tasks at row group boundaries.
            "parquet.block.size": SPLIT_BYTES.get(rows.sparkSession),
            # With the default attempt ID, this job would also commit task output left by a killed job.
            "mapreduce.job.application.attempt.id": secrets.randbits(30),
        }
        if len(self.layout.partitions.types) > 1:
            # Fine-grained partitions produce small files anyway, so favor write parallelism.
            settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "16k"
        if self.layout.notes_stamps and not self.is_unwritten():
            self._note_stamps(rows if among is None else among)
        rows = self._conform(rows)
        if regroup:
            # Rebalancing coalesces small partitions into one task and splits large ones across tasks.
            clustered_df = rows.withColumn("_cluster", self.layout.partitions.cluster())
            rows = clustered_df.hint("rebalance", "_cluster").drop("_cluster")
        with scoped_settings(rows.sparkSession, settings):
            self._save(
                rows.sortWithinPartitions(*self.layout.sort_columns).withColumns(
                    partition_columns
                ),
                mode,
            )

    def _save(self, output_df: DataFrame, mode: str) -> None:
        options = {"compression": "snappy", "partitionOverwriteMode": "dynamic"}
        output_df.write.save(
            self.folder.path, "parquet", mode, list(self._folder_types()), **options
        )

    def _rewrite(self, rows: DataFrame, may_empty: Collection[str]) -> None:
        """Overwrite the partitions that ``rows`` map to via staging, so ``rows`` may be derived from this table."""
        with self._staging() as staging:
            self._stage(rows, staging)
            self._commit(staging, may_empty)

    def _staging(self) -> AbstractContextManager[Folder]:
        return self.folder.working_folder(_STAGING, keep_with=_PENDING_FILE)

    def _stage(self, rows: DataFrame, staging: Folder) -> None:
        with scoped_settings(rows.sparkSession, PARQUET_SETTINGS):
            self._conform(rows).write.parquet(staging / "rows", "append")

    def _staged(self, staging: Folder) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(staging / "rows")

    def _commit(self, staging: Folder, may_empty: Collection[str] = ()) -> None:
        staging.write_text(_PENDING_FILE, json.dumps({"may_empty": sorted(may_empty)}))
        self._publish(staging)

    def _unpublished(self) -> Folder | None:
        """Return the staging directory of a commit that is not yet fully published, if any."""
        markers = self.folder.find(f"{_STAGING}-*/{_PENDING_FILE}")
        staging_dirs = (
            Folder(self.spark, self.folder / marker.partition("/")[0])
            for marker in markers
        )
        return next(
            (staging for staging in staging_dirs if staging.read_text(_PENDING_FILE)),
            None,
        )

    def _may_empty(self, staging: Folder) -> set[str]:
        return set(
            json.loads(staging.read_text(_PENDING_FILE) or "{}").get("may_empty", ())
        )

    def _publish(self, staging: Folder) -> None:
        staged_df = self._staged(staging)
        self._write(staged_df, "overwrite")
        if may_empty := self._may_empty(staging):
            self._empty(may_empty - self._partitions_of(staged_df))
        staging.write_text(_PENDING_FILE, "")

    def _empty(self, partitions: Collection[str]) -> None:
        """Truncate the given partitions, which dynamic partition overwrite cannot do."""
        empty_df = empty_frame(self.spark, self.schema)
        with scoped_settings(self.spark, PARQUET_SETTINGS):
            for partition in sorted(partitions):
                empty_df.write.parquet(
                    self.folder / partition, "overwrite", compression="snappy"
                )


def partition_folder_name(name: str, value: Column) -> Column:
    """Build the Hive-style ``name=value`` directory name that Spark uses for a partition value."""
    return F.concat(
        F.lit(f"{name}="), F.ifnull(value.cast("string"), F.lit(_NULL_PARTITION))
    )


def publish(rows: DataFrame, path: str, partitions: ByTime | ByHash) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = ParquetTable(rows.sparkSession, path, Layout(rows.schema, partitions))
    table.replace_all(rows)
    return table.read()
