"""Snapshot, append-only and upsert tables, stored as external Parquet tables in the catalog.

Writes are plain Spark jobs and reads are plain scans. Inserts append files. Updates are
copy-on-write: a job writes the affected partitions to a new versioned directory (an edition) and
points the catalog at it once the write commits. Files are never modified or deleted, so a job can
fail at any point without corrupting existing rows. Each table supports one writer at a time.
"""

import re
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, pmod, xxhash64, year
from pyspark.sql.types import LongType, StructField, StructType

from tickerloom.functions.dates import ALL_TIME, TimeRange
from tickerloom.operators.ordering import with_surrogate_ids
from tickerloom.operators.rows import (
    build_pushdown_filter,
    matching_rows,
    find_new_rows,
)
from tickerloom.runtime import cached, estimate_size_bytes, is_small, run_concurrently
from tickerloom.sources import folders

PART, LOAD_STAMP = "part_no", "load_stamp"
BUCKET_BYTES = 256 << 20
MAX_BUCKETS = 1 << 14
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Without these options, Parquet writes a 1 MB Bloom filter for even the smallest file.
ADAPTIVE_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#{}": "10",
    "parquet.bloom.filter.enabled#{}": "true",
}


def load_stamp() -> int:
    """Return the current time in nanoseconds, as a watermark between earlier and later writes."""
    return time.time_ns()


@dataclass(frozen=True)
class Layer:
    """A warehouse database whose tables keep their hash buckets below `bucket_bytes`."""

    spark: SparkSession
    name: str
    database: str
    location: str
    bucket_bytes: int = BUCKET_BYTES

    def create(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :location",
            {"location": self.location},
        )
        actual_uri = unquote(self.spark.catalog.getDatabase(self.database).locationUri)
        if folders.get_qualified_uri(self.spark, actual_uri) != self.location:
            raise ValueError(
                f"database {self.database} lies at {actual_uri}; choose another prefix"
            )


class Layout(NamedTuple):
    """A table's physical layout, used for partition pruning and data skipping.

    Rows are partitioned by the year of the `time` column if set, and otherwise hash-bucketed on
    `family(hashed)`. Files are sorted by the `lookup` column and have Bloom filters on it.
    """

    time: str | None = None
    hashed: str | None = None
    lookup: str | None = None
    family: Callable[[str], Column] = col

    def partition(self, n_buckets: int) -> Column:
        if self.time:
            return coalesce(year(self.time), lit(0))
        if self.hashed:
            return pmod(F.hash(self.family(self.hashed)), lit(n_buckets))
        return lit(0)


class Edition(NamedTuple):
    number: int = 0
    n_buckets: int = 1

    @classmethod
    def named(cls, name: str) -> "Edition":
        if not (match := re.fullmatch(r"edition-(\d+)(?:-buckets-(\d+))?", name)):
            raise ValueError(f"a table's folder holds only its editions, not {name!r}")
        return cls(int(match[1]), int(match[2] or 1))

    def __str__(self) -> str:
        return f"edition-{self.number}" + f"-buckets-{self.n_buckets}" * (
            self.n_buckets > 1
        )


class Table(ABC):
    """A table with an explicit schema, created on first use and queryable by its catalog name."""

    def __init__(self, layer: Layer, name: str, schema: StructType):
        self.layer = layer
        self.name = name
        self.schema = self._stored_schema = schema
        self.spark = layer.spark
        self.catalog_name = f"{layer.database}.{name}"
        self.location = f"{layer.location}/{name}"
        self._edition: Edition | None = None

    def create(self) -> None:
        """Create the table if it doesn't exist and register any files from previous runs."""
        self.layer.create()
        folders.make_folder(self.spark, self.location)
        edition = next(self._complete_editions())
        folders.make_folder(self.spark, self._folder(edition))
        self._declare(edition)
        self._switch_to(edition)

    def exists(self) -> bool:
        return folders.exists(self.spark, self.location)

    def read(self) -> DataFrame:
        return self.stored().select(self.schema.names)

    def stored(self) -> DataFrame:
        """Return all rows, including the internal partition and lineage columns."""
        self._current_edition()
        return self.spark.table(self.catalog_name)

    def expired_folders(self) -> list[str]:
        """Return superseded or uncommitted directories that the table owner can delete."""
        current = self._newest_edition()
        return [
            self._folder(edition) for edition in self._editions() if edition != current
        ]

    @abstractmethod
    def _declare(self, edition: Edition) -> None:
        """Register the table in the catalog if it doesn't exist."""

    @abstractmethod
    def _point_catalog_at(self, edition: Edition) -> None:
        """Sync the catalog with the edition's files. A retry completes an interrupted sync."""

    def _current_edition(self) -> Edition:
        if self._edition is None:
            self.create()
        return self._edition

    def _newest_edition(self) -> Edition:
        """Return the current edition, refreshing it if another job has committed a newer one."""
        if self._current_edition() != next(self._complete_editions()):
            self.create()
        return self._edition

    def _switch_to(self, edition: Edition) -> None:
        self._point_catalog_at(edition)
        self.spark.catalog.refreshTable(self.catalog_name)
        self._edition = edition

    def _create_parquet_table(self, location: str, clauses: str = "") -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.catalog_name} ({self._stored_schema.toDDL()}) "
            f"USING parquet {clauses} LOCATION :location",
            {"location": location},
        )

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.catalog_name} {clause}")

    def _folder(self, edition: Edition) -> str:
        return f"{self.location}/{edition}"

    def _editions(self) -> list[Edition]:
        names = folders.entry_names(self.spark, self.location)
        return sorted(Edition.named(name) for name in names if name[0] not in "._")

    def _complete_editions(self) -> Iterator[Edition]:
        """Yield committed editions, newest first. Edition 0 starts empty, so it always counts."""
        for edition in reversed(self._editions()):
            if edition.number and folders.exists(
                self.spark, f"{self._folder(edition)}/_SUCCESS"
            ):
                yield edition
        yield Edition()

    def _next_edition(self, n_buckets: int = 1) -> Edition:
        return Edition(
            max([self._current_edition(), *self._editions()]).number + 1, n_buckets
        )

    def _writer(self, df: DataFrame, edition: Edition) -> DataFrameWriter:
        return df.write

    def _write_files(
        self, df: DataFrame, edition: Edition, stamp: int, **options: str
    ) -> None:
        options["mapreduce.output.basename"] = _format_file_prefix(stamp)
        # A unique attempt ID prevents this job from committing a killed job's temporary files.
        options["mapreduce.job.application.attempt.id"] = str(stamp % (2**31 - 1))
        conformed_df = df.select(self._stored_schema.names).to(self._stored_schema)
        self._writer(conformed_df, edition).options(**options).parquet(
            self._folder(edition), "append"
        )

    def _write(self, df: DataFrame, edition: Edition, stamp: int | None = None) -> None:
        """Append files to an edition, commit it, and make it the current edition."""
        # A failed write may leave files behind, so force the next access to resync the catalog.
        self._edition = None
        self._write_files(df, edition, stamp or load_stamp(), **MARK_SUCCESS)
        self._switch_to(edition)

    def _files_of(self, edition: Edition, stamp: int) -> DataFrame:
        reader = self.spark.read.option(
            "pathGlobFilter", f"{_format_file_prefix(stamp)}*"
        )
        return reader.schema(self.schema).parquet(self._folder(edition)).drop(PART)

    def _in_files_after(self, stamp: int) -> DataFrame:
        return self.stored().filter(
            col("_metadata.file_name") > _format_file_prefix(stamp + 1)
        )


class SnapshotTable(Table):
    """A table that supports atomic overwrites. Readers see either the old or the new snapshot."""

    def append(self, df: DataFrame) -> None:
        self._write(df, self._newest_edition())

    def replace(self, df: DataFrame) -> None:
        self._write(df, self._next_edition())

    def written_after(self, stamp: int) -> DataFrame:
        """Return rows written after the given `load_stamp` watermark, skipping older files."""
        return self._in_files_after(stamp).select(self.schema.names)

    def _declare(self, edition: Edition) -> None:
        self._create_parquet_table(self._folder(edition))

    def _point_catalog_at(self, edition: Edition) -> None:
        if edition.number:
            self._alter(f"SET LOCATION {_quote_sql_string(self._folder(edition))}")


class PartitionedTable(Table):
    """A table with a logical `key` and a `Layout`. The bucket count doubles as the table grows."""

    def __init__(
        self,
        layer: Layer,
        name: str,
        schema: StructType,
        key: Sequence[str],
        layout: Layout,
    ):
        super().__init__(layer, name, schema)
        self.key, self.layout = list(key), layout

    @property
    def n_buckets(self) -> int:
        return self._current_edition().n_buckets

    def stored(self) -> DataFrame:
        # Spark needs a partition filter to estimate a partitioned table's size from its files.
        return super().stored().filter(col(PART).isNotNull())

    def matching(self, batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the stored rows that match `batch_df` on `keys`.

        Large tables are pruned to the batch's partitions. Within those, Parquet skips row groups
        whose min/max statistics, dictionaries or Bloom filters rule out the batch's values.
        """
        stored_df, layout = self.stored(), self.layout
        if not is_small(stored_df):
            if (layout.time or layout.hashed) in keys:
                stored_df = stored_df.filter(
                    col(PART).isin(self._partitions_of(batch_df))
                )
            for column in {layout.time, layout.lookup} & set(keys):
                stored_df = stored_df.filter(build_pushdown_filter(batch_df, column))
        return matching_rows(stored_df.select(self.schema.names), batch_df, keys)

    def compact(self) -> None:
        """Rewrite the table into fewer, larger files that cover disjoint ranges of the layout."""
        self.create()
        stored_df = self.stored()
        edition = self._next_edition(self._buckets_needed())
        range_cols = filter(None, (self.layout.lookup, self.layout.time))
        repartitioned_df = stored_df.repartitionByRange(
            PART, *range_cols, xxhash64(*self.key)
        )
        self._write(stored_df if edition.n_buckets > 1 else repartitioned_df, edition)

    def expired_folders(self) -> list[str]:
        active_dirs = set(self._homes(self._newest_edition()).values())
        expired_dirs = []
        for folder in super().expired_folders():
            part_dirs = set(self._partition_folders(folder).values())
            expired_dirs += (
                sorted(part_dirs - active_dirs) if part_dirs & active_dirs else [folder]
            )
        return expired_dirs

    def _partitions_of(self, batch_df: DataFrame) -> list[int]:
        # Cast to the table's types first: equal values of different types can hash differently.
        cast_df = batch_df.to(
            StructType([f for f in self.schema if f.name in batch_df.columns])
        )
        return cast_df.agg(collect_set(self.layout.partition(self.n_buckets))).first()[
            0
        ]

    def _buckets_needed(self) -> int:
        if not self.layout.hashed:
            return 1
        full_buckets = estimate_size_bytes(self.stored()) // self.layer.bucket_bytes
        return max(self.n_buckets, min(1 << full_buckets.bit_length(), MAX_BUCKETS))

    def _add_buckets_if_outgrown(self) -> None:
        if self._buckets_needed() > self.n_buckets:
            self.compact()

    def _writer(self, df: DataFrame, edition: Edition) -> DataFrameWriter:
        df = df.withColumn(PART, self.layout.partition(edition.n_buckets))
        options = {}
        if edition.n_buckets > 1:
            df = df.hint("rebalance", PART)
        if lookup_col := self.layout.lookup:
            df = df.sortWithinPartitions(PART, lookup_col)
            options = {
                name.format(lookup_col): value
                for name, value in ADAPTIVE_BLOOM_FILTER_OPTIONS.items()
            }
        return df.write.partitionBy(PART).options(**options)

    def _declare(self, edition: Edition) -> None:
        clauses = f"PARTITIONED BY ({PART} INT) TBLPROPERTIES (edition = '{Edition()}')"
        self._create_parquet_table(self.location, clauses)

    def _point_catalog_at(self, edition: Edition) -> None:
        # Safe to collect: the partition count is bounded by the number of years or `MAX_BUCKETS`.
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.catalog_name}"
        ).collect()
        registered, catalog_edition = {name for (name,) in partition_rows}, Edition()
        if edition.number:
            (prop,) = self.spark.sql(
                f"SHOW TBLPROPERTIES {self.catalog_name} (edition)"
            ).collect()
            catalog_edition = Edition.named(prop.value)
        paths = {
            name: _quote_sql_string(folder)
            for name, folder in self._homes(edition, catalog_edition).items()
        }
        if new_specs := [
            f"PARTITION ({name}) LOCATION {paths[name]}"
            for name in paths.keys() - registered
        ]:
            self._alter(f"ADD IF NOT EXISTS {' '.join(new_specs)}")
        if catalog_edition == edition:
            return
        updates = (
            f"PARTITION ({name}) SET LOCATION {paths[name]}"
            for name in paths.keys() & registered
        )
        run_concurrently(
            self.spark, [partial(self._alter, clause) for clause in updates]
        )
        if catalog_edition.n_buckets != edition.n_buckets and (
            stale := registered - paths.keys()
        ):
            self._alter(f"DROP {', '.join(f'PARTITION ({name})' for name in stale)}")
        self._alter(f"SET TBLPROPERTIES (edition = '{edition}')")

    def _homes(self, newest: Edition, oldest: Edition = Edition()) -> dict[str, str]:
        """Map each partition to its latest location in editions `oldest` through `newest`."""
        paths = {}
        for edition in self._complete_editions():
            if edition < oldest or edition.n_buckets != newest.n_buckets:
                break
            paths = self._partition_folders(self._folder(edition)) | paths
            if not self.layout.time and len(paths) == newest.n_buckets:
                break
        return paths

    def _partition_folders(self, folder: str) -> dict[str, str]:
        if not folders.exists(self.spark, folder):
            return {}
        names = folders.entry_names(self.spark, folder)
        return {
            name: f"{folder}/{name}" for name in names if name.startswith(f"{PART}=")
        }


class AppendOnlyTable(PartitionedTable):
    """A table of immutable rows, with first-write-wins semantics per key.

    If `id_column` is set but missing from the input, appended rows get surrogate IDs greater than
    all existing IDs. `origin_column` stores the ID of each row's source feed record. Every write
    returns the inserted rows, read back from the table's files.
    """

    def __init__(
        self,
        layer: Layer,
        name: str,
        schema: StructType,
        key: Sequence[str],
        layout: Layout = Layout(),
        id_column: str | None = None,
        origin_column: str | None = None,
    ):
        super().__init__(layer, name, schema, key, layout)
        self.id_column = id_column
        self.origin_column = origin_column
        lineage_fields = (
            StructField(name, LongType())
            for name in (origin_column, LOAD_STAMP)
            if name
        )
        self._stored_schema = StructType([*schema, *lineage_fields])
        self.resume_ids(highest=0, through=0)

    def read(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        """Return the rows within `time_range`, pruning partitions for other years."""
        df = self.stored()
        if time_range != ALL_TIME:
            df = df.filter(
                time_range.overlaps_year(PART) & time_range.contains(self.layout.time)
            )
        return df.select(self.schema.names)

    def written_after(self, stamp: int, *lineage_cols: str) -> DataFrame:
        """Return rows appended after the given `load_stamp` watermark, skipping older files."""
        df = self._in_files_after(stamp).filter(col(LOAD_STAMP) > stamp)
        return df.select(*self.schema.names, *lineage_cols)

    def append(self, df: DataFrame) -> DataFrame:
        """Append all rows without checking for existing keys."""
        if self.id_column and self.id_column not in df.columns:
            df = with_surrogate_ids(
                df, self.key, self.id_column, above=self._highest_id()
            )
        if self.origin_column and self.origin_column not in df.columns:
            df = df.withColumn(self.origin_column, lit(None))
        edition = self._newest_edition()
        stamp = load_stamp()
        self._write(df.withColumn(LOAD_STAMP, lit(stamp)), edition, stamp)
        self._add_buckets_if_outgrown()
        return self._files_of(edition, stamp)

    def unseen(self, df: DataFrame, time_range: TimeRange = ALL_TIME) -> DataFrame:
        """Return rows with new keys. `df` must fall within `time_range`, which limits the scan."""
        return find_new_rows(df, self.read(time_range), self.key)

    def append_unseen(
        self, df: DataFrame, time_range: TimeRange = ALL_TIME
    ) -> DataFrame:
        """Idempotently append the rows, one per key, whose key isn't already in the table."""
        return self.append(self.unseen(df, time_range))

    def append_increment(self, df: DataFrame) -> DataFrame:
        """Like `append_unseen`, but filter a large table by a small batch to avoid shuffling it."""
        if is_small(self.stored()):
            return self.append_unseen(df)
        with cached(df):
            new_df = find_new_rows(df, self.matching(df, self.key), self.key)
            return self.append(new_df.hint("rebalance"))

    def resume_ids(self, highest: int, through: int) -> None:
        """Record `highest` as the maximum ID as of watermark `through`, to avoid a rescan."""
        self._highest_seen, self._seen_through = highest, through

    def _highest_id(self) -> int:
        now = load_stamp()
        recent_df = self.written_after(self._seen_through)
        max_id = recent_df.agg(F.max(self.id_column)).first()[0] or 0
        self.resume_ids(max(self._highest_seen, max_id), now)
        return self._highest_seen


class UpsertTable(PartitionedTable):
    """A table with one current record per key and last-write-wins semantics.

    The layout must be derived from the key, so every version of a record maps to the same bucket.
    """

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert full records and return them from the table's files. `df` must have unique keys.

        The batch is written to a new edition, which is committed once the unchanged records of the
        affected buckets are copied over. No other buckets are read. The upsert is atomic: after a
        failure, the table contains either the whole batch or none of it.
        """
        edition = self._next_edition(self._newest_edition().n_buckets)
        stamp = load_stamp()
        self._write_files(df, edition, stamp, **dict.fromkeys(MARK_SUCCESS, "false"))
        batch_df = self._files_of(edition, stamp)
        if affected_partitions := self._partition_folders(self._folder(edition)):
            partition_ids = [
                int(name.removeprefix(f"{PART}=")) for name in affected_partitions
            ]
            stored_df = self.stored().filter(col(PART).isin(partition_ids))
            self._write(
                stored_df.join(batch_df.select(self.key), self.key, "left_anti"),
                edition,
            )
            self._add_buckets_if_outgrown()
        return batch_df


def _format_file_prefix(stamp: int) -> str:
    return f"load-{stamp:019d}"


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
