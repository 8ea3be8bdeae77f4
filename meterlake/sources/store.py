"""A transactional store of named Parquet tables, with atomic multi-table commits.

Overwriting Parquet in place corrupts the table if a job fails midway. Instead, Spark always
writes to a new folder, and a versioned commit file lists the folders of each table::

    <location>/_commits/0000000007.json
    <location>/<table>/write=<id>/period=20170309/part-*.parquet

Readers see only the latest commit. Files are never deleted, and a store has one writer at a time.
"""

import fnmatch
import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext
from copy import deepcopy
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.session import RECOMMENDED_SETTINGS
from meterlake.sources import filesystem

# Partition column of date-partitioned tables; see `Snapshot.period`.
PERIOD_COLUMN = "period"
GRAINS = ("day", "month")

# Compaction skips folders of at least this size, so its cost does not grow with table history.
COMPACTION_THRESHOLD_BYTES = 256 * 1024 * 1024

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_UNPARTITIONED = ""
# The "w" prevents Spark's partition type inference from parsing a write ID as a number.
_WRITE_PREFIX = "write=w"


def rebalance_by_period(df: DataFrame) -> DataFrame:
    """Rebalance rows by period, so that tasks do not each write a small file per period.

    Spark still splits a large period across multiple tasks according to its size.
    """
    return df.hint("rebalance", PERIOD_COLUMN)


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so a task keeps one file open per partition.

    By default Spark first sorts all of a task's rows, which takes gigabytes once packed days or
    wide lines are exploded into individual readings. A limit already set on the session is kept.
    """
    with ExitStack() as exit_stack:
        if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
            spark.conf.set(
                _OPEN_FILES_SETTING, RECOMMENDED_SETTINGS[_OPEN_FILES_SETTING]
            )
            exit_stack.callback(spark.conf.unset, _OPEN_FILES_SETTING)
        yield


class Snapshot:
    """A point-in-time view of a store's tables and properties."""

    def __init__(self, spark: SparkSession, location: str, state: dict) -> None:
        self.spark = spark
        self.location = location
        self._state = state

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    @property
    def tables(self) -> list[str]:
        """The names of the stored tables."""
        return list(self._state["tables"])

    @property
    def properties(self) -> dict:
        """Small JSON metadata values committed with the tables, such as the completed loads."""
        return self._state["properties"]

    def claim(self, job: str) -> None:
        """Assign the store to one incremental job, so that no other job misreads its progress."""
        owner = self.properties.setdefault("job", job)
        if owner != job:
            raise ValueError(
                f"{self.location} belongs to the {owner} job, not to the {job} job"
            )

    def period(self, date_col: Column | str) -> Column:
        """Return a date's partition value at the store's grain: yyyyMM, yyyyMMdd, or 0 if null."""
        period_key = F.year(date_col) * 100 + F.month(date_col)
        if self._state["grain"] == "day":
            period_key = period_key * 100 + F.dayofmonth(date_col)
        return F.coalesce(period_key, F.lit(0))

    def year_and_month(self) -> list[Column]:
        """Return ``year`` and ``month`` columns derived from the period column."""
        yyyymm = F.floor(
            F.col(PERIOD_COLUMN) / (100 if self._state["grain"] == "day" else 1)
        )
        date_parts = {"year": F.floor(yyyymm / 100), "month": yyyymm % 100}
        return [part.cast("int").alias(name) for name, part in date_parts.items()]

    def folders(self, table: str, partitions: Iterable | None = None) -> list[str]:
        """List a table's data folders, optionally limited to the given partitions."""
        if table not in self:
            raise FileNotFoundError(
                f"No table {table} has been stored in {self.location}"
            )
        folders_by_partition = self._state["tables"][table]["folders"]
        partition_keys = (
            folders_by_partition
            if partitions is None
            else dict.fromkeys(map(str, partitions))
        )
        return [
            f"{self.location}/{table}/{name}"
            for key in partition_keys
            for name in folders_by_partition.get(key, ())
        ]

    def read(self, table: str, partitions: Iterable | None = None) -> DataFrame:
        """Read a table, or only the given partitions. Later commits do not affect the result."""
        return self._read_folders(table, self.folders(table, partitions))

    def touched_periods(self, table: str, df: DataFrame, date_col: str) -> list[int]:
        """Return the periods that merging ``df`` into a table would affect, based on ``date_col``.

        The result is bounded by the date range, so it is safe to collect. It is empty if the
        table does not exist yet.
        """
        if table not in self:
            return []
        return sorted(
            period
            for (period,) in df.select(self.period(date_col)).distinct().collect()
        )

    def last_written(self, table: str) -> DataFrame:
        """Read only the rows from the latest write to a table."""
        write_dir = self._state["tables"][table]["last_write"]
        return self._read_folders(
            table, [name for name in self.folders(table) if write_dir in name]
        )

    def _read_folders(self, table: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._state["tables"][table]["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.location}/{table}"
        )
        return reader.parquet(*map(filesystem.escape_glob, folders)).select(
            *schema.names
        )


class Transaction(Snapshot):
    """A set of changes that are visible only to this transaction until it commits.

    Every write method returns the number of rows written.
    """

    def __init__(
        self, spark: SparkSession, location: str, state: dict, exit_stack: ExitStack
    ) -> None:
        super().__init__(spark, location, state)
        self._at_end = exit_stack

    def transaction(self) -> AbstractContextManager["Transaction"]:
        """Reuse this transaction, so that a nested job's changes are committed with it."""
        return nullcontext(self)

    def hold(self, df: DataFrame) -> DataFrame:
        """Persist a DataFrame for reuse across steps, and unpersist it when the transaction ends.

        Caching leaves no files behind, and Spark recomputes partitions if an executor is lost.
        """
        self._at_end.callback(df.unpersist)
        return df.persist()

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        gathered: bool = False,
        then_by: Sequence[str] = (),
    ) -> int:
        """Append rows to a table, creating it if it does not exist.

        Period-partitioned writes go through `rebalance_by_period` unless ``gathered`` is set,
        meaning that each task already holds few partitions. Both cases are written without a sort.
        The columns in ``then_by`` add subpartitions for partition pruning.
        """
        if partition_by == PERIOD_COLUMN and not gathered:
            df, gathered = rebalance_by_period(df), True
        write_dir = _WRITE_PREFIX + uuid4().hex
        output_path = f"{self.location}/{table}/{write_dir}"
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        with _concurrent_output_writers(df.sparkSession) if gathered else nullcontext():
            observed_df.write.parquet(
                output_path, partitionBy=partition_by and [partition_by, *then_by]
            )

        initial_metadata = {"schema": df.schema.toNullable().jsonValue(), "folders": {}}
        metadata = self._state["tables"].setdefault(table, initial_metadata)
        metadata["last_write"], folders = write_dir, metadata["folders"]
        if partition_by is None:
            folders.setdefault(_UNPARTITIONED, []).append(write_dir)
        else:
            for name in filesystem.list_names(self.spark, output_path):
                column, _, value = name.partition("=")
                if column == partition_by:
                    folders.setdefault(value, []).append(f"{write_dir}/{name}")
        return observation.get["rows"]

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        then_by: Sequence[str] = (),
    ) -> int:
        """Overwrite an entire table. ``df`` may be derived from the table itself."""
        self._state["tables"].pop(table, None)
        return self.append(table, df, partition_by, then_by=then_by)

    def replace_periods(
        self, table: str, df: DataFrame, periods: Iterable[int], gathered: bool = False
    ) -> int:
        """Overwrite the given period partitions with ``df``, leaving the others unchanged."""
        if table in self:
            for period in periods:
                self._state["tables"][table]["folders"].pop(str(period), None)
        return self.append(table, df, PERIOD_COLUMN, gathered)

    def upsert(
        self, table: str, df: DataFrame, outdated: DataFrame, periods: list[int]
    ) -> int:
        """Within the given periods, delete rows whose key is in ``outdated`` and insert ``df``."""
        if table in self:
            unchanged_df = self.read(table, periods).join(
                outdated, outdated.columns, "left_anti"
            )
            df = df.unionByName(unchanged_df)
        return self.replace_periods(table, df, periods)

    def compact(self, table: str, below_bytes: int = COMPACTION_THRESHOLD_BYTES) -> int:
        """Compact the small folders left by appends into one folder per partition."""
        root = f"{self.location}/{table}/"
        folders = self._state["tables"][table]["folders"]

        def is_small(name: str) -> bool:
            return filesystem.size_in_bytes(self.spark, root + name) < below_bytes

        folders_to_compact = []
        for partition, names in folders.items():
            if (
                len(names) > 1
                and len(small_folders := set(filter(is_small, names))) > 1
            ):
                folders[partition] = [
                    name for name in names if name not in small_folders
                ]
                folders_to_compact += small_folders
        if not folders_to_compact:
            return 0
        df = self._read_folders(table, [root + name for name in folders_to_compact])
        if _UNPARTITIONED in folders:
            return self.append(table, df.hint("rebalance"))
        partition_col = folders_to_compact[0].split("/")[1].partition("=")[0]
        return self.append(
            table, df.hint("rebalance", partition_col), partition_col, gathered=True
        )


class Store(Snapshot):
    """The latest committed snapshot at a location, and the entry point for new transactions.

    ``grain`` sets the date partition granularity of a new store. A load rewrites only the affected
    periods. ``"month"`` produces fewer files and suits small fleets and bulk loads.
    """

    def __init__(self, spark: SparkSession, location: str, grain: str = "day") -> None:
        if grain not in GRAINS:
            raise ValueError(f"The grain must be one of {GRAINS}, not {grain!r}")
        initial_state = {"grain": grain, "tables": {}, "properties": {}}
        super().__init__(spark, str(location).rstrip("/"), initial_state)
        self.version = self._last_version()
        if self.version:
            self._state = json.loads(
                filesystem.read_text(spark, self._commit_file(self.version))
            )

    def _commit_file(self, version: int) -> str:
        return f"{self.location}/_commits/{version:010d}.json"

    def _last_version(self) -> int:
        """Find the latest commit version by exponential search, as versions are contiguous."""

        def is_missing(version: int) -> bool:
            path = filesystem.escape_glob(self._commit_file(version))
            return not filesystem.exists(self.spark, path)

        if is_missing(1):
            # Either the store is new or its oldest commits have expired, so fall back to listing.
            names = filesystem.list_names(self.spark, f"{self.location}/_commits")
            return int(
                max(fnmatch.filter(names, "*.json"), default="0").removesuffix(".json")
            )
        upper_bound = 2
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_missing)
            - 1
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Atomically commit all changes made in the block, or discard them if it raises.

        Raises `FileExistsError` if another writer has committed since this store was opened.
        """
        state = deepcopy(self._state)
        version = self.version + 1
        with ExitStack() as exit_stack:
            yield Transaction(self.spark, self.location, state, exit_stack)
        filesystem.publish_text(
            self.spark, self._commit_file(version), json.dumps(state)
        )
        self._state, self.version = state, version

    def unused_folders(self) -> list[str]:
        """List unreferenced write folders, and overwritten partitions of those still referenced.

        A retention job may delete them once no writer or reader of an older snapshot is running.
        """

        def list_matching_paths(folder: str, pattern: str) -> set[str]:
            names = fnmatch.filter(filesystem.list_names(self.spark, folder), pattern)
            return {f"{folder}/{name}" for name in names}

        unreferenced = set()
        for table in self.tables:
            referenced = set(self.folders(table))
            referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
            for write_path in (
                list_matching_paths(f"{self.location}/{table}", _WRITE_PREFIX + "*")
                - referenced
            ):
                unreferenced |= (
                    (list_matching_paths(write_path, "*=*") - referenced)
                    if write_path in referenced_parents
                    else {write_path}
                )
        return sorted(unreferenced)
