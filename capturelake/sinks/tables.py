"""Versioned Parquet tables with atomic writes: readers never see a partial write.

Each write goes to a new ``version=<number>-<mode>-<tag>`` subdirectory of ordinary Spark output and is committed once
Spark writes its ``_SUCCESS`` marker. Nothing is overwritten or deleted, so a job can read the table it replaces, and an
interrupted job leaves only an uncommitted directory that readers ignore. Concurrent writers are not supported.

Appended versions are compacted as they accumulate, so a read touches only a few directories regardless of the number
of writes, and each row is rewritten only a few times.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from capturelake import storage

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Write modes, which determine how a version affects earlier versions.
_REPLACE = "replace"
_REPLACE_PARTITIONS = "partitions"
_APPEND = "append"
# Mode prefix of a compacted version, followed by the number of the first version it covers.
_COMPACTION_MARKER = "since"
_MOST_APPENDS = 24


@dataclass(frozen=True)
class Table:
    """A table at ``location``, optionally partitioned by the string column ``partition``.

    A write with a ``tag`` is skipped if the last committed write has the same tag, making a replayed step idempotent.
    """

    spark: SparkSession
    location: str
    schema: StructType | str
    partition: str | None = None

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        self._write(df, _REPLACE, tag)

    def replace_partitions(self, df: DataFrame, tag: str | None = None) -> None:
        """Overwrite the partitions present in ``df`` and leave the others unchanged."""
        self._write(df, _REPLACE_PARTITIONS, tag)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        if not self.was_last_written_as(tag):
            self._gather_appends()
            self._write(df, _APPEND, tag)

    def was_last_written_as(self, tag: str | None) -> bool:
        return (
            tag in map(_parse_version_tag, self.live_versions()[:1]) if tag else False
        )

    def last_tag(self) -> str:
        return _parse_version_tag(self._required_versions()[0])

    def exists(self) -> bool:
        return bool(self.live_versions())

    def was_started(self) -> bool:
        """Return whether any version directory exists, committed or not."""
        return bool(self._started_versions())

    def is_divided_by(self, column: str) -> bool:
        paths = (f"{self.location}/{version}" for version in self.live_versions())
        return any(
            storage.list_child_names(self.spark, path, f"{column}=*") for path in paths
        )

    def live_versions(self) -> list[str]:
        """Return the version directories in the current snapshot, newest first. All others can be deleted."""
        live = []
        for version in reversed(self._started_versions()):
            if (
                not live
                or _parse_version_number(version) < _parse_start_version(live[-1])
            ) and self._is_complete(version):
                live.append(version)
                if _parse_version_mode(version) == _REPLACE:
                    break
        return live

    def delivered_versions(self, complete: bool) -> list[str]:
        """Return the versions the table's rows were originally written to, so a stream does not read duplicates.

        The originals may have been deleted after compaction, which raises an error if ``complete`` is true.
        """
        start_numbers = set(map(_parse_start_version, self.live_versions()))
        candidates = [
            version
            for version in self._started_versions()
            if start_numbers and _parse_version_number(version) >= min(start_numbers)
        ]
        original_versions = [
            version
            for version in candidates
            if _parse_start_version(version) == _parse_version_number(version)
        ]
        if complete and not start_numbers <= set(
            map(_parse_version_number, original_versions)
        ):
            raise FileNotFoundError(
                f"Early writes to {self.location} were cleared away; stream from a copy of it"
            )
        return list(filter(self._is_complete, original_versions))

    def read(self) -> DataFrame:
        return self._read(self._required_versions())

    def read_or_empty(self) -> DataFrame:
        return (
            self.read()
            if self.exists()
            else self.spark.createDataFrame([], self.schema).limit(0)
        )

    def _required_versions(self) -> list[str]:
        if not (versions := self.live_versions()):
            raise FileNotFoundError(f"No complete write to {self.location} was found")
        return versions

    def _read(self, versions: list[str]) -> DataFrame:
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        df = reader.parquet(*self._data_folders(versions)).selectExpr(*schema.names)
        # Spark writes empty partition values to the default partition, which is read back as null.
        return df.fillna("", self.partition) if self.partition else df

    def _is_complete(self, version: str) -> bool:
        return storage.exists(self.spark, f"{self.location}/{version}/_SUCCESS")

    def _gather_appends(self) -> None:
        """Compact the newest appends, stopping before one that covers more writes than all newer ones combined."""
        appends = list(
            takewhile(
                lambda version: _parse_version_mode(version).startswith(
                    (_APPEND, _COMPACTION_MARKER)
                ),
                self.live_versions(),
            )
        )
        if len(appends) < _MOST_APPENDS:
            return
        write_counts = [
            _parse_version_number(version) - _parse_start_version(version) + 1
            for version in appends
        ]
        num_to_compact = next(
            (
                i
                for i in range(4, len(appends))
                if write_counts[i] > sum(write_counts[:i])
            ),
            len(appends),
        )
        df = self._read(appends[:num_to_compact])
        self._save(
            df,
            f"{_COMPACTION_MARKER}{_parse_start_version(appends[num_to_compact - 1])}",
            _parse_version_tag(appends[0]),
        )

    def _started_versions(self) -> list[str]:
        return storage.list_child_names(self.spark, self.location, "version=[0-9]*-*-*")

    def _data_folders(self, versions: list[str]) -> list[str]:
        if all(
            _parse_version_mode(version) != _REPLACE_PARTITIONS for version in versions
        ):
            return [f"{self.location}/{version}" for version in versions]
        paths, replaced_partitions = [], set()
        for version in versions:
            partitions = storage.list_child_names(
                self.spark, f"{self.location}/{version}", "*=*"
            )
            paths += [
                f"{self.location}/{version}/{name}"
                for name in partitions
                if name not in replaced_partitions
            ]
            if _parse_version_mode(version) == _REPLACE_PARTITIONS:
                replaced_partitions.update(partitions)
        return paths

    def _write(self, df: DataFrame, mode: str, tag: str | None) -> None:
        if not self.was_last_written_as(tag):
            self._save(df, mode, tag or "run")

    def _save(self, df: DataFrame, mode: str, tag: str) -> None:
        version_number = 1 + max(
            map(_parse_version_number, self._started_versions()), default=0
        )
        self._store(
            df, f"{self.location}/version={version_number:010}-{mode}-{tag}", tag
        )

    def _store(self, df: DataFrame, path: str, tag: str) -> None:
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            path, partitionBy=self.partition
        )


def _parse_version_number(version: str) -> int:
    return int(version.removeprefix("version=").split("-")[0])


def _parse_version_mode(version: str) -> str:
    return version.split("-")[1]


def _parse_version_tag(version: str) -> str:
    return version.split("-", 2)[2]


def _parse_start_version(version: str) -> int:
    """Return the first version number a compacted version covers, or the version's own number otherwise."""
    mode = _parse_version_mode(version)
    return (
        int(mode.removeprefix(_COMPACTION_MARKER))
        if mode.startswith(_COMPACTION_MARKER)
        else _parse_version_number(version)
    )


def overwrite_table(
    df: DataFrame, location: str, partition: str | None = None
) -> DataFrame:
    """Overwrite the table at ``location`` with ``df`` and return its new contents."""
    table = Table(df.sparkSession, location, df.schema, partition)
    table.replace(df)
    return table.read()


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table, where ``merge`` reduces any set of rows to one row per key.

    Upserts are appended and merged with existing rows at read time, so their cost depends only on the incoming rows.
    Once ``compact_after`` writes have accumulated, the next upsert compacts the table.
    """

    table: Table
    merge: Callable[[DataFrame], DataFrame]
    compact_after: int = 16

    def upsert(self, updates_df: DataFrame, tag: str | None = None) -> None:
        num_versions = len(self.table.live_versions())
        if num_versions < self.compact_after:
            self.table.append(self.merge(updates_df), tag)
        else:
            self.table.replace(
                self.merge(self.table.read().unionByName(updates_df)), tag
            )

    def read(self) -> DataFrame:
        df = self.table.read_or_empty()
        return self.merge(df) if len(self.table.live_versions()) > 1 else df
