"""Versioned Parquet tables with atomic, idempotent writes, used to store the state of resumable jobs.

Each write goes to a new folder and becomes visible only once its commit marker exists in `_commits`.
Nothing is overwritten, so an interrupted job leaves the last committed version readable. A streaming
job uses its batch id as the version and reads its state `before` that version; a retried batch then
writes the same version again, and readers use the latest attempt. Concurrent writers are not supported.
"""

import json
import math
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from outskirts.functions.sql import (
    aggregate,
    create_literal_df,
    with_columns,
    over_clause,
    union_by_name,
)
from outskirts.sources.files import (
    get_folder_size_bytes,
    list_names,
    publish_text,
    read_text,
)

# Once a table has more parts than this, the newest ones are compacted.
MAX_PARTS = 16
# Commit markers are grouped into folders of this many versions, so opening a table does not list its full history.
VERSIONS_PER_FOLDER = 100

ZONE = "_zone"
# A data-skipping filter on the `ZONE` column (see `operators.zones`).
PruningFn = Callable[[DataFrame], DataFrame]
# Parquet skips whole row groups and pages, so keep them small in zoned tables to make pruning effective.
_ZONED_FORMAT = {
    "parquet.block.row.count.limit": "8192",
    "parquet.page.row.count.limit": "256",
}


class _Commit(NamedTuple):
    version: int
    attempt: int
    schema: StructType | None
    parts: list[str]


class _VersionedTable:
    """Base class for versioned tables. If `schema` is given, the table reads as empty until its first write.

    If `zone`, an integer expression over the table's columns, is given, rows are clustered by zone so
    that reads can pass an `only` filter to skip the zones they do not need.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        zone: str | None = None,
    ):
        self.spark, self.path = spark, path
        self._declared = f"{schema}, {ZONE} long" if schema and zone else schema
        self._zone = zone
        self._latest = self._find_commit(math.inf)
        self._previous: _Commit | None = None

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there is none."""
        return self._latest.version

    def folders(self, before: int | None = None) -> list[str]:
        """Return the Parquet folders that make up the table, oldest first."""
        return [f"{self.path}/{part}" for part in self._commit(before).parts]

    def _find_commit(self, before: float) -> _Commit:
        log_dir = f"{self.path}/_commits"
        for folder in sorted(list_names(self.spark, log_dir), reverse=True):
            for marker in sorted(
                list_names(self.spark, f"{log_dir}/{folder}"), reverse=True
            ):
                if marker.endswith(".json") and int(marker.split("-")[0]) < before:
                    version, attempt = map(int, marker.split("-")[:2])
                    metadata = json.loads(
                        read_text(self.spark, f"{log_dir}/{folder}/{marker}")
                    )
                    return _Commit(
                        version,
                        attempt,
                        StructType.fromJson(metadata["schema"]),
                        metadata["parts"],
                    )
        return _Commit(-1, 0, None, [])

    def _commit(self, before: int | None) -> _Commit:
        if before is None or before > self.version:
            return self._latest
        return (
            self._previous
            if before == self.version and self._previous
            else self._find_commit(before)
        )

    def _next(self, version: int | None) -> int:
        if version is not None and version < self.version:
            raise ValueError(
                f"{self.path} is at version {self.version} and cannot take {version}"
            )
        return self.version + 1 if version is None else version

    def _scan(self, folders: Sequence[str], only: PruningFn | None = None) -> DataFrame:
        if not folders:
            if self._declared is None:
                raise FileNotFoundError(f"no complete table at {self.path}")
            return create_literal_df(self.spark, self._declared, [])
        df = self.spark.read.schema(self._latest.schema).parquet(*folders)
        return only(df) if only else df

    def _merged(
        self,
        folders: Sequence[str],
        only: PruningFn | None = None,
        complete: bool = True,
    ) -> DataFrame:
        """Merge consecutive parts into one DataFrame. `complete` means they include the table's oldest part."""
        return self._scan(folders, only)

    def _write(self, rows: DataFrame, version: int, kept: Sequence[str]) -> DataFrame:
        """Commit a version made of the existing `kept` parts plus `rows`, and return the written rows."""
        if self._zone:
            rows = (
                with_columns(rows, **{ZONE: self._zone})
                .hint("rebalance", ZONE)
                .sortWithinPartitions(ZONE)
            )
        attempt = self._latest.attempt + 1 if version == self.version else 0
        part_name = f"{version:09d}-{attempt:04d}-{uuid.uuid4().hex[:8]}"
        rows.write.options(**(_ZONED_FORMAT if self._zone else {})).parquet(
            f"{self.path}/{part_name}"
        )
        marker_path = f"{self.path}/_commits/{version // VERSIONS_PER_FOLDER:09d}/{part_name}.json"
        publish_text(
            self.spark,
            marker_path,
            json.dumps(
                {"schema": rows.schema.jsonValue(), "parts": [*kept, part_name]}
            ),
        )
        if version > self.version:
            self._previous = self._latest
        self._latest = _Commit(version, attempt, rows.schema, [*kept, part_name])
        return self._scan(self.folders()[-1:]).drop(ZONE)

    def _add_part(self, rows: DataFrame, version: int | None) -> DataFrame:
        version = self._next(version)
        written_df = self._write(rows, version, self._commit(version).parts)
        if len(self._latest.parts) > MAX_PARTS:
            self._compact()
        return written_df

    def _compact(self) -> None:
        """Compact the newest parts. To limit write amplification, extend to an older part only if newer ones total its size."""
        sizes = [get_folder_size_bytes(self.spark, folder) for folder in self.folders()]
        start = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        self._write(
            self._merged(self.folders()[start:], complete=start == 0),
            self.version,
            self._latest.parts[:start],
        )


class Table(_VersionedTable):
    """A table that supports overwrite and append."""

    def read(
        self, before: int | None = None, only: PruningFn | None = None
    ) -> DataFrame:
        """Read the current rows, or the snapshot preceding version `before`."""
        return self._scan(self.folders(before), only).drop(ZONE)

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Replace the table's contents with `rows` and return the written rows."""
        return self._write(rows, self._next(version), [])

    def append(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Append `rows` to the table and return the written rows."""
        return self._add_part(rows, version)


class KeyedTable(_VersionedTable):
    """A table that is upserted by key. A key may have several rows, which share a zone and are replaced together."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str | None = None,
        zone: str | None = None,
    ):
        super().__init__(
            spark, path, schema and f"{schema}, _removed boolean, _version long", zone
        )
        self.key = list(key)

    def read(
        self, before: int | None = None, only: PruningFn | None = None
    ) -> DataFrame:
        """Read the current rows, or the snapshot preceding version `before`."""
        return self._merged(self.folders(before), only).drop(
            "_removed", "_version", ZONE
        )

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        clear: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert `rows` by key and return the written rows. Keys that appear only in `clear` are deleted."""
        version = self._next(version)
        changes_df = rows.selectExpr(
            "*", "false AS _removed", f"{version}L AS _version"
        )
        if clear is not None:
            changes_df = union_by_name(
                changes_df,
                clear.selectExpr(
                    *self.key, "true AS _removed", f"{version}L AS _version"
                ),
            )
        return (
            self._add_part(changes_df, version)
            .filter("NOT _removed")
            .drop("_removed", "_version")
        )

    def _merged(
        self,
        folders: Sequence[str],
        only: PruningFn | None = None,
        complete: bool = True,
    ) -> DataFrame:
        df = self._scan(folders[:1], only)
        if len(folders) > 1:
            # The oldest part holds most rows, so it is only anti-joined, with a broadcast if the changes are small.
            changes_df = self._scan(folders[1:], only)
            changed_keys_df = changes_df.selectExpr(
                *(f"{name} AS _changed_{name}" for name in self.key)
            )
            join_condition = expr(
                " AND ".join(f"{name} <=> _changed_{name}" for name in self.key)
            )
            latest_df = with_columns(
                changes_df, _age=f"rank() {over_clause(self.key, '_version DESC')}"
            ).filter("_age = 1")
            df = union_by_name(
                df.join(changed_keys_df, join_condition, "left_anti"),
                latest_df.drop("_age"),
            )
        return df.filter("NOT _removed") if complete else df


class SumTable(_VersionedTable):
    """A table of running totals: every non-key column is summed by key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str | None = None,
        zone: str | None = None,
    ):
        super().__init__(spark, path, schema, zone)
        self.key = list(key)

    def read(
        self, before: int | None = None, only: PruningFn | None = None
    ) -> DataFrame:
        """Read the current totals, or the totals preceding version `before`."""
        return self._merged(self.folders(before), only)

    def increments(
        self, before: int | None = None, only: PruningFn | None = None
    ) -> DataFrame:
        """Read the partial sums, for callers that want to filter before aggregating."""
        return self._scan(self.folders(before), only).drop(ZONE)

    def add(self, increments: DataFrame, version: int | None = None) -> DataFrame:
        """Add `increments` to the totals and return the written rows."""
        return self._add_part(increments, version)

    def _merged(
        self,
        folders: Sequence[str],
        only: PruningFn | None = None,
        complete: bool = True,
    ) -> DataFrame:
        df = self._scan(folders, only).drop(ZONE)
        return aggregate(
            df,
            self.key,
            *(f"sum({name}) AS {name}" for name in df.columns if name not in self.key),
        )
