"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before writing the new ones, so a failed job would destroy the snapshot it
was meant to refresh. Here every write goes to a new folder and is committed by a small versioned manifest listing the
table's folders. An interrupted job leaves the previous version readable. Concurrent writers are not supported.

After each commit, a process deletes its own folders and manifests that have been superseded for longer than the
retention period, which protects active readers. It never deletes data written by another run; use ``unused_folders``
to list that data for cleanup.
"""

import json
import math
import time
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year

from hourwatt.functions.clock import year_month
from hourwatt.operators.groups import broadcast_if_small
from hourwatt.session import materialize, create_local_df
from hourwatt.sources import storage

RETENTION_SETTING = "spark.hourwatt.retentionSeconds"

_DEFAULT_RETENTION_SECONDS = 3 * 3600
_WRITE_COLUMN = "write"
_PERIOD_COLUMN = "period"
_COMPACTION_THRESHOLD = 200

# Per table, maps each path created by this process to the time it was superseded (infinity while still in use).
_created: defaultdict[str, dict[str, float]] = defaultdict(dict)


@dataclass(frozen=True)
class Manifest:
    """One table version. ``batch`` is the last committed micro-batch ID, and ``notes`` is writer-defined metadata."""

    version: int = 0
    schema: str = ""
    folders: Sequence[str] = ()
    batch: int = -1
    notes: dict = field(default_factory=dict)


class Table:
    """A versioned Parquet table stored at ``path``.

    With ``keys``, which must be non-null, rows from a later write supersede all earlier rows with the same keys
    (merge-on-read), so an upsert writes only changed rows. With ``filed_by``, rows are partitioned by the *period* of
    their ``ts`` (the year, or the month as ``YYYYMM``), which enables partition pruning. Each key must then stay in a
    single partition.

    Writes with a streaming ``batch_id`` are idempotent: they are skipped if that batch is already committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        filed_by: Literal["year", "month"] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.filed_by = filed_by

    def manifest(self) -> Manifest:
        """Return the current manifest. Its version is 0 before the first write."""
        names = [
            name
            for name in storage.list_dir(self.spark, f"{self.path}/versions")
            if name.endswith(".json")
        ]
        if not names:
            return Manifest()
        return Manifest(
            **json.loads(
                storage.read_text(self.spark, f"{self.path}/versions/{names[-1]}")
            )
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.manifest().version > 0

    def has_applied(self, batch_id: int | None) -> bool:
        """Return whether the given micro-batch has already been committed."""
        return batch_id is not None and batch_id <= self.manifest().batch

    def read(
        self,
        periods: Collection[int] | None = None,
        scan_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to ``periods``. Later writes don't affect the result.

        ``scan_filter`` is applied before superseded rows are removed. It must keep or drop all rows of a key together.
        """
        return self._read(self.manifest(), periods, scan_filter)

    def parquet_paths(self) -> list[str]:
        """Return paths containing exactly the current rows, for any Parquet reader. After upserts, ``compact`` first."""
        folders = self.manifest().folders
        if self.keys and len(folders) > len(set(map(_parse_period, folders))):
            raise ValueError(
                f"the files of {self.path} may hold replaced rows; compact it first"
            )
        return [f"{self.path}/data/{folder}" for folder in folders]

    def last_written(self) -> DataFrame:
        """Return the rows inserted or updated by the latest write."""
        manifest = self.manifest()
        folders = [
            folder
            for folder in manifest.folders
            if _parse_write_id(folder) == manifest.version
        ]
        return self._scan(manifest, folders).drop(_WRITE_COLUMN)

    def last_replaced(self) -> DataFrame:
        """Return the previous versions of the rows updated by the latest upsert."""
        manifest = self.manifest()
        earlier_folders = [
            folder
            for folder in manifest.folders
            if _parse_write_id(folder) < manifest.version
        ]
        return self._matching(
            replace(manifest, folders=earlier_folders), self.last_written()
        )

    def periods(self) -> set[int]:
        """Return the periods that contain rows."""
        return {_parse_period(folder) for folder in self.manifest().folders}

    def count_by_period(self, df: DataFrame) -> dict[int, int]:
        """Count the rows of ``df`` per period, to choose which partitions to ``read``.

        The collected result is bounded by the number of calendar periods.
        """
        return dict(df.groupBy(self._period().alias(_PERIOD_COLUMN)).count().collect())

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``df``, which should be materialized."""
        return self._matching(self.manifest(), df)

    def append(
        self, df: DataFrame, batch_id: int | None = None, notes: dict | None = None
    ) -> None:
        """Append ``df``, with ``notes`` if given. In a keyed table, new rows replace those with matching keys."""
        if self.has_applied(batch_id):
            return
        for period, n_writes in Counter(
            map(_parse_period, self.manifest().folders)
        ).items():
            if self.keys and n_writes >= _COMPACTION_THRESHOLD:
                self.compact(period)
        self._commit(df, lambda folder: True, batch_id, notes)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write the new or changed rows of ``df``, which must have one row per key."""
        self.merge(df, None, batch_id)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame] | None,
        batch_id: int | None = None,
    ) -> None:
        """Apply ``merge_fn`` to the union of ``df`` and the stored rows with matching keys, and upsert the result."""
        if self.has_applied(batch_id):
            return
        if self.exists():
            df = materialize(df)
            existing_df = self.matching(df).select(*df.columns)
            merged_df = (
                merge_fn(df.unionByName(existing_df)).select(*df.columns)
                if merge_fn
                else df
            )
            df = merged_df.subtract(existing_df)
        self.append(df, batch_id)

    def overwrite(
        self, df: DataFrame, batch_id: int | None = None, notes: dict | None = None
    ) -> None:
        """Replace the whole table."""
        if not self.has_applied(batch_id):
            self._commit(df, lambda folder: False, batch_id, notes)

    def replace_period(self, period: int, df: DataFrame) -> None:
        """Overwrite one partition with the rows of ``df`` in that period. Other partitions' files are unchanged."""
        self._commit(
            df.filter(self._period() == period),
            lambda folder: _parse_period(folder) != period,
        )

    def compact(self, period: int | None = None) -> None:
        """Rewrite the table or one partition in a single write, so reads no longer merge many small writes.

        Keyed tables automatically compact any partition that has accumulated many writes.
        """
        if period is None:
            self.overwrite(self.read())
        else:
            self.replace_period(period, self.read([period]))

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the current version. They can be deleted once no running job uses them."""
        referenced = {folder.split("/")[0] for folder in self.manifest().folders}
        data_dir = f"{self.path}/data"
        return [
            f"{data_dir}/{name}"
            for name in storage.list_dir(self.spark, data_dir)
            if name not in referenced
        ]

    def _period(self) -> Column:
        if self.filed_by is None:
            return lit(0)
        return year("ts") if self.filed_by == "year" else year_month("ts")

    def _read(
        self,
        manifest: Manifest,
        periods: Collection[int] | None,
        scan_filter: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        folders = [
            folder
            for folder in manifest.folders
            if periods is None or _parse_period(folder) in periods
        ]
        df = scan_filter(self._scan(manifest, folders))
        base_folders = {_parse_period(folder): folder for folder in reversed(folders)}
        delta_folders = [
            folder
            for folder in folders
            if folder != base_folders[_parse_period(folder)]
        ]
        if self.keys and delta_folders:
            latest_writes = (
                scan_filter(self._scan(manifest, delta_folders))
                .groupBy(*self.keys)
                .agg(F.max(_WRITE_COLUMN).alias(_WRITE_COLUMN))
            )
            key_conditions = [
                col(f"old.{key}") == col(f"new.{key}") for key in self.keys
            ]
            is_older = col(f"old.{_WRITE_COLUMN}") < col(f"new.{_WRITE_COLUMN}")
            df = df.alias("old").join(
                latest_writes.alias("new"), [*key_conditions, is_older], "left_anti"
            )
        return df.drop(_WRITE_COLUMN)

    def _matching(self, manifest: Manifest, df: DataFrame) -> DataFrame:
        period_counts = self.count_by_period(df)
        keys_df = broadcast_if_small(df.select(*self.keys), sum(period_counts.values()))
        return self._read(
            manifest,
            period_counts,
            lambda existing_df: existing_df.join(keys_df, self.keys, "left_semi"),
        )

    def _scan(self, manifest: Manifest, folders: Sequence[str]) -> DataFrame:
        if not manifest.version:
            raise FileNotFoundError(f"no table at {self.path}")
        schema = f"{manifest.schema}, {_WRITE_COLUMN} string"
        if not folders:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(
            *(f"{self.path}/data/{folder}" for folder in folders)
        ).drop(_PERIOD_COLUMN)

    def _commit(
        self,
        df: DataFrame,
        should_retain: Callable[[str], bool],
        batch_id: int | None = None,
        notes: dict | None = None,
    ) -> None:
        previous = self.manifest()
        retained_folders = [
            folder for folder in previous.folders if should_retain(folder)
        ]
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
        if retained_folders and sorted(schema.split(", ")) != sorted(
            previous.schema.split(", ")
        ):
            raise ValueError(f"{self.path} holds ({previous.schema}), not ({schema})")
        version = previous.version + 1
        folder = f"{_WRITE_COLUMN}={version:010d}-{uuid.uuid4().hex}"
        manifest_file = f"versions/{version:010d}.json"
        _created[self.path][f"data/{folder}"] = math.inf
        new_folders = self._write(df, folder)
        manifest = Manifest(
            version,
            previous.schema if retained_folders else schema,
            retained_folders + new_folders,
            previous.batch if batch_id is None else batch_id,
            previous.notes if notes is None else notes,
        )
        storage.publish_text(
            self.spark, f"{self.path}/{manifest_file}", json.dumps(asdict(manifest))
        )
        _created[self.path] |= dict.fromkeys(
            [manifest_file, *(f"data/{part}" for part in new_folders)], math.inf
        )
        referenced_paths = {
            f"data/{name}"
            for part in manifest.folders
            for name in (part, part.split("/")[0])
        }
        self._expire(referenced_paths | {manifest_file})

    def _expire(self, referenced_paths: Collection[str]) -> None:
        superseded_at = _created[self.path]
        now = time.monotonic()
        retention = float(
            self.spark.conf.get(RETENTION_SETTING, None) or _DEFAULT_RETENTION_SECONDS
        )
        for name in superseded_at.keys() - referenced_paths:
            superseded_at[name] = min(superseded_at[name], now)
            if now - superseded_at[name] >= retention:
                storage.remove(self.spark, f"{self.path}/{name}")
                del superseded_at[name]

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        target = f"{self.path}/data/{folder}"
        if self.filed_by is None:
            df.write.parquet(target)
            return [folder]
        df = df.withColumn(_PERIOD_COLUMN, self._period())
        if self.filed_by == "month":
            # Rebalance so that each task doesn't write a small file to each of many monthly partitions.
            df = df.hint("rebalance", _PERIOD_COLUMN)
        df.write.partitionBy(_PERIOD_COLUMN).parquet(target)
        return [
            f"{folder}/{name}"
            for name in storage.list_dir(self.spark, target)
            if name.startswith(_PERIOD_COLUMN)
        ]


def _parse_write_id(folder: str) -> int:
    return int(folder.removeprefix(f"{_WRITE_COLUMN}=").split("-")[0])


def _parse_period(folder: str) -> int:
    return int(folder.partition(f"/{_PERIOD_COLUMN}=")[2] or 0)
