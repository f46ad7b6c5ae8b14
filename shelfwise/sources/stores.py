"""Incrementally loaded Parquet tables that tolerate interrupted writes.

Each batch is written to its own folder and is committed once Spark writes its _SUCCESS marker.
Committed folders are immutable, so it is safe to read while a batch is being written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources import files
from shelfwise.sources.tables import empty_table


@dataclass(frozen=True)
class _BatchFolderStore:
    spark: SparkSession
    path: str
    schema: str

    def _listed(self) -> list[str]:
        """Return all batch folder names from a single non-recursive listing."""
        paths = files.glob_paths(self.spark, f"{self.path}/load-*")
        return [path.rpartition("/")[2] for path in paths]

    def _is_complete(self, folder: object) -> bool:
        return files.is_complete(self.spark, f"{self.path}/{folder}")

    def _read(self, folders: Iterable[object]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame, folder: object) -> None:
        files.write_parquet(df, f"{self.path}/{folder}")


@dataclass(frozen=True)
class AppendOnlyTable(_BatchFolderStore):
    """An append-only table deduplicated on an integer `key`, keeping the first write per key.

    Each folder name encodes its key range. An append scans only folders that overlap the incoming
    range, so with increasing keys its cost does not grow with the table.
    """

    key: str

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return any(map(self._is_complete, self._listed()))

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._read(filter(self._is_complete, self._listed()))

    def append(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Append one row per new key, first applying `transform` to those rows if given."""
        min_key, max_key = df.agg(F.min(self.key), F.max(self.key)).first()
        if min_key is None:
            return

        def should_scan(folder: str) -> bool:
            bounds = list(map(int, folder.split("_")[1:]))
            return (
                bool(bounds)
                and bounds[0] <= max_key
                and min_key <= bounds[1]
                and self._is_complete(folder)
            )

        existing_df = self._read(filter(should_scan, self._listed()))
        new_df = df.dropDuplicates([self.key]).join(existing_df, self.key, "left_anti")
        folder = f"load-{uuid.uuid4().hex}_{min_key}_{max_key}"
        self._write(transform(new_df) if transform else new_df, folder)


class _BatchRange(NamedTuple):
    """A folder containing batches `first` through `last`, at compaction level `tier`."""

    last: int
    first: int
    tier: int

    def __str__(self) -> str:
        return f"load-{self.last:012d}-{self.first:012d}-{self.tier}"


@dataclass(frozen=True)
class UpsertTable(_BatchFolderStore):
    """A single-writer, merge-on-read table with tiered compaction.

    `combine` reduces rows to their merged state, and must give the same result when part of its
    input is already combined. Each batch writes only its own rows. Every `merge_every` folders in
    a tier are compacted into one folder in the next tier, so both read and write amplification
    grow logarithmically with the number of batches.
    """

    combine: Callable[[DataFrame], DataFrame]
    merge_every: int = 16

    def __post_init__(self) -> None:
        if self.merge_every < 2:
            raise ValueError("merge_every must be at least 2")

    def read(self) -> DataFrame:
        """Read the current merged state of the table."""
        return self.combine(self._read(self._live()))

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch, skipping an already committed `batch_id` so replays are idempotent."""
        active = self._live()
        first_id = active[0].last + 1 if active else 0
        if batch_id is None:
            batch_id = first_id
        if batch_id < first_id:
            return
        tier, num_to_merge = 0, self.merge_every - 1
        while [folder.tier for folder in active[:num_to_merge]] == [
            tier
        ] * num_to_merge:
            df = df.unionByName(self._read(active[:num_to_merge]))
            first_id, active, tier = (
                active[num_to_merge - 1].first,
                active[num_to_merge:],
                tier + 1,
            )
        self._write(self.combine(df), _BatchRange(batch_id, first_id, tier))

    def superseded_folders(self) -> list[str]:
        """Return the folders replaced by compaction, for a retention policy to expire."""
        active = self._live()
        older = (
            folder
            for folder in self._folders()
            if active and folder.last < active[0].last
        )
        return [f"{self.path}/{folder}" for folder in older if folder not in active]

    def _folders(self) -> list[_BatchRange]:
        return [_BatchRange(*map(int, name.split("-")[1:])) for name in self._listed()]

    def _live(self) -> list[_BatchRange]:
        """Return the committed folders that cover each batch exactly once, newest first."""
        active: list[_BatchRange] = []
        for folder in reversed(self._folders()):
            if (not active or folder.last < active[-1].first) and self._is_complete(
                folder
            ):
                active.append(folder)
        return active
