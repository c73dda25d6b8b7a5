"""Parquet or JSON tables with idempotent writes, keyed by batch name.

Each batch is written to a new directory under ``<location>/data`` and is committed once the table's manifest lists it
(see ``versions``). Writes are therefore atomic, even on object stores that cannot rename directories, and retries are
detected by batch name. A rewrite replaces directories in the manifest but leaves the old files for active readers.

Only one job may append to a table at a time. Another job may rewrite or compact it concurrently.
"""

import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillvoice.schemas import build_schema, string_schema
from tillvoice.sources import catalog
from tillvoice.sources.files import Folder, list_input_files
from tillvoice.sources.versions import Part, Version

# Low bits of a generated ID reserved for the partition ID, so tasks can assign IDs without coordination.
TASK_BITS = 20
# Streams compact this many similar-sized batches, so a row is rewritten once each time the table grows by this factor.
FOLD_COUNT = 8
# Batches of at least this size are excluded from compaction.
COMPACTED_PART_BYTES = 8 << 30
_EMPTY_PARTITION = "write=none"
_COMMIT_LOCK = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Raised when a write conflicts with another job's commit. None of the failed write is committed."""


def new_batch_name() -> str:
    """Generate a unique name for a batch that is not a retry."""
    return uuid.uuid4().hex


def validate_batch_name(batch: str) -> str:
    """Return the batch name, raising ``ValueError`` if it is not safe to use in paths and SQL."""
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch):
        raise ValueError(
            f"a batch name takes only letters, digits, '_', '.' and '-': {batch!r}"
        )
    return batch


def _add_row_id(df: DataFrame, id_col: str, start_id: int) -> DataFrame:
    """Add an ID that is unique within the write, built from the row index and partition ID and offset by ``start_id``.

    ``monotonically_increasing_id`` alone would consume 2**33 IDs per task and overflow in a long-running stream.
    Partitions are coalesced if there are more than ``TASK_BITS`` can represent.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    row_id = F.shiftleft(row_index, TASK_BITS) + F.spark_partition_id() + start_id
    return df.coalesce(1 << TASK_BITS).withColumn(id_col, row_id)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns and cast them to its types, filling missing columns with null."""
    quoted_cols = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_cols.get(col.name, 'NULL')} AS {col.dataType.simpleString()}) `{col.name}`"
            for col in schema
        )
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A versioned table with a declared schema. Columns missing from a batch or an older file are null.

    ``partitions`` maps partition columns to string expressions, and ``sort_by`` sets the sort order within files.
    ``identity`` names an ID column that is generated on append, continuing after the existing IDs.
    Writes do not shuffle unless ``gather`` is set, which rebalances rows by the partition columns. Use it when
    batches span many partitions; a large partition is still split across several tasks.
    """

    spark: SparkSession
    location: str
    schema: StructType
    partitions: dict[str, Column] = field(default_factory=dict)
    sort_by: Sequence[str] = ()
    identity: str | None = None
    file_format: str = "parquet"
    gather: bool = False

    def version(self, number: int | None = None) -> Version:
        """Load a version of the table's manifest, defaulting to the latest."""
        return Version.load(self._root(), number)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current snapshot. ``predicate`` may reference partition columns to enable partition pruning."""
        df = self._scan(self.version().parts)
        return (df if predicate is None else df.filter(predicate)).drop(
            *self.partitions
        )

    def read_around(self, batch: str) -> tuple[DataFrame, DataFrame]:
        """Return the rows before a batch and the remaining rows. If it is not active, all rows count as before it."""
        parts = self.version().parts
        split = next(
            (index for index, part in enumerate(parts) if part.batch == batch),
            len(parts),
        )
        return self._scan(parts[:split]).drop(*self.partitions), self._scan(
            parts[split:]
        ).drop(*self.partitions)

    def read_batch(self, batch: str) -> DataFrame:
        """Read an active batch, including its partition columns."""
        return self._scan(self._parts_of(batch))

    def difference(
        self, from_version: int, to_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows in directories removed between two versions, and the rows in directories added."""
        old, new = (
            set(self.version(number).parts) for number in (from_version, to_version)
        )
        before, after = (
            {leaf for part in parts for leaf in self._pieces(part)}
            for parts in (old - new, new - old)
        )
        return self._scan(before - after).drop(*self.partitions), self._scan(
            after - before
        ).drop(*self.partitions)

    def holds(self, batch: str) -> bool:
        """Return whether the batch was ever committed, even if it has since been rewritten."""
        return (
            bool(self._parts_of(validate_batch_name(batch)))
            or self._superseded(batch).exists()
        )

    def batch_count(self) -> int:
        """Return the number of active batches."""
        return len({part.batch for part in self.version().parts})

    def batch_location(self, batch: str) -> str:
        """Return the URI of an active batch's directory."""
        return self._data(self._parts_of(batch)[0].path.partition("/")[0]).uri()

    def last_id(self) -> int:
        """Return the highest identity value ever stored, or 0 if there is none."""
        return self.version().last_id or 0

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct values of the first partition expression in ``df``."""
        return [
            row[0]
            for row in df.select(next(iter(self.partitions.values())))
            .distinct()
            .collect()
        ]

    def current_location(self) -> str:
        """Return a glob of the current snapshot's directories, usable by any Parquet or JSON reader."""
        return f"{self._data('').uri()}/{{{','.join(part.path for part in self.version().parts) or _EMPTY_PARTITION}}}"

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self.version().number >= 0

    def existing(self) -> "Table":
        """Return this table, raising ``FileNotFoundError`` if it is missing instead of treating it as empty."""
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.location}")
        return self

    def list_as(self, name: str) -> None:
        """Register the table in the Spark catalog, creating it if needed. Later writes update the catalog entry."""
        self._data(_EMPTY_PARTITION).create()
        catalog.register_table(
            self.spark,
            name,
            self._root().uri(),
            self.schema,
            self.file_format,
            self.current_location(),
        )
        if name not in self.version().names:
            self._commit(lambda current: replace(current, names=(*current.names, name)))
        self._update_catalog()

    def adopt(self, df: DataFrame) -> None:
        """Bootstrap the table from existing rows, preserving their IDs. No-op if the table was ever populated."""
        if not self.batch_count():
            self.append(df, "adopted")

    def append(self, df: DataFrame, batch: str) -> None:
        """Append rows, unless the batch is already committed."""
        if not self.holds(batch):
            if self.identity in df.columns and self.batch_count():
                raise ValueError(
                    f"{self.location} numbers new rows itself; drop the column {self.identity}"
                )
            self._store(df, batch)
        self._update_catalog()

    def append_and_fold(self, df: DataFrame, batch: str) -> None:
        """Append a micro-batch and compact as needed, so a stream's small files do not slow down reads."""
        self.append(df, batch)
        self.fold()

    def replace(self, df: DataFrame, batch: str) -> None:
        """Overwrite the table's current rows, unless the batch is already committed."""
        self.rewrite(lambda _: df, batch)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        batch: str,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Replace the stored rows with the result of ``transform``, unless the batch is already committed.

        If ``partitions`` is given, only those partitions are transformed and replaced; the others keep their files.
        Concurrently appended batches are preserved.
        """
        if not self.holds(batch):
            removed = selected = self.version().parts
            retained = []
            if partitions is not None:
                leaves = {part: self._pieces(part) for part in removed}
                selected = {
                    p
                    for parts in leaves.values()
                    for p in parts
                    if p.path.rpartition("=")[2] in partitions
                }
                removed = [
                    part for part in removed if not selected.isdisjoint(leaves[part])
                ]
                retained = [
                    leaf
                    for part in removed
                    for leaf in leaves[part]
                    if leaf not in selected
                ]
            self._store(
                transform(self._scan(selected).drop(*self.partitions)),
                batch,
                removed,
                retained,
            )
        self._update_catalog()

    def fold(self, reduce_fn: Callable[[DataFrame], DataFrame] = lambda df: df) -> None:
        """Run size-tiered compaction: merge each tier of at least ``FOLD_COUNT`` batches, applying ``reduce_fn``."""
        tiers = defaultdict(list)
        for parts, size in self._unsettled():
            tiers[size.bit_length() // (FOLD_COUNT.bit_length() - 1)].append(parts)
        for batches in tiers.values():
            if len(batches) >= FOLD_COUNT:
                with suppress(ConcurrentWriteError):
                    self._merge(
                        [part for parts in batches for part in parts], reduce_fn
                    )

    def compact(self) -> tuple[int, int]:
        """Compact all batches under ``COMPACTED_PART_BYTES`` and return the counts of files replaced and written.

        If a stream compacts some of the batches first, retry with the remaining ones.
        """
        parts = [part for batch_parts, _ in self._unsettled() for part in batch_parts]
        while len({part.batch for part in parts}) > 1:
            with suppress(ConcurrentWriteError):
                merged = self._merge(parts, lambda df: df)
                return (
                    list_input_files(self._scan(parts)).count(),
                    list_input_files(self._scan([merged])).count(),
                )
            parts = [part for part in self.version().parts if part in parts]
        return 0, 0

    def _merge(
        self, parts: Sequence[Part], reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> Part:
        df = reduce_fn(self._scan(parts).drop(*self.partitions))
        merged = replace(self, gather=True)._store(df, new_batch_name(), parts)
        self._update_catalog()
        return merged

    def _store(
        self,
        df: DataFrame,
        batch: str,
        removed: Sequence[Part] = (),
        retained: Sequence[Part] = (),
    ) -> Part:
        """Write a new part, then commit it along with the ``retained`` parts in place of the ``removed`` parts."""
        base_id = (
            self.last_id()
            if self.identity and self.identity not in df.columns
            else None
        )
        path = f"write=w{uuid.uuid4().hex[:15]}"
        self._write(df, self._data(path), base_id)
        part = Part(path, batch, self._data(path).size())
        has_new_ids = self.identity and (base_id is not None or not removed)
        max_id = (
            self._scan([part]).agg(F.max(self.identity)).first()[0]
            if has_new_ids
            else None
        )

        def update_manifest(current: Version) -> Version:
            id_conflict = base_id not in (None, current.last_id or 0)
            if (
                id_conflict
                or not set(removed) <= set(current.parts)
                or any(p.batch == batch for p in current.parts)
            ):
                raise ConcurrentWriteError(
                    f"another job wrote to {self.location} at the same time; run this one again"
                )
            for marker in map(self._superseded, {p.batch for p in removed}):
                if not marker.exists():
                    marker.write_bytes(b"")
            remaining = [p for p in current.parts if p not in removed]
            index = min(map(current.parts.index, removed), default=len(remaining))
            last_id = max(
                (value for value in (max_id, current.last_id) if value is not None),
                default=None,
            )
            return replace(
                current,
                parts=(*remaining[:index], *retained, part, *remaining[index:]),
                last_id=last_id,
            )

        self._commit(update_manifest)
        return part

    def _commit(self, update: Callable[[Version], Version]) -> None:
        """Commit the next version with optimistic concurrency, retrying if another job takes its number first."""
        while True:
            with _COMMIT_LOCK, suppress(FileExistsError):
                current = self.version()
                return replace(update(current), number=current.number + 1).save(
                    self._root()
                )

    def _write(self, df: DataFrame, folder: Folder, base_id: int | None) -> None:
        if self.partitions:
            df = df.withColumns(self.partitions)
        if self.gather:
            df = df.hint("rebalance", *self.partitions)
        if base_id is not None:
            # Assign IDs after the last shuffle, so a retried task can only replace its own IDs.
            df = _add_row_id(df, self.identity, base_id + 1)
        df = conform_to_schema(
            df, build_schema(self.schema, string_schema(*self.partitions))
        )
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partitions, *self.sort_by)
        df.write.format(self.file_format).partitionBy(*self.partitions).save(
            folder.location
        )

    def _scan(self, parts: Collection[Part]) -> DataFrame:
        schema = build_schema(self.schema, string_schema(*self.partitions))
        if not parts:
            return conform_to_schema(self.spark.range(0), schema).filter("false")
        base_path = f"{self.location}/data"
        paths = sorted(f"{base_path}/{part.path}" for part in parts)
        return self.spark.read.load(
            paths, self.file_format, schema, basePath=base_path
        ).drop("write")

    def _update_catalog(self) -> None:
        with _COMMIT_LOCK:
            for name in self.version().names:
                catalog.update_table_location(
                    self.spark, name, self._root().uri(), self.current_location()
                )

    def _pieces(self, part: Part) -> list[Part]:
        """Split a part into one part per partition directory."""
        if "/" in part.path or not self.partitions:
            return [part]
        paths = [f"{part.path}/{name}" for name in self._data(part.path).folder_names()]
        return [Part(path, part.batch, self._data(path).size()) for path in paths]

    def _parts_of(self, batch: str) -> list[Part]:
        return [part for part in self.version().parts if part.batch == batch]

    def _unsettled(self) -> list[tuple[list[Part], int]]:
        """Return the parts and total size of each batch eligible for compaction."""
        parts_by_batch = defaultdict(list)
        for part in self.version().parts:
            parts_by_batch[part.batch].append(part)
        batch_sizes = (
            (parts, sum(part.size for part in parts))
            for parts in parts_by_batch.values()
        )
        return [
            (parts, size) for parts, size in batch_sizes if size < COMPACTED_PART_BYTES
        ]

    def _root(self) -> Folder:
        return Folder(self.spark, self.location)

    def _data(self, path: str) -> Folder:
        return self._root() / f"data/{path}"

    def _superseded(self, batch: str) -> Folder:
        return self._root() / f"_superseded/batch-{batch}"
