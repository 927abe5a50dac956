"""A crash-safe, merge-on-read Parquet table that supports upserts and deletes.

Each write appends a versioned folder of changed rows, so its cost scales with the size of the
change rather than the table. A folder is visible only once Spark has marked it complete, and
rewriting a committed version is a no-op, which makes micro-batch replays idempotent. Reads keep the
latest row per key. After small changes, this shuffles only the changed keys; after large ones,
little more than the rows whose key was written more than once.

The current rows are periodically compacted into a snapshot, after which older folders are needed
only for time travel. A table supports one writer at a time.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    expr,
    get,
    lead,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from weekahead.operators.joins import fits_broadcast
from weekahead.operators.rows import get_changed_rows
from weekahead.sources.storage import (
    join_path,
    is_complete,
    list_names,
    materialize,
    get_size_bytes,
    write_folder,
)

VERSION = "row_version"
_DELETED = "row_deleted"
_BUCKET = "bucket_of_"
_CHANGES = "changes"
_SNAPSHOT = "snapshot"

# Changes up to this fraction of the base size are worth deduplicating separately from the base.
_SMALL_CHANGE = 0.25

# Up to this size, a full shuffle is faster than finding overlapping key ranges between folders.
SMALL_TABLE_BYTES = 16 << 20

# Maximum 64-bit words in the bitmap of rewritten keys. Hash collisions only shuffle extra rows.
BITMAP_WORDS = 1 << 20


@dataclass(frozen=True)
class KeyedTable:
    """A table stored at ``path`` with ``keys`` as its primary key.

    By default, the last write wins. With ``newest_by``, the row with the greatest values in those
    columns wins regardless of write order, so late-arriving data can be written without a lookup.

    With ``n_buckets``, each folder is hash-partitioned on the first key column, and a read
    filtered on that column through ``within`` scans only the matching buckets.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    snapshot_every: int = 16
    n_buckets: int = 0

    @classmethod
    def declare(cls, spark: SparkSession, path: str, keys: str, values: str) -> Self:
        """Define a table from DDL strings (``"name type, ..."``) for its key and value columns."""
        schema = StructType.fromDDL(f"{keys}, {values}")
        return cls(spark, path, schema, StructType.fromDDL(keys).names)

    def version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        return self._newest(_CHANGES)

    def read(
        self,
        within: DataFrame | None = None,
        version: int | None = None,
        stamped: bool = False,
    ) -> DataFrame:
        """Read the current rows, or the rows as of ``version``.

        ``within`` filters the result to the given values of one or more key columns. ``stamped``
        adds a ``row_version`` column with the version that wrote each row.
        """
        snapshot_version = self._newest(_SNAPSHOT, version)
        folders = self._change_folders(snapshot_version, version)
        if snapshot_version is not None:
            folders.insert(0, self._folder(_SNAPSHOT, snapshot_version))
        buckets = self._buckets_of(within)
        rows = _filter_by_keys(self._scan(folders[:1], buckets), within)
        if len(folders) > 1:
            changes = _filter_by_keys(self._scan(folders[1:], buckets), within)
            keys = changes.select(*self.keys)
            base_bytes, *change_bytes = (
                get_size_bytes(self.spark, folder) for folder in folders
            )
            if sum(change_bytes) <= _SMALL_CHANGE * base_bytes and fits_broadcast(keys):
                unchanged, conflicting = (
                    rows.join(broadcast(keys), keys.columns, how)
                    for how in ("left_anti", "left_semi")
                )
                rows = self._winners(changes.unionByName(conflicting)).unionByName(
                    unchanged
                )
            elif (
                len(self.keys) > 1
                and base_bytes + sum(change_bytes) > SMALL_TABLE_BYTES
            ):
                rows = self._winners_in_overlaps(rows.union(changes))
            else:
                rows = self._winners(rows.union(changes))
        rows = rows.filter(~col(_DELETED)).drop(_DELETED)
        return rows if stamped else rows.drop(VERSION)

    def written_after(self, version: int) -> DataFrame:
        """Return the rows upserted after ``version``, once per write, even if superseded."""
        rows = self._scan(self._change_folders(version))
        return rows.filter(~col(_DELETED)).select(*self.schema.names)

    def keys_changed_after(self, version: int) -> DataFrame:
        """Return the keys upserted or deleted after ``version``, once per write."""
        return self._scan(self._change_folders(version)).select(*self.keys)

    def upsert(self, rows: DataFrame, version: int | None = None) -> int:
        """Upsert ``rows``, which must have unique keys, and return the committed version."""
        return self._commit(rows.withColumn(_DELETED, lit(False)), version)

    def replace(
        self,
        rows: DataFrame,
        within: DataFrame | None = None,
        version: int | None = None,
    ) -> int:
        """Replace the table, or its ``within`` subset, with ``rows``, writing only the diff."""
        if self.newest_by:
            raise ValueError(
                "A table that is ordered by its own columns takes only upserts."
            )
        existing = self.read(within)
        upserts = get_changed_rows(rows, existing, self.keys).drop("is_new")
        deletes = existing.join(rows, list(self.keys), "left_anti")
        changes = upserts.withColumn(_DELETED, lit(False)).unionByName(
            deletes.withColumn(_DELETED, lit(True))
        )
        return self._commit(changes, version)

    def _commit(self, changes: DataFrame, version: int | None) -> int:
        if version is None:
            latest_version = self.version()
            version = 0 if latest_version is None else latest_version + 1
        self._write(
            changes.withColumn(VERSION, lit(version).cast("bigint")), _CHANGES, version
        )
        if (
            len(self._change_folders(self._newest(_SNAPSHOT), version))
            >= self.snapshot_every
        ):
            current = self.read(version=version, stamped=True)
            self._write(current.withColumn(_DELETED, lit(False)), _SNAPSHOT, version)
        return version

    def _write(self, rows: DataFrame, kind: str, version: int) -> None:
        folder = self._folder(kind, version)
        if is_complete(self.spark, folder):
            return
        rows = rows.to(self._stored_schema())
        partition_cols = []
        if self.n_buckets:
            partition_cols = [self._bucket_column]
            rows = rows.withColumn(*partition_cols, self._bucket()).hint(
                "rebalance", *partition_cols
            )
        sorted_rows = rows.sortWithinPartitions(*partition_cols, *self.keys)
        write_folder(sorted_rows, folder, partitions=partition_cols, compression="zstd")

    def _winners(self, rows: DataFrame) -> DataFrame:
        """Keep the latest row per key. Keys are unique per folder, so map-side reduction is moot."""
        key_window = Window.partitionBy(*self.keys).orderBy(*self.newest_by, VERSION)
        rows = rows.withColumn("_successor", lead(VERSION).over(key_window))
        return rows.filter("_successor IS NULL").drop("_successor")

    def _winners_in_overlaps(self, rows: DataFrame) -> DataFrame:
        """Deduplicate like :meth:`_winners`, shuffling only keys that may be in several folders.

        For each value of the first key column, a folder covers one range of the remaining keys. A
        key present in two folders must lie between the second-lowest start and second-highest end
        of those ranges. Within that overlap, a row is shuffled only if a bitmap shows that its key
        hash occurs in more than one folder.
        """
        first_key = col(self.keys[0])
        other_keys = struct(*self.keys[1:])
        overlaps = materialize(
            rows.groupBy(first_key.alias("_first"), VERSION)
            .agg(F.min(other_keys).alias("_start"), F.max(other_keys).alias("_end"))
            .groupBy("_first")
            .agg(
                get(sort_array(collect_list("_start")), 1).alias("_from"),
                get(sort_array(collect_list("_end"), asc=False), 1).alias("_to"),
            )
            .filter("_from <= _to")
        )
        if not fits_broadcast(overlaps):
            return self._winners(rows)
        in_overlap = first_key.eqNullSafe(col("_first")) & other_keys.between(
            col("_from"), col("_to")
        )
        bit_index = pmod(xxhash64(*self.keys), lit(64 * BITMAP_WORDS)).cast("int")
        hashed = rows.withColumn("_place", bit_index).join(
            broadcast(overlaps), in_overlap, "left"
        )
        word_index = expr("_place DIV 64")
        mask = expr("shiftleft(1L, _place % 64)")
        bitmap = (
            hashed.filter("_from IS NOT NULL")
            .groupBy("_place")
            .agg((F.min(VERSION) < F.max(VERSION)).alias("_is_shared"))
            .filter("_is_shared")
            .groupBy(word_index.alias("_word"))
            .agg(bit_or(mask).alias("_bits"))
        )
        with_bitmap = hashed.join(broadcast(bitmap), word_index == col("_word"), "left")
        may_conflict = col("_from").isNotNull() & mask.bitwiseAND(
            col("_bits")
        ).eqNullSafe(mask)
        unique, conflicting = (
            with_bitmap.filter(cond).select(rows.columns)
            for cond in (~may_conflict, may_conflict)
        )
        return self._winners(conflicting).unionByName(unique)

    @property
    def _bucket_column(self) -> str:
        return f"{_BUCKET}{self.n_buckets}"

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.keys[0]), lit(self.n_buckets))

    def _buckets_of(self, within: DataFrame | None) -> set[str] | None:
        """Return the bucket folder names matching ``within``, or None if pruning is impossible."""
        if not self.n_buckets or within is None or self.keys[0] not in within.columns:
            return None
        bucket_ids = within.select(self._bucket()).distinct().collect()
        return {f"{self._bucket_column}={bucket_id}" for (bucket_id,) in bucket_ids}

    def _scan(
        self, folders: Sequence[str], buckets: set[str] | None = None
    ) -> DataFrame:
        """Read the folders, pruning to ``buckets``. Folders bucketed differently are read in full."""
        paths = []
        for folder in folders:
            names = [
                name
                for name in list_names(self.spark, folder)
                if name.startswith(_BUCKET)
            ]
            if not names:
                paths.append(folder)
            elif buckets is not None and names[0].startswith(f"{self._bucket_column}="):
                names = [name for name in names if name in buckets]
            paths += [join_path(folder, name) for name in names]
        return self.spark.read.schema(self._stored_schema()).parquet(*paths)

    def _stored_schema(self) -> StructType:
        return (
            StructType(list(self.schema)).add(VERSION, "long").add(_DELETED, "boolean")
        )

    def _folder(self, kind: str, version: int) -> str:
        return join_path(self.path, f"{kind}-{version:012d}")

    def _begun(self, kind: str, max_version: int | None) -> list[int]:
        names = list_names(self.spark, self.path)
        versions = [
            int(name[-12:]) for name in names if re.fullmatch(rf"{kind}-\d{{12}}", name)
        ]
        return [
            version
            for version in versions
            if max_version is None or version <= max_version
        ]

    def _newest(self, kind: str, max_version: int | None = None) -> int | None:
        for version in reversed(self._begun(kind, max_version)):
            if is_complete(self.spark, self._folder(kind, version)):
                return version
        return None

    def _change_folders(
        self, after: int | None, max_version: int | None = None
    ) -> list[str]:
        versions = [
            v for v in self._begun(_CHANGES, max_version) if after is None or v > after
        ]
        folders = (self._folder(_CHANGES, version) for version in versions)
        return [folder for folder in folders if is_complete(self.spark, folder)]


def _filter_by_keys(rows: DataFrame, within: DataFrame | None) -> DataFrame:
    """Semi-join ``rows`` to ``within``. Files are sorted by key, so a lower bound skips old data."""
    if within is None:
        return rows
    leading_col = within.columns[0]
    pruned = rows.filter(col(leading_col) >= within.select(F.min(leading_col)).scalar())
    return pruned.join(within, within.columns, "left_semi").select(rows.columns)
