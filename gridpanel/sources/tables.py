"""Parquet tables with atomic overwrite and merge, so readers never see a partial write.

Spark's built-in overwrite deletes the old files first. Here each write goes to a new directory and
is committed by a journal entry that maps each partition to its directory. A merge reads and
rewrites only the affected partitions. Small changes to a large partition are stored separately as
a patch and applied at read time (merge-on-read); otherwise a read is a plain scan. Directories the
latest entry no longer references are never deleted here: that is left to the storage retention policy.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit
from pyspark.sql.types import BooleanType, StructType

from gridpanel.operators.changes import (
    DELETED_COLUMN,
    Narrow,
    merge_changes,
    merge_changes_pruned,
)
from gridpanel.operators.key_filter import split_by_bloom_filter
from gridpanel.operators.rows import create_local_df, union_all
from gridpanel.session import map_concurrently
from gridpanel.sources.files import Journal, Location
from gridpanel.sources.partitioned import read_partitions, write_partitioned
from gridpanel.sources.scratch import Store, materialize

PARTITION = "part"
DEFAULT_PARTITION = f"{PARTITION}=0"
# A partition is rewritten if it is below this row count, or once its changes exceed this fraction
# of its rows. This bounds write amplification regardless of table size.
MIN_PATCHED_ROWS = 4_000
MAX_PATCH_SHARE = 0.25


def partition_by_month(column: str) -> str:
    """Return a SQL expression that partitions by the calendar month of a date column."""
    return f"coalesce(year(`{column}`) * 100 + month(`{column}`), 0)"


def partition_by_hash(expression: str, num_buckets: int) -> str:
    """Return a SQL expression that hash-partitions rows into a fixed number of buckets."""
    return f"pmod(hash({expression}), {num_buckets})"


@dataclass(frozen=True)
class Table:
    """A Parquet table stored in ``folder``. Supports only one writer at a time.

    ``partitioning`` is a SQL expression over the merge key that gives each row's partition. It
    takes effect on a full write, and readers do not need to specify it.
    """

    folder: Location
    partitioning: str | None = None

    def exists(self) -> bool:
        return self._journal.last()[0] > 0

    @property
    def edition(self) -> str:
        """The ID of the last full write. Merges do not change it."""
        return self._state().edition

    @property
    def modified(self) -> int:
        """The table's last modification time, in epoch milliseconds."""
        return self._journal.modified()

    @property
    def partition(self) -> Column:
        """A column expression for each row's partition name."""
        partition_expr = (
            self._state().partitioning if self.exists() else self.partitioning
        )
        return (
            _partition_name(partition_expr)
            if partition_expr
            else lit(DEFAULT_PARTITION)
        )

    def read(
        self,
        partitions: Collection[str] | None = None,
        prefilter: Narrow | None = None,
        materialize_fn: Store = materialize,
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes.

        Base rows of patched partitions are scanned several times, or once if ``prefilter`` is given.
        The result is then valid only for keys that pass the filter. If the filtered rows may be newer
        than their patch, they are materialized with ``materialize_fn`` for the comparison.
        """
        state = self._state()
        if not state.may_outrank_patches(partitions):
            state.order = []
        return _drop_tombstones(
            self._scan(state, partitions, prefilter, materialize_fn), state.columns
        )

    def split(self, keys_df: DataFrame, num_keys: int) -> tuple[DataFrame, DataFrame]:
        """Split the table into rows that may match ``keys_df`` and rows that definitely do not.

        ``keys_df`` has merge key columns and about ``num_keys`` keys. Patched keys go to the first
        output, so the second needs no patches. Splitting the result of ``read`` would patch both.
        """
        state = self._state()
        base_df = self._files(
            state.parts, set(state.parts), StructType.fromJson(state.schema)
        )
        patches_df = self._patches(state, set(state.patches))
        keys_df = union_all([keys_df, patches_df.select(*keys_df.columns)])
        candidates_df, unmatched_df = split_by_bloom_filter(
            base_df, keys_df, num_keys + sum(state.changed.values())
        )
        if state.patches:
            candidates_df = merge_changes(
                candidates_df, patches_df, state.key, state.order
            )
        return _drop_tombstones(candidates_df, state.columns), _drop_tombstones(
            unmatched_df, state.columns
        )

    def partitions_of(self, keys_df: DataFrame) -> dict[str, int]:
        """Return the partitions that the given keys map to, with the row count for each.

        For an unpartitioned table, no data is scanned and the count is 0.
        """
        if (partition_expr := self._state().partitioning) is None:
            return {DEFAULT_PARTITION: 0}
        counts = (
            keys_df.groupBy(expr(partition_expr).alias(PARTITION)).count().collect()
        )
        return {f"{PARTITION}={value}": count for value, count in counts}

    def replace(self, df: DataFrame, origin: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return it as read back from storage."""
        self._replace(df, origin)
        return self.read()

    def ensure(self, origin: str, build_df: Callable[[], DataFrame]) -> None:
        """Overwrite the table, unless its last full write came from the same ``origin``."""
        if not self.exists() or self._state().origin != origin:
            self._replace(build_df(), origin)

    def create(self, schema: StructType, origin: str | None = None) -> None:
        """Initialize an empty table, unless one already exists with the same ``origin``."""
        if not self.exists() or self._state().origin != origin:
            self._start(schema, origin, {}, {})

    def merge(
        self,
        changes_df: DataFrame,
        key_cols: Sequence[str],
        order_cols: Sequence[str] = (),
        partition_counts: Mapping[str, int] | None = None,
    ) -> None:
        """Apply upserts and deletes, creating the table if needed. ``is_deleted`` is optional.

        With ``order_cols``, a change is ignored if an earlier one for the same key has higher values
        in those columns, so changes may arrive out of order. The merge is idempotent. ``changes_df``
        is scanned several times; passing ``partition_counts`` (keys per partition) saves one scan.
        """
        if not self.exists():
            self.create(changes_df.drop(DELETED_COLUMN).schema)
        incoming_counts = (
            self.partitions_of(changes_df)
            if partition_counts is None
            else partition_counts
        )
        affected = set(incoming_counts)
        if not affected:
            return
        version, entry = self._journal.last()
        state = _TableState(**entry)
        uncounted = affected - state.sizes.keys()
        target_df = self._files(
            state.parts, uncounted, StructType.fromJson(state.schema)
        )
        if state.partitioning and uncounted & state.parts.keys():
            state.sizes |= self.partitions_of(target_df)
        if state.patches and (state.key, state.order) != (
            list(key_cols),
            list(order_cols),
        ):
            affected = affected | state.patches.keys()
            to_patch = {}
        else:
            to_patch = self._worth_patching(state, affected, incoming_counts)
        to_rewrite = affected - to_patch.keys()
        is_patch = None
        if to_rewrite != uncounted or state.patches:
            target_df = self._scan(state, to_rewrite)
        if to_patch:
            target_df = union_all([target_df, self._patches(state, set(to_patch))])
            is_patch = _partition_name(state.partitioning).isin(*to_patch)
        merged_df = merge_changes(
            target_df, changes_df, key_cols, order_cols, keep_deleted=is_patch
        )
        written_paths = self._write(merged_df, state.partitioning)
        base_paths = _omit_keys(written_paths, to_patch)
        state.parts = _omit_keys(state.parts, to_rewrite) | base_paths
        state.patches = _omit_keys(state.patches, affected) | _omit_keys(
            written_paths, base_paths
        )
        state.sizes = _omit_keys(state.sizes, to_rewrite)
        state.unmerged = sorted(set(state.unmerged) - to_rewrite)
        state.changed = _omit_keys(state.changed, affected) | to_patch
        state.schema, state.key, state.order = (
            merged_df.schema.jsonValue(),
            list(key_cols),
            list(order_cols),
        )
        self._journal.add(version + 1, asdict(state))

    def parquet_folder(self) -> Location:
        """Return a plain Parquet directory of the whole table, for tools that read files directly."""
        state = self._state()
        is_plain_parquet = not state.partitioning and len(
            state.schema["fields"]
        ) == len(state.columns)
        paths = (
            state.parts
            if is_plain_parquet and state.parts
            else self._write(self.read(), None)
        )
        return self.folder / paths[DEFAULT_PARTITION]

    @property
    def _journal(self) -> Journal:
        return Journal(self.folder / "_journal")

    def _state(self) -> _TableState:
        _, entry = self._journal.last()
        if entry is None:
            raise FileNotFoundError(f"no table is stored in {self.folder}")
        return _TableState(**entry)

    def _replace(self, df: DataFrame, origin: str | None) -> None:
        if self.partitioning is None:
            self._start(df.schema, origin, self._write(df, None), {})
            return
        output_dir = self.folder.unique_child("rows")
        partitioned_df = df.withColumn(PARTITION, expr(self.partitioning))
        counts = write_partitioned(partitioned_df, PARTITION, output_dir.uri)
        sizes = {f"{PARTITION}={value}": count for value, count in counts.items()}
        self._start(df.schema, origin, _list_partitions(output_dir), sizes)

    def _start(
        self,
        schema: StructType,
        origin: str | None,
        paths: dict[str, str],
        sizes: dict[str, int],
    ) -> None:
        edition = self.folder.unique_child("edition").name
        state = _TableState(
            edition, origin, schema.names, schema.jsonValue(), self.partitioning, paths
        )
        state.sizes, state.unmerged = sizes, sorted(paths)
        self._journal.append(asdict(state))

    def _write(self, df: DataFrame, partition_expr: str | None) -> dict[str, str]:
        output_dir = self.folder.unique_child("rows")
        if partition_expr is None:
            df.write.parquet(output_dir.uri)
            return {DEFAULT_PARTITION: output_dir.name}
        partitioned_df = df.withColumn(PARTITION, expr(partition_expr))
        partitioned_df.hint("rebalance", PARTITION).write.partitionBy(
            PARTITION
        ).parquet(output_dir.uri)
        return _list_partitions(output_dir)

    def _scan(
        self,
        state: _TableState,
        partitions: Collection[str] | None,
        prefilter: Narrow | None = None,
        materialize_fn: Store = materialize,
    ) -> DataFrame:
        schema = StructType.fromJson(state.schema)
        selected = set(state.parts if partitions is None else partitions)
        patched = selected & state.patches.keys()
        unpatched_df = self._files(state.parts, selected - patched, schema)
        if not patched:
            return unpatched_df
        base_df = self._files(state.parts, patched, schema)
        patches_df = self._patches(state, patched)
        if prefilter and state.order:
            base_df = materialize_fn(prefilter(base_df))
            prefilter = None
        num_changes = sum(state.changed.get(name, 0) for name in patched)
        merged_df = merge_changes_pruned(
            base_df, patches_df, state.key, state.order, num_changes, prefilter
        )
        return union_all([unpatched_df, merged_df])

    def _patches(self, state: _TableState, partitions: set[str]) -> DataFrame:
        schema = StructType.fromJson(state.schema)
        if DELETED_COLUMN not in schema.names:
            schema.add(DELETED_COLUMN, BooleanType())
        return self._files(state.patches, partitions, schema)

    def _files(
        self, paths: Mapping[str, str], partitions: set[str], schema: StructType
    ) -> DataFrame:
        uris = [
            (self.folder / paths[name]).uri
            for name in sorted(partitions & paths.keys())
        ]
        if not uris:
            return create_local_df(self.folder.spark, [], schema)
        return read_partitions(self.folder.spark, uris, schema)

    def _worth_patching(
        self,
        state: _TableState,
        partitions: set[str],
        incoming_counts: Mapping[str, int],
    ) -> dict[str, int]:
        """Return cumulative change counts for large partitions that are within the patch threshold."""
        candidates = (
            name for name in partitions if state.sizes.get(name, 0) >= MIN_PATCHED_ROWS
        )
        totals = {
            name: state.changed.get(name, 0) + incoming_counts.get(name, 0)
            for name in candidates
        }
        return {
            name: n
            for name, n in totals.items()
            if n <= MAX_PATCH_SHARE * state.sizes[name]
        }


@dataclass
class _TableState:
    """Table metadata stored in a journal entry. ``schema`` may include ordering columns and a
    tombstone flag in addition to the table's ``columns``. ``key`` and ``order`` are the columns used
    to apply ``patches``. ``sizes`` holds the known partition row counts and ``changed`` the number
    of changes in each patch; both affect performance only.
    ``unmerged`` lists the partitions whose base files are unchanged since the last full write.
    """

    edition: str
    origin: str | None
    columns: list[str]
    schema: dict[str, Any]
    partitioning: str | None
    parts: dict[str, str]
    patches: dict[str, str] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    order: list[str] = field(default_factory=list)
    sizes: dict[str, int] = field(default_factory=dict)
    changed: dict[str, int] = field(default_factory=dict)
    unmerged: list[str] = field(default_factory=list)

    def may_outrank_patches(self, partitions: Collection[str] | None) -> bool:
        """Return whether base rows in these partitions may be newer than their patches by ``order``."""
        patched = {
            name for name in self.patches if partitions is None or name in partitions
        }
        rewritten = patched.difference(self.unmerged)
        return bool(self.order and (rewritten or self.order[0] in self.columns))


def _drop_tombstones(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    active_df = (
        df.filter(~col(DELETED_COLUMN).eqNullSafe(True))
        if DELETED_COLUMN in df.columns
        else df
    )
    return active_df.select(*columns)


def _partition_name(partition_expr: str) -> Column:
    return concat(lit(f"{PARTITION}="), expr(partition_expr).cast("string"))


def _list_partitions(data_dir: Location) -> dict[str, str]:
    names = (name for name in data_dir.children() if name.startswith(f"{PARTITION}="))
    return {name: f"{data_dir.name}/{name}" for name in names}


def _omit_keys[Value](
    mapping: Mapping[str, Value], keys: Collection[str]
) -> dict[str, Value]:
    return {key: value for key, value in mapping.items() if key not in keys}


def overwrite_tables(
    output_dir: Location, dfs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite the named tables in ``output_dir`` concurrently and return them as read back."""
    written_dfs = map_concurrently(
        output_dir.spark, lambda name: Table(output_dir / name).replace(dfs[name]), dfs
    )
    return dict(zip(dfs, written_dfs, strict=True))
