"""Apply upserts and deletes to a table by key.

A change set has the table's columns plus ``is_deleted``. Its rows replace all existing rows with
the same key; a key with only tombstones (deleted rows) is removed. Key comparison is null-safe.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lit, struct

from gridpanel.operators.key_filter import split_by_bloom_filter
from gridpanel.operators.rows import union_all

DELETED_COLUMN = "is_deleted"

# Filters out rows whose keys the reader does not need.
type Narrow = Callable[[DataFrame], DataFrame]


def build_replacement_changes(keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Build a change set that replaces the rows for ``keys`` with ``rows``, deleting keys with none."""
    return union_all(
        [
            rows.withColumn(DELETED_COLUMN, lit(False)),
            keys.withColumn(DELETED_COLUMN, lit(True)),
        ]
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply one change set to ``target``. The change set is read several times."""
    return merge_changes_pruned(target, changes, key).select(*target.columns)


def merge_changes(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
    keep_deleted: Column | None = None,
) -> DataFrame:
    """Merge a change set into ``target`` and return the rows to store. ``is_deleted`` is optional.

    With ``order_by``, each key keeps the rows with the highest values in those columns, and changes
    win ties. Those columns and tombstones are retained so that stale, late-arriving changes can be
    discarded. Without ``order_by``, tombstones are retained only where ``keep_deleted`` is true.
    Uses a single left join to the changed keys, so Spark can broadcast them or split a skewed key.
    """
    latest = get_latest_records(target, changes, key, order_by)
    if DELETED_COLUMN in latest.columns and not order_by:
        is_live = ~col(DELETED_COLUMN).eqNullSafe(True)
        if keep_deleted is not None:
            return latest.filter(is_live | keep_deleted)
        return latest.filter(is_live).drop(DELETED_COLUMN)
    return latest


def get_latest_records(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return the latest rows per key, including tombstones. Can also compact two change sets into one."""
    sides = [
        target.withColumn("is_new", lit(False)),
        changes.withColumn("is_new", lit(True)),
    ]
    rows = union_all(sides)
    version = struct(*order_by, "is_new")
    changed = rows.filter(
        col("is_new") | (col(order_by[0]).isNotNull() if order_by else False)
    )
    latest_versions = changed.groupBy(*key).agg(F.max(version))
    latest_versions = latest_versions.toDF(
        *(f"changed_{name}" for name in key), "newest_version"
    )
    join_condition = " and ".join(f"`{name}` <=> `changed_{name}`" for name in key)

    def drop_superseded(candidates: DataFrame) -> DataFrame:
        # Use a left join because Spark would repeat an anti join for every branch of the union.
        joined = candidates.join(latest_versions, expr(join_condition), "left")
        latest = joined.filter(
            isnull("newest_version") | (version >= col("newest_version"))
        )
        return latest.drop("is_new", *latest_versions.columns)

    # Without ordering columns, changes always take precedence, so only target rows need the join.
    return (
        drop_superseded(rows)
        if order_by
        else union_all([drop_superseded(sides[0]), changes])
    )


def merge_changes_pruned(
    target: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (),
    estimated_count: int | None = None,
    key_filter: Narrow | None = None,
) -> DataFrame:
    """Run ``merge_changes``, shuffling only the relevant target rows.

    With ``key_filter``, only target rows that pass it are merged and the rest are dropped. Otherwise
    a Bloom filter selects the rows that may change, and a second scan appends the rest. In that
    case, an ``estimated_count`` of the changes saves a pass over them.
    """
    if key_filter:
        return merge_changes(key_filter(target), changes, key, order_by)
    candidates, unchanged = split_by_bloom_filter(
        target, changes.select(*key), estimated_count
    )
    return union_all([unchanged, merge_changes(candidates, changes, key, order_by)])


def count_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ, with the counts in ``old_rows`` and ``new_rows``."""
    combined = old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )
    counts = combined.groupBy(*old.columns).agg(
        count_if(~col("is_new")).alias("old_rows"), count_if("is_new").alias("new_rows")
    )
    return counts.filter("old_rows != new_rows")
