"""Order-dependent operators that never sort an unbounded group in one task."""

from __future__ import annotations

from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    floor,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from gridpanel.operators.rows import (
    COPIES_PER_CHUNK,
    explode_chunk_starts,
    explode_chunk_copies,
    count_copies,
)
from gridpanel.sources.scratch import materialize

# A band is a bucket of values within about 0.4% of each other.
BANDS_PER_UNIT = 256


def with_previous_value(
    df: DataFrame,
    entity_col: str,
    time_col: str,
    value_col: str,
    chunk: int = COPIES_PER_CHUNK,
) -> DataFrame:
    """Return the entity, time, non-null value and the entity's ``previous`` value.

    Equivalent to ``lag(value) over (partition by entity order by time, value)``, but handles
    skew where one entity, period or duplicated row makes up much of the table. Duplicates are
    counted instead of sorted, and each period's values are bucketed into narrow bands that are
    sorted separately. Only the lowest value of each band depends on the preceding band, so
    the entity's unsalted window partition gets one row per band.
    """
    counts_df = count_copies(
        df.select(entity_col, time_col, value_col).filter(col(value_col).isNotNull())
    )
    band = floor(asinh(value_col) * BANDS_PER_UNIT)
    band_window = Window.partitionBy(entity_col, time_col, "band").orderBy(value_col)
    full_band_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_band_start = col("below").isNull() & (col("first_copy") == 0)
    cross_band_window = Window.partitionBy(entity_col, "salt").orderBy(
        time_col, value_col
    )
    return (
        counts_df.withColumn("band", band)
        .withColumns(
            {
                "below": lag(value_col).over(band_window),
                "top": F.max(value_col).over(full_band_window),
            }
        )
        .withColumn("first_copy", explode_chunk_starts(chunk))
        .withColumn(
            "salt", when(~is_band_start, xxhash64(time_col, value_col, "first_copy"))
        )
        .withColumn("below", coalesce("below", lag("top").over(cross_band_window)))
        .withColumn("copy", explode_chunk_copies(chunk))
        .withColumn(
            "previous", when(col("copy") == 0, col("below")).otherwise(col(value_col))
        )
        .select(entity_col, time_col, value_col, "previous")
    )


def build_sorted_index(
    df: DataFrame, column: str, index_col: str
) -> tuple[DataFrame, int]:
    """Return a column's distinct values with a zero-based ascending index, and their count.

    Each range partition is numbered by its own task and then offset by the sizes of the
    preceding ones. The ranges are materialized so that both steps see the same boundaries.
    """
    ranges_df = materialize(_with_range_partition(df.select(column).distinct(), column))
    sizes = dict(ranges_df.groupBy("range").count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)),
    ]
    local_index = row_number().over(Window.partitionBy("range").orderBy(column)) - 1
    global_index = lit(offsets).cast("array<bigint>")[col("range")] + local_index
    return ranges_df.select(column, global_index.alias(index_col)), offsets[-1]


def sum_squared_differences(
    df: DataFrame, entity_col: str, time_col: str, value_col: str
) -> float:
    """Sum the squared differences between consecutive rows, ordered globally by entity and time.

    Differences are summed within each entity, then between the entities of each range
    partition, and finally between partitions, collecting one row per partition.
    """
    entities_df = _merge_adjacent_segments(
        df.withColumn("steps", lit(0.0)), entity_col, time_col, value_col, value_col
    )
    ranges_df = _merge_adjacent_segments(
        _with_range_partition(entities_df, entity_col),
        "range",
        entity_col,
        "opening",
        "closing",
    )
    segments = sorted(ranges_df.collect())
    boundary_sum = sum(
        (curr.opening - prev.closing) ** 2 for prev, curr in pairwise(segments)
    )
    return boundary_sum + sum(segment.steps for segment in segments)


def _with_range_partition(df: DataFrame, column: str) -> DataFrame:
    """Range-partition by ``column`` and add the partition ID, non-decreasing in it, as ``range``."""
    return df.repartitionByRange(column).withColumn("range", spark_partition_id())


def _merge_adjacent_segments(
    df: DataFrame, group_col: str, order_col: str, first_col: str, last_col: str
) -> DataFrame:
    """Merge each group's consecutive segments, adding the squared differences at their boundaries."""
    boundary_diff = col(first_col) - lag(last_col).over(
        Window.partitionBy(group_col).orderBy(order_col)
    )
    return (
        df.withColumn(
            "steps", col("steps") + coalesce(F.pow(boundary_diff, 2), lit(0.0))
        )
        .groupBy(group_col)
        .agg(
            F.sum("steps").alias("steps"),
            min_by(first_col, order_col).alias("opening"),
            max_by(last_col, order_col).alias("closing"),
        )
    )
