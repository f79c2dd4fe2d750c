"""DataFrame-only sharding by balanced label propagation (based on Ugander and Backstrom, 2013).

Duplicate texts move as one unit. The initial assignment balances units across shards by size. In
each iteration, every linked unit requests a move to the shard with the highest total edge weight,
and quotas admit the best requests that keep all shards within capacity.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    log2,
    pmod,
    shiftright,
    split,
    struct,
    when,
    xxhash64,
)

from gridpanel.llm.common.frames import broadcast_if_small
from gridpanel.sources.scratch import Store, materialize, working_tables

# Move requests are aggregated per shard pair, so this bounds the data collected to the driver.
MAX_SHARDS = 128
# Units larger than 1/N of a shard are assigned individually; only a few can be that large.
LARGE_UNITS_PER_SHARD = 256
# For ranking, log2 of the gain per byte is clamped to plus or minus this value.
DOUBLINGS = 32
# Running totals are computed within 2 ** 12 hash ranges, then offset by the preceding ranges.
RANGE_BITS = 12


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int = 8,
    steps: int = 5,
    slack: float = 0.005,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return a manifest with each row's id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``links`` has two document ids and a positive weight. ``size`` is the text's byte length plus
    one, and ``slot`` is the zero-based position within the shard, in pseudorandom order. No move
    pushes a shard's relative deviation from the mean size beyond ``slack``. Duplicate texts are
    co-located unless their total size exceeds a shard, in which case each id moves independently.

    Null texts are treated as empty. Every row gets a slot, including duplicates and rows with a
    null id. Links with a null or unknown endpoint are ignored, and duplicate links are summed. On
    a tie, a unit keeps its shard. Other columns are ignored, and empty input gives empty output.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must lie between 1 and {MAX_SHARDS}")
    with working_tables() as store:
        rows = store(
            docs.select(
                col(id_column).alias("id"), *_size_and_hash_columns(text_column)
            )
        )
        mean_load = (rows.agg(F.sum("size")).first()[0] or 0) / shards
        rows = rows.withColumn("unit", _unit_key(rows, mean_load))
        units = store(rows.groupBy("unit").agg(F.sum("size").alias("size")))
        initial = store(_assign_balanced_shards(units, shards, mean_load))
        edges = store(_build_edges(links, rows))
        updated = _propagate_labels(initial, edges, shards, steps, slack, store)
        assignments = store(
            initial.join(updated, "unit", "anti").unionByName(updated).drop("size")
        )
        manifest = _with_running_total(
            store(rows.join(assignments, "unit")),
            "shard",
            ["id", "text_hash"],
            lit(1),
            "slot",
        )
        columns = col("id").alias(id_column), "size", "text_crc32", "shard", "slot"
        return materialize(manifest.select(*columns))


def build_shared_line_links(
    docs: DataFrame,
    min_bytes: int = 40,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link each document to the lowest-id document sharing a line of at least ``min_bytes``.

    A line's byte length is divided among its links, so a paragraph shared by two documents gets a
    high weight and a footer shared by thousands a low one. Rows with a null id or text are skipped.
    """
    line = explode(split(text_column, "\n")).alias("line")
    lines = docs.select(col(id_column).alias("id"), line)
    lines = lines.selectExpr(
        "id", "xxhash64(line) as line", "octet_length(line) as bytes"
    )
    with working_tables() as store:
        lines = store(lines.filter(col("id").isNotNull() & (col("bytes") >= min_bytes)))
        hubs = lines.groupBy("line").agg(
            F.min("id").alias("hub"), count("*").alias("holders")
        )
        linked = lines.join(
            broadcast_if_small(store(hubs.filter(col("holders") > 1))), "line"
        )
        weight = (col("bytes") / (col("holders") - 1)).alias("weight")
        return materialize(
            linked.filter(col("id") != col("hub")).select("id", "hub", weight)
        )


def write_shards(
    docs: DataFrame,
    manifest: DataFrame,
    path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write ids and texts to a new Parquet directory, partitioned by shard and sorted by slot."""
    _, checksum, _ = _size_and_hash_columns(text_column)
    texts = docs.select(id_column, checksum, text_column).toDF(
        "own_id", "checksum", text_column
    )
    join_condition = [
        col(id_column).eqNullSafe(col("own_id")),
        expr("text_crc32 = checksum"),
    ]
    joined = manifest.join(texts.dropDuplicates(["own_id", "checksum"]), join_condition)
    rows = joined.select("shard", "slot", id_column, text_column)
    rows.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def admit_moves(
    requests: list[tuple[int, int, int, int]], loads: list[int], slack: float
) -> tuple[dict[tuple[int, int], int], list[int]]:
    """Return the minimum admitted rank per (source, target) route and the resulting shard loads.

    Each request is (source shard, target shard, rank, bytes to move). All are admitted initially,
    so that opposing flows offset each other. The lowest-ranked moves into an overloaded shard or
    out of an underloaded one are then rejected until every shard is within bounds.
    """
    mean_load = sum(loads) / len(loads)
    min_loads = [min(load, mean_load * (1 - slack)) for load in loads]
    max_loads = [max(load, mean_load * (1 + slack)) for load in loads]
    loads, shard_ids, routes = list(loads), range(len(loads)), defaultdict(list)
    for source, target, rank, size in sorted(requests, key=lambda request: -request[2]):
        routes[source, target].append((rank, size))
        loads[source] -= size
        loads[target] += size
    while True:
        violation, shard = max(
            (max(loads[s] - max_loads[s], min_loads[s] - loads[s]), s)
            for s in shard_ids
        )
        if violation <= 0:
            return {
                route: moves[-1][0] for route, moves in routes.items() if moves
            }, loads
        is_overloaded = loads[shard] > max_loads[shard]
        candidates = (
            (other, shard) if is_overloaded else (shard, other) for other in shard_ids
        )
        source, target = min(
            filter(routes.get, candidates), key=lambda route: routes[route][-1]
        )
        _, size = routes[source, target].pop()
        loads[source] += size
        loads[target] -= size


def _size_and_hash_columns(text_column: str) -> tuple[Column, Column, Column]:
    content = coalesce(col(text_column).cast("binary"), lit(b""))
    return (
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        xxhash64(content).alias("text_hash"),
    )


def _unit_key(df: DataFrame, mean_load: float) -> Column:
    """Return the key for rows that move together, salted by id for groups larger than a shard.

    There are fewer oversized groups than shards, so they are safe to collect.
    """
    totals = df.groupBy("text_hash").agg(F.sum("size").alias("size"))
    oversized = [
        row.text_hash for row in totals.filter(col("size") > mean_load).collect()
    ]
    salted_key = xxhash64("text_hash", "id")
    return when(col("text_hash").isin(oversized), salted_key).otherwise(
        col("text_hash")
    )


def _assign_balanced_shards(
    units: DataFrame, shards: int, mean_load: float
) -> DataFrame:
    """Greedily assign large units to the least-loaded ``shard``, then balance with small units."""
    is_large = col("size") > mean_load / LARGE_UNITS_PER_SHARD
    loads, shard_by_unit = [0] * shards, {}
    for size, unit in sorted(
        units.filter(is_large).select("size", "unit").collect(), reverse=True
    ):
        shard_by_unit[unit] = shard = loads.index(min(loads))
        loads[shard] += size
    large = units.filter(is_large).withColumn(
        "shard", _literal_map(shard_by_unit)[col("unit")]
    )

    small_bytes = mean_load * shards - sum(loads)
    target = min(
        (small_bytes + total) / n
        for n, total in enumerate(accumulate(sorted(loads)), 1)
    )
    *ends, _ = accumulate(max(0.0, target - load) for load in loads)
    small = units.filter(~is_large).withColumn("all", lit(0))
    small = _with_running_total(small, "all", ["unit"], col("size"), "before")
    midpoint = col("before") + col("size") / 2
    shard_index = F.size(
        F.filter(lit(ends).cast("array<double>"), lambda end: end <= midpoint)
    )
    assignments = large.unionByName(
        small.select("unit", "size", shard_index.alias("shard"))
    )
    return assignments.withColumn("shard", col("shard").cast("int"))


def _build_edges(links: DataFrame, doc_units: DataFrame) -> DataFrame:
    """Build bidirectional edges with the total ``weight`` per ``unit`` and ``neighbour`` pair.

    Weights are cast to decimal so that their sums do not depend on row order.
    """
    units = doc_units.select("id", "unit").distinct()
    edges = (
        links.toDF("from", "to", "weight")
        .join(units.toDF("from", "a"), "from")
        .join(units.toDF("to", "b"), "to")
        .filter((col("a") != col("b")) & (col("weight") > 0))
        .selectExpr("stack(2, a, b, b, a) as (unit, neighbour)", "weight")
    )
    weight = F.sum(col("weight").try_cast("decimal(18, 6)")).alias("weight")
    return edges.groupBy("unit", "neighbour").agg(weight)


def _propagate_labels(
    initial: DataFrame,
    edges: DataFrame,
    shards: int,
    steps: int,
    slack: float,
    store: Store,
) -> DataFrame:
    """Run label propagation and return ``unit``, ``size`` and final ``shard`` for linked units."""
    totals = dict(initial.groupBy("shard").sum("size").collect())
    loads = [totals.get(shard, 0) for shard in range(shards)]
    max_edge = F.max(
        struct("weight", col("unit").bitwiseXOR(col("neighbour")).alias("key"))
    )
    state = store(
        initial.join(edges.groupBy("unit").agg(max_edge["key"].alias("bond")), "unit")
    )
    for step in range(steps):
        requests = store(_build_move_requests(state, edges, shards, step))
        move_sizes = (
            requests.dropna(subset="rank")
            .groupBy("shard", "target", "rank")
            .sum("size")
        )
        min_ranks, loads = admit_moves(sorted(move_sizes.collect()), loads, slack)
        rank_cutoffs = _literal_map(
            {a * shards + b: rank for (a, b), rank in min_ranks.items()}
        )
        is_admitted = (
            col("rank")
            >= rank_cutoffs[(col("shard") * shards + col("target")).cast("long")]
        )
        shard = when(is_admitted, col("target")).otherwise(col("shard"))
        state = requests.withColumn("shard", shard).drop("target", "rank")
    return state.drop("bond")


def _build_move_requests(
    state: DataFrame, edges: DataFrame, shards: int, step: int
) -> DataFrame:
    """Add each unit's highest-affinity ``target`` shard and, if it requests a move, its ``rank``.

    A hash of the unit's heaviest edge and the step restricts moves to either higher or lower shard
    numbers, so two units that share their heaviest edge never swap shards.
    """
    labels = state.select(col("unit").alias("neighbour"), col("shard").alias("at"))
    weights = (
        F.sum(when(col("at") == s, col("weight")).otherwise(0)) for s in range(shards)
    )
    affinity = (
        edges.join(labels, "neighbour")
        .groupBy("unit")
        .agg(array(*weights).alias("pulls"))
    )
    gain = (array_max("pulls") - col("pulls")[col("shard")]).cast("double")
    target = (array_position("pulls", array_max("pulls")) - 1).cast("int")
    can_move = (col("target") > col("shard")) == (xxhash64("bond", lit(step)) > 0)
    jitter = pmod(xxhash64("unit", lit(step)), lit(1024)) / 1024
    score = least(greatest(log2(gain / col("size")), lit(-DOUBLINGS)), lit(DOUBLINGS))
    rank = floor((score + jitter) * max(1, 1024 // shards**2))
    return (
        state.join(affinity, "unit")
        .withColumn("target", target)
        .withColumn("rank", when((gain > 0) & can_move, rank))
        .drop("pulls")
    )


def _with_running_total(
    df: DataFrame, group_by: str, keys: list[str], value: Column, name: str
) -> DataFrame:
    """Add an exclusive running total of ``value`` per group, ordered by the hash of ``keys``."""

    def prefix_sum(column: Column, window: Window) -> Column:
        return (
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - column
        )

    df = df.withColumn("range", shiftright(xxhash64(*keys), 64 - RANGE_BITS))
    totals = df.groupBy(group_by, "range").agg(F.sum(value).alias("total"))
    offset = prefix_sum(col("total"), Window.partitionBy(group_by).orderBy("range"))
    offsets = broadcast(totals.select(group_by, "range", offset.alias("shift")))
    local_sum = prefix_sum(
        value, Window.partitionBy(group_by, "range").orderBy(xxhash64(*keys), *keys)
    )
    return df.join(offsets, [group_by, "range"]).withColumn(
        name, col("shift") + local_sum
    )


def _literal_map(entries: dict[int, int]) -> Column:
    pairs = ", ".join(f"{key}L, {value}L" for key, value in entries.items())
    return expr(f"map({pairs})").cast("map<long, long>")
