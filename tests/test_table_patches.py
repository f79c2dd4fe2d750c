"""Tests that the cost of small merges into a large table scales with the number of changes."""

import pyarrow.parquet as pq
import pytest

from gridpanel.datasets import DATASETS, DEMAND
from gridpanel.operators.changes import merge_changes, build_replacement_changes
from gridpanel.operators.key_filter import split_by_bloom_filter
from gridpanel.operators.rows import create_local_df
from gridpanel.plans import catalog
from gridpanel.sources.files import Journal, Location
from gridpanel.sources.scratch import materialize
from gridpanel.sources.tables import Table, partition_by_hash
from gridpanel.warehouse.models import FACT
from gridpanel.warehouse.revisions import lookup_rows_by_keys
from tests.helpers import (
    bag,
    local_path,
    make_record,
    make_revision,
    count_scanned_rows,
    count_shuffled_rows,
    track_write_shuffles,
    without_automatic_broadcasts,
    write_inputs,
)

NUM_COUNTRIES = 5000


@pytest.fixture(scope="module")
def wide_dir(spark, tmp_path_factory):
    """Write one month of inputs for many synthetic countries, with a demand correction and withdrawal."""
    rows = {
        d.raw_table: [
            make_record(d, f"C{n}", "2024-11-01", 1.0, "Wind")
            for n in range(NUM_COUNTRIES)
        ]
        for d in DATASETS
    }
    rows["record_revisions"] = [
        make_revision(1, "demand", "C1", "2024-11-01", 8.0),
        make_revision(2, "demand", "C2", "2024-11-01", None, is_withdrawn=True),
    ]
    return write_inputs(tmp_path_factory.mktemp("wide"), rows)


def count_written_rows(location):
    return sum(
        pq.read_metadata(path).num_rows
        for path in local_path(location).rglob("*.parquet")
    )


def test_bloom_filter_split_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 7) as k")
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, spark.range(100).selectExpr("int(nullif(id, 7)) as k")
    )
    candidate_rows = bag(candidates_df)
    assert (
        candidate_rows + bag(unmatched_df) == bag(df)
        and count_shuffled_rows(unmatched_df) < 100
    )
    assert (
        candidate_rows >= bag(df.filter("k < 100 or k is null"))
        and len(candidate_rows) < 500
    )


def test_patches_upsert_and_delete_keys_until_compaction(spark, folder):
    def make_df(*rows):
        return create_local_df(spark, rows, "k long, x int")

    table = Table(folder, partition_by_hash("k", 1))
    table.replace(spark.range(5000).selectExpr("nullif(id, 0) as k", "0 as x"))
    table.merge(
        build_replacement_changes(
            make_df((1, 0), (2, 0)).select("k"), make_df((None, 7), (3, 8), (3, 8))
        ),
        ["k"],
    )
    table.merge(make_df((2, 9), (None, 6)), ["k"])
    expected = {(None, 6): 1, (2, 9): 1, (3, 8): 2, (4, 0): 1}
    assert bag(table.read().filter("k < 5 or k is null")) == expected
    assert count_written_rows(folder) < 5100

    table.merge(spark.range(3000, 5000).selectExpr("id as k", "1 as x"), ["k"])
    assert bag(table.read().filter("k < 5 or k is null")) == expected
    assert table.read().count() == 5000 and count_shuffled_rows(table.read()) == 0


def test_stale_change_does_not_overwrite_patch_or_base_row(spark, folder):
    def merge(*rows):
        table.merge(
            create_local_df(spark, rows, "k long, at int, is_deleted boolean"),
            ["k"],
            ["at"],
        )

    table = Table(folder, partition_by_hash("k", 1))
    table.replace(spark.range(5000).selectExpr("id as k", "3 as at"))
    merge((0, 5, True), (1, 5, False), (2, 1, True))
    merge((0, 4, False), (1, 4, False), (3, 6, False))
    assert bag(table.read().filter("k < 5")) == bag([(1, 5), (2, 3), (3, 6), (4, 3)])


def test_merge_does_not_read_base_rows_when_patching(spark, folder):
    table = Table(folder, "k % 2")
    table.replace(spark.range(10_000).selectExpr("id as k", "0 as x"))
    original_files = {
        path: path.read_bytes() for path in local_path(folder).rglob("*.parquet")
    }
    for path in original_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"unreadable on purpose")
    for change in [(0, 7), (1, 8), (0, 9)]:
        table.merge(create_local_df(spark, [change], "k long, x int"), ["k"])

    for path, content in original_files.items():
        path.write_bytes(content)
    assert bag(table.read().filter("k < 3")) == bag([(0, 9), (1, 8), (2, 0)])


def test_single_write_patches_large_partitions_and_rewrites_small_ones(
    spark, folder, monkeypatch
):
    def make_df(*rows):
        return create_local_df(spark, rows, "k long, x int")

    table = Table(folder, "coalesce(k div 5000, 0)")
    large_partition_df = spark.range(5000).selectExpr("nullif(id, 0) as k", "0 as x")
    table.replace(
        large_partition_df.union(
            make_df((5000, 1), (5000, 1), (5001, 2), (5002, 3), (10_000, 4))
        )
    )
    deleted_keys_df = make_df((1, 0), (5001, 0), (10_000, 0)).select("k")
    write_shuffles = track_write_shuffles(monkeypatch)
    table.merge(make_df(), ["k"])
    table.merge(
        build_replacement_changes(
            deleted_keys_df, make_df((None, 5), (2, 6), (2, 6), (5002, None))
        ),
        ["k"],
    )
    expected = {(None, 5): 1, (2, 6): 2, (5000, 1): 2, (5002, None): 1}
    assert bag(table.read().filter("k not between 3 and 4999 or k is null")) == expected
    assert len(write_shuffles) == 1

    table.merge(make_df((15_000, 7)), ["k"])
    expected[15_000, 7] = 1
    assert bag(table.read().filter("k not between 3 and 4999 or k is null")) == expected


def test_merge_patches_table_when_journal_has_no_row_counts(spark, folder):
    table = Table(folder, partition_by_hash("k", 1))
    journal = Journal(folder / "_journal")
    table.replace(spark.range(5000).selectExpr("id as k", "0 as x"))
    for change in [(0, 7), (1, 8)]:
        table.merge(create_local_df(spark, [change], "k long, x int"), ["k"])
        _, entry = journal.last()
        journal.append(
            {name: entry[name] for name in entry.keys() - {"sizes", "changed"}}
        )
    assert bag(table.read().filter("k < 3")) == bag([(0, 7), (1, 8), (2, 0)])
    assert count_written_rows(folder) < 5100


def test_key_lookup_scans_patched_table_once(spark, folder):
    def materialize_spy(df):
        scan_counts.append(count_scanned_rows(df))
        return materialize(df)

    table = Table(folder, partition_by_hash("k", 1))
    scan_counts = []
    table.replace(spark.range(10_000).selectExpr("nullif(id div 2, 0) as k", "3 as at"))
    changes = [
        (None, 5, False),
        (1, 5, True),
        (2, 5, False),
        (3, 1, True),
        (4, None, True),
    ]
    changes += [(9, 5, False), (-1, 5, False)]
    table.merge(
        create_local_df(spark, changes, "k long, at int, is_deleted boolean"),
        ["k"],
        ["at"],
    )
    keys_df = create_local_df(
        spark, [(k,) for k in (None, -1, 1, 2, 2, 3, 4, 5)], "k long"
    )
    result_df = lookup_rows_by_keys(table, keys_df, None, materialize_spy)
    assert sum(scan_counts) + count_scanned_rows(result_df) < 11_000
    assert bag(result_df) == {(-1, 5): 1, (2, 5): 1, (3, 3): 2, (4, 3): 2, (5, 3): 2}
    assert lookup_rows_by_keys(table, keys_df.limit(0), None).isEmpty()


def test_key_lookup_skips_materialization_unless_base_rows_may_be_newer_than_patch(
    spark, folder
):
    def merge(*rows):
        changes_df = create_local_df(
            spark, rows, "k long, s string, x int, at int, is_deleted boolean"
        )
        table.merge(changes_df, ["k", "s"], ["at"])

    table = Table(folder, partition_by_hash("k", 1))
    source_expr = "if(id % 4 = 0, 'a', null) as s"
    table.replace(
        spark.range(8000).selectExpr("nullif(id div 4, 0) as k", source_expr, "0 as x")
    )
    merge((1, None, 7, 5, False), (1, None, 7, 5, False), (2, "a", 0, 5, True))
    merge((None, "a", 7, 5, False), (2, "a", 8, 4, False), (3, None, None, None, False))
    keys_df = create_local_df(spark, [(k,) for k in (None, 1, 2, 2, 3)], "k long")
    result_df = lookup_rows_by_keys(
        table, keys_df, None, lambda _: pytest.fail("the rows were copied")
    )
    expected = {(1, None, 7): 2, (2, None, 0): 3, (3, None, None): 1}
    expected |= {(1, "a", 0): 1, (3, "a", 0): 1}
    assert count_scanned_rows(result_df) < 8100 and bag(result_df) == expected

    merge(*((k, "b", 1, 5, False) for k in range(10, 3000)))
    merge((1, None, 9, 4, True), (2, "a", 9, 4, False))
    assert bag(lookup_rows_by_keys(table, keys_df, None)) == expected
    journal = Journal(folder / "_journal")
    journal.append(
        {name: value for name, value in journal.last()[1].items() if name != "unmerged"}
    )
    assert bag(table.read().filter("k <= 3")) == expected


def test_unordered_changes_are_not_shuffled_for_join(spark):
    target_df = create_local_df(
        spark, [(None, 0), (1, 0), (2, 0), (2, 0)], "k long, x int"
    )
    changes_df = spark.range(2000).selectExpr("nullif(id % 2, 0) as k", "1 as x")
    with without_automatic_broadcasts(spark):
        merged_df = merge_changes(target_df, changes_df, ["k"])
        assert count_shuffled_rows(merged_df) < 1000
    assert bag(merged_df) == {(None, 1): 1000, (1, 1): 1000, (2, 0): 2}
    assert bag(merge_changes(target_df, changes_df.limit(0), ["k"])) == bag(target_df)


def test_listing_dozens_of_partitions_launches_no_spark_job(spark, folder):
    Table(folder, "id").replace(spark.range(40))
    session = spark.newSession()
    tracker = spark.sparkContext.statusTracker()
    session.conf.unset("spark.sql.sources.parallelPartitionDiscovery.threshold")

    def get_last_job_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return max(tracker.getJobIdsForGroup())

    initial_state = get_last_job_id(), session.conf.getAll
    df = Table(Location(session, folder.uri)).read()
    assert (get_last_job_id(), session.conf.getAll) == initial_state
    assert df.sparkSession is session and df.count() == 40


def test_stream_does_not_rewrite_large_month_partitions_per_batch(
    spark, wide_dir, folder
):
    refreshed_df = catalog()["stream_fact_refresh"](spark, wide_dir, folder.uri)
    assert bag(refreshed_df.select("country_code", "demand_twh")) == {("C1", 8.0): 1}
    for table in (FACT, DEMAND.staging_model):
        assert count_written_rows(folder / "warehouse" / table) < 1.1 * NUM_COUNTRIES


def test_flagging_refreshed_rows_does_not_shuffle_fact_table(spark, wide_dir):
    fact_df = catalog()["incremental_fact_refresh"](spark, wide_dir)
    assert count_shuffled_rows(fact_df) < NUM_COUNTRIES / 10
    expected = {(False, 1.0): NUM_COUNTRIES - 2, (True, 8.0): 1}
    assert bag(fact_df.select("refreshed", "demand_twh")) == expected


def test_flagging_refreshed_rows_applies_patches_once(spark, wide_dir):
    assert (
        count_scanned_rows(catalog()["incremental_fact_refresh"](spark, wide_dir))
        < 2.1 * NUM_COUNTRIES
    )


def test_split_returns_each_row_once_regardless_of_patched_keys(spark, folder):
    table = Table(folder, "coalesce(k div 2500, 0)")
    table.replace(spark.range(5010).selectExpr("nullif(id div 2, 0) as k", "0 as x"))
    changes = [
        (None, 5, False),
        (1, 0, True),
        (2, None, False),
        (-1, 5, False),
        (-1, 5, False),
    ]
    changes += [(2501, 0, True), (2502, 5, False)]
    table.merge(
        create_local_df(spark, changes, "k long, x int, is_deleted boolean"), ["k"]
    )
    all_rows = bag(table.read())
    for lookup_keys in [(None, 2, 3, 3, 2502), ()]:
        keys_df = create_local_df(spark, [(k,) for k in lookup_keys], "k long")
        candidate_rows, unmatched_rows = map(
            bag, table.split(keys_df, len(lookup_keys))
        )
        assert candidate_rows + unmatched_rows == all_rows and len(candidate_rows) < 50
        assert not any(k in lookup_keys for k, _ in unmatched_rows)


def test_upsert_does_not_rewrite_unchanged_rows(spark, wide_dir, folder):
    records_df = catalog()["upsert_revisions"](spark, wide_dir, folder.uri)
    demand_df = records_df.filter("dataset = 'demand'").select("reading", "revision_id")
    assert bag(demand_df) == {(1.0, None): NUM_COUNTRIES - 2, (8.0, 1): 1}
    assert (
        count_written_rows(folder / "warehouse" / DEMAND.staging_model)
        < 1.1 * NUM_COUNTRIES
    )


def test_upsert_does_not_shuffle_individual_staged_rows(spark, wide_dir, monkeypatch):
    write_shuffles = track_write_shuffles(monkeypatch)
    assert (
        catalog()["upsert_revisions"](spark, wide_dir).count() == 4 * NUM_COUNTRIES - 1
    )
    assert sum(write_shuffles.values()) < NUM_COUNTRIES / 10
