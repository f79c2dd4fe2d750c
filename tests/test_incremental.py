"""Tests that incremental and streaming updates match a full rebuild, including after crashes."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from gridpanel.datasets import CARBON_INTENSITY, COUNTRY_MONTH_KEY, DEMAND, GENERATION
from gridpanel.plans import revisions, shared, streams
from gridpanel.sources.inputs import API_RESPONSES_SCHEMA, RECORD_REVISIONS_SCHEMA
from gridpanel.sources.tables import Table
from gridpanel.streaming import consumers
from gridpanel.streaming.feeds import run_available_now, read_feed
from gridpanel.warehouse.models import FACT
from gridpanel.warehouse.revisions import (
    IncrementalWarehouse,
    clean_revisions,
    latest_revisions,
)
from tests.helpers import (
    bag,
    run_reference_sql,
    make_valid_inputs,
    local_path,
    make_record,
    make_response,
    make_revision,
    write_inputs,
)


@pytest.fixture(scope="module")
def refreshed_fact(odd_dir, revised_dir):
    def iter_keys(table):
        return zip(
            *(table[name].to_pylist() for name in COUNTRY_MONTH_KEY), strict=True
        )

    fact = run_reference_sql(FACT, revised_dir)
    revised_keys = set(iter_keys(run_reference_sql("latest_revisions", odd_dir)))
    return fact.append_column(
        "refreshed", pa.array(key in revised_keys for key in iter_keys(fact))
    )


@pytest.fixture
def crash_after_merge_into(monkeypatch):
    """Return a function that makes the next merge into the named table apply and then raise."""
    original_merge = Table.merge

    def inject_crash(table_name):
        def merge_then_crash(table, *args):
            original_merge(table, *args)
            if table.folder.name == table_name:
                monkeypatch.setattr(Table, "merge", original_merge)
                raise OSError("crashed")

        monkeypatch.setattr(Table, "merge", merge_then_crash)

    return inject_crash


def run_with_crash(folder, schema, consumer, first_batch, *later_batches):
    """Stream the batches in order, expecting the first to crash before commit and be replayed."""

    def run_batch(rows):
        folder.spark.createDataFrame(rows, schema).coalesce(1).write.mode(
            "append"
        ).parquet(feed.uri)
        run_available_now(
            consumer(read_feed(feed, schema, maxFilesPerTrigger=1)),
            folder / "checkpoint",
        )

    feed = folder / "feed"
    with pytest.raises(StreamingQueryException, match="crashed"):
        run_batch(first_batch)
    for rows in later_batches:
        run_batch(rows)


def test_totals_count_duplicate_rows_but_not_replayed_batches(
    folder, crash_after_merge_into
):
    totals = Table(folder / "totals")
    row = make_record(GENERATION, None, "2024-01-01", 2.0, "Wind")
    crash_after_merge_into("totals")
    run_with_crash(
        folder,
        GENERATION.raw_schema,
        lambda s: consumers.roll_up_generation(s, totals),
        [row, row],
        [row],
    )
    assert bag(totals.read().select("renewable_generation_twh", "record_count")) == {
        (6, 3): 1
    }


def test_feed_quality_counts_redelivered_revision_once(
    spark, folder, crash_after_merge_into
):
    daily_metrics = Table(folder / "daily")
    expected_countries = spark.createDataFrame([("AAA",)], "entity_code string")
    first, second = (
        make_revision(n, "demand", code, "2024-01-01", 1.0)
        for n, code in enumerate(["aaa", "B"])
    )
    crash_after_merge_into("daily")
    run_with_crash(
        folder,
        RECORD_REVISIONS_SCHEMA,
        lambda s: consumers.measure_feed_quality(s, expected_countries, daily_metrics),
        [first],
        [first, second],
    )
    assert bag(daily_metrics.read().select("revisions", "unexpected_codes")) == {
        (2, 1): 1
    }


def test_out_of_order_response_does_not_overwrite_newer_file(
    folder, crash_after_merge_into
):
    def make_demand_response(hour, *readings):
        return make_response(
            hour,
            "demand",
            [make_record(DEMAND, "A", "2024-01-01", r) for r in readings],
            hour,
        )

    crash_after_merge_into(DEMAND.raw_table)
    batches = (
        [make_demand_response(2, 1, 1, 2), make_response(9, "demand", "", 9)],
        [make_demand_response(5, 3, 3)],
        [make_demand_response(4, 4)],
    )
    run_with_crash(
        folder,
        API_RESPONSES_SCHEMA,
        lambda s: consumers.ingest_responses(s, folder),
        *batches,
    )
    assert bag(Table(folder / DEMAND.raw_table).read().select("demand_twh")) == {
        (3,): 2
    }
    assert bag(
        Table(folder / consumers.REJECTED_RESPONSES).read().select("status")
    ) == {("empty",): 1}


def test_out_of_order_revision_does_not_undo_withdrawal(
    spark, tmp_path, folder, crash_after_merge_into
):
    warehouse = IncrementalWarehouse(folder)
    live_forecast = Table(folder / "live")
    staged_df = shared.load_staged(
        spark, write_inputs(tmp_path, make_valid_inputs()), CARBON_INTENSITY
    )
    warehouse.start_staging({CARBON_INTENSITY: staged_df}, "first")
    withdrawal = make_revision(
        1, "carbon_intensity", "AAA", "2024-12-01", None, hour=5, is_withdrawn=True
    )
    stale_revision = make_revision(
        2, "carbon_intensity", "AAA", "2024-12-01", 99.0, hour=1
    )
    crash_after_merge_into(CARBON_INTENSITY.staging_model)
    run_with_crash(
        folder,
        RECORD_REVISIONS_SCHEMA,
        lambda s: consumers.forecast_next_month(s, warehouse, live_forecast),
        [withdrawal],
        [stale_revision],
    )
    assert dict(live_forecast.read().select("country_code", "predicted").collect()) == {
        "AAA": 11,
        "BBB": 12,
    }


def test_revisions_accumulate_until_new_extract_arrives(spark, tmp_path, folder):
    def refresh_and_get_totals():
        fact = revisions.incremental_fact_refresh(
            spark, str(tmp_path / "in"), folder.uri
        )
        return fact.agg(F.sum("demand_twh"), count_if("refreshed")).first()[:]

    def write_revised_inputs(dir_name, code):
        overrides = {
            "record_revisions": [make_revision(1, "demand", code, "2024-10-01", 110.0)]
        }
        return write_inputs(tmp_path / dir_name, make_valid_inputs() | overrides)

    write_revised_inputs("in", "AAA")
    assert refresh_and_get_totals() == (166, 1)
    shutil.copy(
        f"{write_revised_inputs('later', 'BBB')}/record_revisions.parquet",
        tmp_path / "in",
    )
    assert refresh_and_get_totals() == (266, 1)
    write_revised_inputs("in", "BBB")
    assert refresh_and_get_totals() == (166, 1)


def test_revision_reads_and_writes_only_affected_month_partition(
    spark, tmp_path, folder, capsys
):
    warehouse = IncrementalWarehouse(folder)
    warehouse.start_staging(
        shared.load_all_staged(spark, write_inputs(tmp_path, make_valid_inputs())),
        "first",
    )
    warehouse.start_fact()
    original_files = {
        path: path.read_bytes() for path in local_path(folder).rglob("*.parquet")
    }
    for path in original_files:
        if path.parent.name != "part=202411":
            path.write_bytes(b"unreadable on purpose")

    revision_rows = [make_revision(1, "demand", "AAA", "2024-11-01", 111.0)]
    latest_df = latest_revisions(
        clean_revisions(spark.createDataFrame(revision_rows, RECORD_REVISIONS_SCHEMA))
    )
    warehouse.upsert(latest_df)
    warehouse.refresh_fact(latest_df)
    new_files = set(local_path(folder).rglob("*.parquet")) - set(original_files)
    assert {path.parent.name for path in new_files} == {"part=202411"}

    for path, content in original_files.items():
        path.write_bytes(content)
    for table in (warehouse.fact, warehouse.staging(DEMAND)):
        assert table.read().agg(F.sum("demand_twh")).first()[0] == 166
        table.read().explain()
        assert "Join" not in capsys.readouterr().out


def test_rerun_resumes_crashed_stream_and_processes_only_new_files(
    spark, tmp_path, folder, crash_after_merge_into
):
    def run_and_count_records():
        totals = streams.stream_generation_rollup(spark, data_dir, folder.uri)
        return totals.agg(F.sum("record_count")).first()[0]

    data_dir = write_inputs(tmp_path, make_valid_inputs(), folders=True)
    table = Table(folder / "warehouse/generation_totals")
    source = f"{GENERATION.raw_table}.parquet"
    crash_after_merge_into("generation_totals")
    with pytest.raises(StreamingQueryException, match="crashed"):
        run_and_count_records()
    edition = table.edition
    assert run_and_count_records() == 12
    pq.write_table(
        pq.read_table(tmp_path / source)[:5], tmp_path / source / "added.parquet"
    )
    assert run_and_count_records() == 17 and table.edition == edition
