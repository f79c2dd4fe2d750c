"""Tests for applying revisions to non-materialized models."""

from gridpanel.analysis.panel import build_panel_from_staging
from gridpanel.datasets import DATASETS, GENERATION
from gridpanel.operators.changes import apply_changes
from gridpanel.plans import forecasting, shared
from gridpanel.sources.inputs import record_revisions
from gridpanel.warehouse.revisions import (
    clean_revisions,
    latest_revisions,
    apply_revisions,
)
from tests import helpers


def test_unchanged_rows_are_not_shuffled(spark):
    target_df = spark.range(20_000).selectExpr("id as k", "0 as x")
    changes_df = spark.range(-5, 5).selectExpr(
        "id as k", "1 as x", "id = 0 as is_deleted"
    )
    merged_df = apply_changes(target_df, changes_df, ["k"])
    with helpers.without_automatic_broadcasts(spark):
        assert helpers.count_shuffled_rows(merged_df) < 1000
    assert helpers.bag(merged_df.select("x")) == {(0,): 19_995, (1,): 9}


def test_revised_panel_aggregates_sources_before_shuffle(spark, tmp_path):
    records = [
        helpers.make_record(GENERATION, "AAA", "2024-11-01", 1.0, f"S{n}")
        for n in range(3000)
    ]
    revisions = [
        helpers.make_revision(1, "generation", "AAA", "2024-11-01", 6.0, series="S1")
    ]
    inputs = helpers.make_valid_inputs() | {
        GENERATION.raw_table: records,
        "record_revisions": revisions,
    }
    data_dir = helpers.write_inputs(tmp_path, inputs)
    latest_df = latest_revisions(clean_revisions(record_revisions(spark, data_dir)))
    panel_df = build_panel_from_staging(
        apply_revisions(shared.load_all_staged(spark, data_dir), latest_df)
    )
    supply_df = panel_df.select("electricity_supply_twh").dropna()
    with helpers.without_automatic_broadcasts(spark):
        assert helpers.count_shuffled_rows(supply_df) < 300
    assert helpers.bag(supply_df) == {(3005.0,): 1}


def test_monitoring_recomputes_only_revised_months(spark, tmp_path, monkeypatch):
    # Two years of data for synthetic countries; one country gets a correction and a new month.
    months = [
        f"{year}-{month:02}-01" for year in (2023, 2024) for month in range(1, 13)
    ]
    keys = [(f"C{i}", month) for i in range(100) for month in months]
    inputs = {
        d.raw_table: [
            helpers.make_record(d, *key, 1.0 + n % 7, "Wind")
            for n, key in enumerate(keys)
        ]
        for d in DATASETS
    }
    inputs["record_revisions"] = [
        helpers.make_revision(1, "carbon_intensity", "C1", "2024-12-01", 40.0),
        helpers.make_revision(2, "carbon_intensity", "C1", "2025-01-01", 50.0),
        helpers.make_revision(3, "demand", "C1", "2025-01-01", 3.0),
    ]
    data_dir = helpers.write_inputs(tmp_path, inputs)
    shuffled_row_counts = helpers.track_write_shuffles(monkeypatch)
    scored_df = forecasting.forecast_monitoring(spark, data_dir)
    actual = helpers.bag(scored_df.select("country_code", "actual", "persistence"))
    assert actual == {("C1", 50, 40): 1}
    # Expect one shuffle per dataset, plus one each for the pre- and post-revision features.
    assert sum(shuffled_row_counts.values()) < 7 * len(keys)


def test_shuffle_partitions_scale_with_record_count(spark, tmp_path, monkeypatch):
    data_dir = helpers.write_inputs(tmp_path, helpers.make_valid_inputs())
    original_conf = spark.conf.getAll
    monkeypatch.setattr(shared, "RECORDS_PER_SHUFFLE_TASK", 2)
    session = shared.session_for_extract(spark, data_dir)
    assert (
        session.conf.get("spark.sql.shuffle.partitions") == "19"
        and spark.conf.getAll == original_conf
    )
