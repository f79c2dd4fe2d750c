"""Tests that rerunning a job in the same folder on a new extract matches a fresh run."""

import inspect
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridpanel.datasets import DATASETS, DEMAND, GENERATION
from gridpanel.plans import analysis, catalog, ingest, quality, revisions
from tests.helpers import (
    assert_same_rows,
    bag,
    make_valid_inputs,
    make_record,
    make_response,
    make_revision,
    write_inputs,
)

# All jobs that persist state, except verify_landing, which is meant to report on the prior landing.
JOBS = {
    name: plan
    for name, plan in catalog().items()
    if "folder" in inspect.signature(plan).parameters
    and plan is not ingest.verify_landing
}


def extract(country_codes, factor):
    """Build valid, scaled inputs for the given countries, revising the first one's intensity."""
    inputs = make_valid_inputs()
    for dataset in DATASETS:
        selected_rows = (
            row
            for row in inputs[dataset.raw_table]
            if row["entity_code"] in country_codes
        )
        reading_col = dataset.raw_reading
        inputs[dataset.raw_table] = [
            row | {reading_col: factor * row[reading_col]} for row in selected_rows
        ]
    inputs["api_responses"] = [
        make_response(n, d.name, inputs[d.raw_table]) for n, d in enumerate(DATASETS)
    ]
    revision = make_revision(
        factor,
        "carbon_intensity",
        country_codes[0],
        "2024-11-01",
        7.0,
        hour=24 * factor,
    )
    return inputs | {"record_revisions": [revision]}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, run_ahead):
    root = tmp_path_factory.mktemp("again")

    def run_job(name):
        data_dir = root / name / "in"
        job_dir = str(root / name / "job")
        JOBS[name](
            spark, write_inputs(data_dir, extract(["BBB", "AAA"], 1)), job_dir
        ).collect()
        rerun_result = JOBS[name](
            spark, write_inputs(data_dir, extract(["AAA"], 2)), job_dir
        ).toArrow()
        return rerun_result, JOBS[name](spark, str(data_dir)).toArrow()

    return run_ahead(run_job)


@pytest.mark.parametrize("name", JOBS)
def test_rerun_matches_fresh_run(results, name):
    assert_same_rows(*results[name].result())


def test_detects_overwrite_of_last_part_file(spark, tmp_path, folder):
    inputs = make_valid_inputs()
    demand = pa.Table.from_pylist(inputs[DEMAND.raw_table])
    data_dir = write_inputs(tmp_path / "in", inputs, folders=True)

    def write_part_and_sum_demand(part):
        pq.write_table(
            part, Path(data_dir, f"{DEMAND.raw_table}.parquet", "z-last.parquet")
        )
        upserted_df = revisions.upsert_revisions(spark, data_dir, folder.uri)
        return upserted_df.filter("dataset = 'demand'").agg(F.sum("reading")).first()[0]

    assert [write_part_and_sum_demand(demand[:count]) for count in (1, 3)] == [
        66 + 10,
        66 + 33,
    ]


def test_quarantine_preserves_rows_when_job_folder_is_input_folder(spark, tmp_path):
    inputs = make_valid_inputs()
    inputs[GENERATION.raw_table].append(
        make_record(GENERATION, "AAA", "2024-11-01", 5.0, "Tidal")
    )
    data_dir = write_inputs(tmp_path, inputs)
    for _ in range(2):
        verdicts_df = quality.quarantine_fact_rows(spark, data_dir, data_dir).select(
            "verdict"
        )
        assert bag(verdicts_df) == {("accepted",): 5, ("business_rule",): 1}


def test_reloading_raw_tables_invalidates_stored_fact_table(spark, tmp_path, folder):
    for factor in (1, 2):
        ingest.load_raw_tables(
            spark, write_inputs(tmp_path / "in", extract(["AAA"], factor)), folder.uri
        )
        panel_df = analysis.analysis_panel(spark, folder.uri, folder.uri)
        assert panel_df.agg(F.sum("demand_twh")).first()[0] == 33 * factor
