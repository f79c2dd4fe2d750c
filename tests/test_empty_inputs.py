"""Tests that plans handle empty input tables."""

import pytest

from gridpanel.plans import catalog
from tests.helpers import write_inputs

# Reports with a fixed row count. All other results are empty.
FIXED_ROW_COUNTS = {
    "monthly_refresh_restart": 6,
    "rehearse_publish_run": 12,
    "build_warehouse": 10,
    "gated_warehouse_build": 10,
    "validate_raw_tables": 52,
    "approx_raw_profile": 4,
    "quality_report": 95,
    "fact_table_info": 20,
    "split_summary": 3,
    "expanding_folds": 4,
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, run_ahead):
    empty_dir = write_inputs(tmp_path_factory.mktemp("empty"), {})
    return run_ahead(lambda name: catalog()[name](spark, empty_dir).collect())


@pytest.mark.parametrize("name", [name for name in catalog() if name != "publish_run"])
def test_plan_runs_on_empty_tables(results, name):
    assert len(results[name].result()) == FIXED_ROW_COUNTS.get(name, 0)
