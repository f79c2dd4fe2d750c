"""The monthly job from end to end: success, refusal, restart and delivery."""

import json

import pytest

from gridpanel.__main__ import main
from gridpanel.datasets import DEMAND
from gridpanel.plans import analysis, monthly, quality
from gridpanel.sources.delivery import published_run_id
from gridpanel.warehouse.models import FACT, MARTS
from tests.helpers import (
    assert_same_rows,
    bag,
    run_reference_sql,
    make_valid_inputs,
    make_record,
    make_response,
    read_visible_files,
    write_inputs,
)


def test_a_good_run_is_delivered_and_a_bad_one_changes_nothing(
    spark, tmp_path, folder, caplog
):
    def run(data_dir, run_id):
        places = ((folder / "work").uri, (folder / "out").uri)
        return monthly.monthly_refresh(
            spark, data_dir, *places, prefix="/p/", run_id=run_id
        )

    rows = make_valid_inputs()
    rows["api_responses"].append(make_response(8, "demand", "<html>", hour=4))
    good = write_inputs(tmp_path / "good", rows)
    for _ in range(2):
        assert_same_rows(run(good, "first"), run_reference_sql(FACT, good))
    delivered = read_visible_files(folder / "out/p/latest")
    exported = read_visible_files(folder / "work/exports")
    assert delivered == read_visible_files(folder / "out/p/runs/first")
    assert (
        delivered["landing/demand/all.json"].decode()
        == rows["api_responses"][1]["payload"]
    )
    assert len({path.rpartition("/")[0] for path in delivered}) == 4 + 12 + 4
    for plan in (analysis.country_summary, quality.country_set_diff):
        assert_same_rows(
            plan(spark, (folder / "work").uri), run_reference_sql(plan.__name__, good)
        )

    unexpected = [*rows[DEMAND.raw_table], make_record(DEMAND, "ZZZ", "2024-10-01", 1)]
    rows["api_responses"].append(make_response(9, "demand", unexpected, hour=5))
    refused = run(write_inputs(tmp_path / "bad", rows), "second")
    assert_same_rows(refused, run_reference_sql(FACT, good).slice(0, 0))
    assert "stg_electricity_demand accepted_values country_code" in caplog.text
    assert read_visible_files(folder / "out/p/latest") == delivered
    assert read_visible_files(folder / "work/exports") == exported
    assert published_run_id(folder / "out/p/latest") == "first"
    assert not (folder / "out/p/runs/second").exists()


def inputs_with_demand_doubled():
    rows = make_valid_inputs()
    rows[DEMAND.raw_table] = [
        r | {"demand_twh": 2 * r["demand_twh"]} for r in rows[DEMAND.raw_table]
    ]
    rows["api_responses"].append(
        make_response(9, "demand", rows[DEMAND.raw_table], hour=5)
    )
    return rows


@pytest.mark.parametrize(
    ("plan", "runs"), [(monthly.monthly_refresh, 2), (monthly.publish_run, 4)]
)
def test_each_call_delivers_its_own_data_under_a_new_run_id(
    spark, tmp_path, folder, plan, runs
):
    def delivered_demand():
        fact = spark.read.parquet((folder / "gridpanel/latest/warehouse" / FACT).uri)
        return fact.groupBy().sum("demand_twh").first()[0]

    old, new = tmp_path / "old", tmp_path / "new"
    for place, rows, demand in (
        (old, make_valid_inputs(), 66),
        (new, inputs_with_demand_doubled(), 132),
    ):
        plan(spark, write_inputs(place, rows), destination=folder.uri)
        assert delivered_demand() == demand
    run_ids = sorted((folder / "gridpanel/runs").children())
    assert (
        len(run_ids) == runs
        and published_run_id(folder / "gridpanel/latest") == run_ids[-1]
    )
    with pytest.raises(ValueError, match="destination"):
        plan(spark, str(new), destination="")


def test_a_stopped_run_resumes_at_its_build_stage(spark, tmp_path):
    stages = monthly.monthly_refresh_restart(
        spark, write_inputs(tmp_path, make_valid_inputs())
    )
    assert list(map(tuple, stages.collect())) == [
        ("land", 1, "done", 1, 4),
        ("load", 2, "done", 1, 36),
        ("validate", 3, "done", 1, 36),
        ("build", 4, "done", 2, 15),
        ("export", 5, "done", 1, 15),
        ("publish", 6, "done", 1, 15),
    ]


def test_a_missing_dataset_fails_the_load_and_skips_the_rest(spark, tmp_path):
    rows = {"api_responses": make_valid_inputs()["api_responses"][1:]}
    stages = monthly.monthly_refresh_restart(
        spark, write_inputs(tmp_path, rows)
    ).collect()
    assert [row[2:] for row in stages] == [
        ("done", 1, 3),
        ("failed", 2, None),
        *[("skipped", 0, None)] * 4,
    ]


def test_export_totals_equal_those_of_the_marts(spark, odd_dir):
    totals = {
        row.mart: row for row in monthly.export_marts_csv(spark, odd_dir).collect()
    }
    for mart in MARTS:
        table = run_reference_sql(mart, odd_dir)
        cells = [cell for column in table.columns for cell in column.to_pylist()]
        assert totals[mart][1:] == (
            ",".join(table.schema.names),
            len(table),
            sum(cell in (None, "") for cell in cells),
            sum(len(cell) for cell in cells if isinstance(cell, str)),
            pytest.approx(
                sum(abs(cell) for cell in cells if isinstance(cell, float)), 1e-12
            ),
        )


def test_the_command_line_takes_settings_and_signals_failure(spark, tmp_path):
    data_dir = write_inputs(tmp_path, make_valid_inputs())
    settings = tmp_path / "s.json"
    output = tmp_path / "out"
    settings.write_text(
        json.dumps({"validation_start": "2024-12-01", "fossil_sources": ["Coal"]})
    )
    common = ["--data", data_dir, "--settings", str(settings)]
    assert (
        main(["fct_carbon_intensity_forecast", *common, "--output", str(output)]) == 0
    )
    splits = spark.read.parquet(str(output)).select("evaluation_split")
    assert bag(splits) == {("Training history",): 2, ("Validation",): 2}
    assert main(["gated_warehouse_build", *common]) == 1
