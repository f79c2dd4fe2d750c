"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from gridpanel.plans import catalog, shared
from gridpanel.sources.inputs import expected_countries
from gridpanel.warehouse.profiles import validate_raw


@pytest.fixture
def explain(spark, odd_dir, capsys):
    """Yield a function that returns a query's physical plan with auto-broadcast joins disabled."""

    def get_physical_plan(query_name):
        catalog()[query_name](spark, odd_dir).explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield get_physical_plan
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        ("stg_electricity_generation", 0),
        ("audit_landing", 0),
        ("int_generation_monthly", 1),
        ("extract_summary", 1),
        ("country_set_diff", 1),
        ("missing_emissions", 4),
        ("transition_summary", 5),
        ("trade_position_spells", 5),
        ("mix_correlations", 5),
        ("model_table", 5),
        ("country_leaders", 6),
        ("fct_country_monthly_energy", 4),
        ("fct_carbon_intensity_forecast", 5),
        ("emissions_decomposition", 3),
        ("encode_features", 3),
        ("ridge_forecast", 1),
        ("next_month_forecast", 3),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    explain, query, shuffles
):
    plan = explain(query)
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|BatchEvalPython", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(explain):
    plan = explain("country_summary")
    assert not re.search("share_of_|emissions_mtco2", plan)
    assert len(re.findall(r"PushedFilters: \[[^]]*is_aggregate_entity", plan)) == 4


@pytest.mark.parametrize("query", ["audit_landing", "extract_summary"])
def test_json_payload_is_parsed_once(explain, query):
    assert explain(query).count("from_json") == 1


@pytest.mark.parametrize("query", ["extract_summary", "country_leaders"])
def test_window_group_limit_applies_before_shuffle(explain, query):
    assert re.search("WindowGroupLimit.*Partial", explain(query))


def test_reading_does_not_modify_session_config(spark, odd_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.constraintPropagation.enabled")
    original_conf = session.conf.getAll
    catalog()["stg_electricity_demand"](session, odd_dir).count()
    assert session.conf.getAll == original_conf


def test_validation_scans_raw_records_once(spark, odd_dir, folder):
    raw_df = shared.raw_records(spark, odd_dir)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    instrumented_df = raw_df.mapInArrow(count_rows, raw_df.schema)
    validate_raw(instrumented_df, expected_countries(spark, odd_dir), folder)
    assert rows_scanned.value == raw_df.count()
