"""Tests for warehouse models and their assertions, using hand-computed cases and the edge-case sample."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import expr

from gridpanel.datasets import CARBON_INTENSITY, DEMAND, GENERATION, INTENSITY
from gridpanel.operators.assertions import RowRule, run_assertions
from gridpanel.operators.rows import create_local_df
from gridpanel.plans import quality, shared, warehouse
from gridpanel.settings import DEFAULTS
from gridpanel.sources.inputs import expected_countries
from gridpanel.sources.tables import Table
from gridpanel.warehouse.build import QUARANTINE, build
from gridpanel.warehouse.marts import (
    ABSOLUTE_ERROR,
    ERROR,
    PREDICTED,
    persistence_forecast,
)
from gridpanel.warehouse.models import DIM_COUNTRY, DIM_MONTH, FACT, FORECAST, MODELS
from gridpanel.warehouse.rules import WAREHOUSE_RULES
from tests.helpers import (
    bag,
    run_reference_sql,
    make_valid_inputs,
    make_record,
    write_inputs,
)

# Per country: generation by source, demand, and the expected indicators (three shares, import dependence, supply gap).
MIXES = {
    "IMPORTER": (
        {"Solar": 2, "Wind": 3, "Gas": 4, "Nuclear": 1, "Net imports": 2},
        12.5,
        (50, 40, 10, 16, -0.5),
    ),
    "EXPORTER": (
        {"Hydro": 5, "Nuclear": 45, "Net imports": -10},
        40,
        (10, 0, 90, -25, 0),
    ),
    "IMPORTS": ({"Net imports": 3}, 3, (None, None, None, 100, 0)),
    "TIDAL": ({"Wind": 6, "Tidal": 2}, 8, (75, 0, 0, 0, 0)),
    "UNNAMED": ({"Coal": 4, None: 1}, 0, (0, 100, 0, None, 5)),
    "DEMAND": ({}, 7, (None,) * 5),
}


def test_indicators_match_hand_computed_values(spark, tmp_path):
    month = "2020-01-01"
    rows = {
        DEMAND.raw_table: [],
        GENERATION.raw_table: [make_record(GENERATION, "ALONE", month, 1, "Gas")],
    }
    for code, (mix, demand, _) in MIXES.items():
        rows[DEMAND.raw_table].append(make_record(DEMAND, code, month, demand))
        rows[GENERATION.raw_table] += [
            make_record(GENERATION, code, month, mix[s], s) for s in mix
        ]
    data_dir = write_inputs(tmp_path, rows)

    fact_rows = warehouse.fct_country_monthly_energy(spark, data_dir).collect()
    assert {row.country_code: row[-5:] for row in fact_rows} == {
        code: MIXES[code][2] for code in MIXES
    }
    violations = quality.fact_rule_violations(spark, data_dir).collect()
    assert {row.country_code for row in violations} == {"TIDAL", "UNNAMED"}
    tidal_settings = replace(
        DEFAULTS, renewable_sources=(*DEFAULTS.renewable_sources, "Tidal")
    )
    assert quality.fact_rule_violations(spark, data_dir, tidal_settings).count() == 1


def test_forecast_carries_last_value_across_null_and_missing_months(spark):
    series = {
        (2022, 11): 300,
        (2022, 12): 320,
        (2023, 1): None,
        (2023, 2): 290,
        (2025, 1): 250,
    }
    rows = [("AAA", date(*month, 1), value) for month, value in series.items()]
    fact_df = create_local_df(
        spark, rows, f"country_code string, month date, {INTENSITY} double"
    )
    forecast_df = persistence_forecast(fact_df).select(
        PREDICTED, ERROR, "evaluation_split"
    )
    assert bag(forecast_df) == bag(
        [
            (300, 20, "Training history"),
            (320, -30, "Validation"),
            (290, -40, "Final test"),
        ]
    )


def test_quality_report_counts_match_violation_queries(spark, odd_dir):
    violation_queries = {
        "not_null": ("null_violations", None),
        "accepted_values": ("accepted_value_violations", None),
        "unique": ("unique_violations", None),
        "relationships": ("forecast_orphan_keys", FORECAST),
        "grain": ("grain_violations", None),
    }
    expected = Counter(
        (model or row["model"], rule, row.get("column_name"))
        for rule, (query_name, model) in violation_queries.items()
        for row in run_reference_sql(query_name, odd_dir).to_pylist()
    )
    expected[FACT, "business_rules", None] = len(
        run_reference_sql("fact_rule_violations", odd_dir)
    )
    expected[FORECAST, "business_rules", None] = len(
        run_reference_sql("forecast_rule_violations", odd_dir)
    )

    report_rows = quality.quality_report(spark, odd_dir).collect()
    assert {row[:3]: row.failures for row in report_rows if not row.passed} == expected
    rule_counts = Counter(rule for _, rule, _ in {row[:3] for row in report_rows})
    assert [rule_counts[rule] for rule in (*violation_queries, "business_rules")] == [
        66,
        12,
        5,
        2,
        8,
        2,
    ]


@pytest.fixture(scope="module")
def clean_models(spark, tmp_path_factory):
    data_dir = write_inputs(tmp_path_factory.mktemp("clean"), make_valid_inputs())
    models = build(
        shared.load_all_staged(spark, data_dir), shared.warehouse(spark, None)
    )
    return models | {"expected_countries": expected_countries(spark, data_dir)}


@pytest.mark.parametrize(
    ("model", "column", "spoiled", "expected"),
    [
        (FORECAST, PREDICTED, f"{PREDICTED} + 0.01", {"business_rules": 4}),
        (FORECAST, ABSOLUTE_ERROR, "-1D", {"business_rules": 4}),
        (
            FORECAST,
            "squared_error",
            "if(country_code = 'AAA', 2D, null)",
            {"business_rules": 2, "not_null": 2},
        ),
        (
            FORECAST,
            "month",
            "date'2030-01-01'",
            {"business_rules": 4, "relationships": 4, "grain": 2},
        ),
        (FORECAST, "forecast_method", "'Guess'", {"accepted_values": 1}),
        (
            DIM_MONTH,
            "calendar_month_number",
            "calendar_month_number + 2",
            {"accepted_values": 2},
        ),
        (DIM_MONTH, "month_start", "date(null)", {"not_null": 3}),
        (DIM_COUNTRY, "country_code", "'ZZZ'", {"accepted_values": 1, "unique": 1}),
    ],
)
def test_corrupted_marts_fail_only_expected_rules(
    clean_models, model, column, spoiled, expected
):
    tables = clean_models | {
        model: clean_models[model].withColumn(column, expr(spoiled))
    }
    rules = {
        (rule.rule, rule.column): rule
        for rule in WAREHOUSE_RULES
        if rule.model == model
    }
    failed_assertions = [
        row for row in run_assertions(tables, [*rules.values()]) if not row.passed
    ]
    assert {row.rule: row.failures for row in failed_assertions} == expected
    for row in failed_assertions:
        assert (
            rules[row.rule, row.column_name].violations(tables).count() == row.failures
        )


def test_run_assertions_supports_custom_rules(clean_models):
    report = run_assertions(
        clean_models, [RowRule(FACT, "demand_twh > 11", rule="small_demand")]
    )
    assert bag(report) == {(FACT, "small_demand", None, 2, False): 1}


def test_models_can_be_queried_by_name(spark, tmp_path):
    warehouse.build_warehouse(spark, write_inputs(tmp_path, make_valid_inputs()))
    assert all(spark.catalog.tableExists(name) for name in MODELS)
    assert (
        spark.sql(
            "select sum(fossil_generation_twh) from int_generation_monthly"
        ).first()[0]
        == 66
    )


def test_quality_gate_stops_at_first_failure_and_preserves_existing_marts(
    spark, tmp_path, folder
):
    def run_gated_build(name, dataset=DEMAND, *extra_records):
        rows = make_valid_inputs()
        rows[dataset.raw_table] += extra_records
        result_df = warehouse.gated_warehouse_build(
            spark, write_inputs(tmp_path / name, rows), folder.uri
        )
        failed_or_skipped = {
            row.model: row[1:5] for row in result_df.collect() if row.status != "passed"
        }
        assert bag(result_df.select("export_allowed")) == {(not failed_or_skipped,): 10}
        return failed_or_skipped

    skipped = ("skipped", None, None, None)
    assert run_gated_build("clean") == {}
    duplicate = make_record(CARBON_INTENSITY, "AAA", "2024-10-01", None)
    assert run_gated_build("repeat", CARBON_INTENSITY, duplicate, duplicate) == {
        CARBON_INTENSITY.staging_model: ("failed", 8, 2, 3),
        **dict.fromkeys((FACT, DIM_MONTH, FORECAST), skipped),
    }
    assert Table(folder / "warehouse" / FACT).read().count() == 6
    assert run_gated_build(
        "tidal", GENERATION, make_record(GENERATION, "AAA", "2024-10-01", 5.0, "Tidal")
    ) == {
        FACT: ("failed", 6, 1, 1),
        **dict.fromkeys((DIM_MONTH, FORECAST), skipped),
    }


def test_forecast_excludes_quarantined_rows(spark, tmp_path, folder):
    rows = make_valid_inputs()
    rows[GENERATION.raw_table].append(
        make_record(GENERATION, "AAA", "2024-11-01", 5.0, "Tidal")
    )
    quality.quarantine_fact_rows(spark, write_inputs(tmp_path, rows), folder.uri)
    fact_df, quarantined_df, forecast_df = (
        Table(folder / "warehouse" / name).read()
        for name in (FACT, QUARANTINE, FORECAST)
    )
    assert (fact_df.count(), bag(quarantined_df.select("verdict"))) == (
        5,
        {("business_rule",): 1},
    )
    assert bag(forecast_df.filter("country_code = 'AAA'").select(PREDICTED, ERROR)) == {
        (10, 2): 1
    }
