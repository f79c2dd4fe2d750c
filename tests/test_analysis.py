"""Tests for the analysis panel, approximation error bounds and the transition study."""

from datetime import date

import numpy as np
import pytest
from pandas.testing import assert_series_equal
from pyspark.sql.functions import col

from gridpanel.forecasting.features import (
    FEATURES,
    HISTORY_FEATURES,
    build_lag_features,
)
from gridpanel.plans import analysis, quality, shared, sql
from gridpanel.settings import DEFAULTS
from gridpanel.sources.tables import Table
from tests.helpers import assert_same_rows, run_reference_sql, local_path


def assert_quantile(estimate, values, quantile):
    assert np.isclose(values, estimate, rtol=0, atol=1e-9).any()
    assert np.mean(values < estimate - 1e-9) <= quantile + 0.005
    assert np.mean(values <= estimate + 1e-9) >= quantile - 0.005


def test_panel_from_staging_matches_panel_from_fact_table(spark, odd_dir):
    assert_same_rows(
        shared.load_panel(spark, odd_dir, DEFAULTS),
        run_reference_sql("analysis_panel", odd_dir),
    )


def test_lag_features_do_not_leak_current_or_future_months(spark, odd_dir):
    panel = spark.createDataFrame(run_reference_sql("analysis_panel", odd_dir))
    cutoff = date(2021, 6, 1)
    delta = (col("month") >= cutoff).cast("int")
    perturbed = panel.withColumns(
        {name: col(name) + delta for name, *_ in HISTORY_FEATURES.values()}
    )
    feature_dfs = (
        build_lag_features(df).where(col("month") <= cutoff)
        for df in (perturbed, panel)
    )
    assert_same_rows(
        *(df.select("country_code", "month", *FEATURES) for df in feature_dfs)
    )


def test_approx_profile_is_within_error_bounds(spark, larger_sample_dir):
    by_dataset = (
        run_reference_sql("raw_records", larger_sample_dir)
        .to_pandas()
        .groupby("dataset")
    )
    profile = quality.approx_raw_profile(spark, larger_sample_dir).collect()
    assert len(profile) == 4
    for row in profile:
        records = by_dataset.get_group(row.dataset)
        assert (row.row_count, row.null_readings) == (
            len(records),
            records.reading.isna().sum(),
        )
        assert row.countries == pytest.approx(records.entity_code.nunique(), 0.03)
        keys = records.drop_duplicates(["entity_code", "date", "series"])
        assert row.distinct_keys == pytest.approx(len(keys), 0.03)
        for estimate, quantile in zip(row[-3:], (0.01, 0.5, 0.99), strict=True):
            assert_quantile(estimate, records.reading.dropna(), quantile)


def test_transition_bands_are_within_error_bounds(spark, odd_dir):
    panel = (
        run_reference_sql("analysis_panel", odd_dir)
        .to_pandas()
        .query("in_comparable_period")
    )
    by_month = panel.groupby(panel.month.astype(str).str[:7])
    bands = analysis.approx_transition_bands(spark, odd_dir).collect()
    assert len(bands) == 2 * len(by_month)
    for row in bands:
        values = by_month.get_group(row.year_month)[row.metric].dropna()
        assert row.observations == len(values)
        for estimate, quantile in zip(row[-3:], (0.1, 0.5, 0.9), strict=True):
            assert_quantile(estimate, values, quantile)


def test_transition_study_writes_tables_and_scores_every_country(
    spark, odd_dir, folder
):
    def index_by_country(df):
        return df.toPandas().set_index("country_code")

    scorecard = index_by_country(
        analysis.energy_transition_study(spark, odd_dir, folder.uri)
    )
    study_dir = folder / "transition_study"
    tables = {
        path.name: Table(study_dir / path.name).read()
        for path in local_path(study_dir).iterdir()
    }
    assert len(tables) == 17 and not any(table.isEmpty() for table in tables.values())
    for name in tables.keys() & sql.names():
        assert_same_rows(tables[name], run_reference_sql(name, odd_dir))

    assert len(scorecard) == tables["country_summary"].count()
    sources = {
        "renewable_change_pp": index_by_country(
            tables["transition_summary"]
        ).renewable_change_pp,
        "fossil_pearson": index_by_country(
            tables["mix_correlations"].where("share = 'fossil'")
        ).pearson_correlation,
        "holdout_bias": index_by_country(
            tables["holdout_metrics"].where("split = 'Testing'")
        ).bias,
    }
    for column, source in sources.items():
        assert scorecard[column].hasnans
        assert_series_equal(
            scorecard[column], source.reindex(scorecard.index), check_names=False
        )
