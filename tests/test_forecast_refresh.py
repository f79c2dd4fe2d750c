"""Tests for change detection in the incremental forecast refresh."""

from pyspark.sql.functions import udf

from gridpanel.datasets import COUNTRY_MONTH_KEY
from gridpanel.plans import shared
from gridpanel.plans.revisions import incremental_forecast_refresh
from gridpanel.warehouse import revisions
from gridpanel.warehouse.marts import ACTUAL, ERROR, PREDICTED
from tests.helpers import bag, make_valid_inputs, make_revision, write_inputs


def test_forecast_comparison_excludes_derived_columns(spark, tmp_path, monkeypatch):
    compare = revisions.count_differences
    compared_cols = []

    def compare_spy(old, new):
        compared_cols.extend(old.columns)
        return compare(old, new)

    monkeypatch.setattr(revisions, "count_differences", compare_spy)
    overrides = {
        "record_revisions": [
            make_revision(1, "carbon_intensity", "AAA", "2024-12-01", 20.0)
        ]
    }
    changes_df = incremental_forecast_refresh(
        spark, write_inputs(tmp_path, make_valid_inputs() | overrides)
    )
    assert compared_cols == [*COUNTRY_MONTH_KEY, ACTUAL, PREDICTED]
    assert bag(changes_df.select(ERROR, "old_rows", "new_rows")) == bag(
        [(1.0, 1, 0), (9.0, 0, 1)]
    )


def test_affected_countries_are_computed_once(spark, tmp_path, folder):
    warehouse = revisions.IncrementalWarehouse(folder)
    warehouse.start_staging(
        shared.load_all_staged(spark, write_inputs(tmp_path, make_valid_inputs())),
        "one",
    )
    warehouse.start_fact()
    warehouse.start_forecast()
    udf_calls = spark.sparkContext.accumulator(0)
    codes = ["AAA", "AAA", None]

    @udf("string")
    def get_code(index):
        udf_calls.add(1)
        return codes[index]

    latest_df = spark.range(len(codes), numPartitions=1).select(
        get_code("id").alias("country_code")
    )
    assert warehouse.refresh_forecast(latest_df).isEmpty() and udf_calls.value == len(
        codes
    )
    assert warehouse.refresh_forecast(latest_df.limit(0)).isEmpty()
