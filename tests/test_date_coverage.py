"""Tests for per-country date coverage."""

import pytest

from gridpanel.warehouse.profiles import date_coverage
from tests.helpers import bag, count_shuffled_rows


@pytest.mark.parametrize("dates", [130, 1030])
def test_counts_shared_dates_exactly_without_shuffling_every_row(spark, dates):
    records_df = spark.range(20 * dates).selectExpr(
        "'demand' as dataset",
        f"nullif(string(id div {dates}), '0') as entity_code",
        f"lpad(string(id % {dates}), 4, '0') as date",
    )
    edge_case_df = spark.sql(
        "values ('demand', 'X', null), ('demand', '1', null), ('demand', '1', '0005')"
    )
    coverage_df = date_coverage(records_df.union(edge_case_df))
    assert count_shuffled_rows(coverage_df) < 2 * dates
    codes = [None, *map(str, range(1, 20))]
    expected = [("demand", code, "0000", f"{dates - 1:04}", dates) for code in codes]
    assert bag(coverage_df) == bag([*expected, ("demand", "X", None, None, 0)])
