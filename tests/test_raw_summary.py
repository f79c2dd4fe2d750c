"""Tests for the summary used to validate raw records."""

from gridpanel.operators.labels import get_frequent_values
from gridpanel.warehouse import profiles
from tests.helpers import bag, count_shuffled_rows


def test_frequent_series_reduce_shuffle_without_changing_results(spark):
    raw_df = spark.range(4000).selectExpr(
        "'generation' as dataset",
        "'Land' as entity",
        "string(id div 10) as entity_code",
        "'2024-01-01' as date",
        "case when id < 2 then null when id < 4 then 'rare' else string(id % 10 % 9) end as series",
        "double(id) as reading",
        "1D as share_pct",
    )
    summary_df = profiles._summarize_records(
        raw_df, get_frequent_values(raw_df, "series", 9)
    )
    assert count_shuffled_rows(summary_df) < 1000
    assert bag(summary_df) == bag(profiles._summarize_records(raw_df, ()))
    assert bag(summary_df.select("duplicate_key_groups", "series_nulls")) == {
        (1, 0): 399,
        (2, 2): 1,
    }
