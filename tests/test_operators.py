"""Tests comparing skew-resistant operators with their plain Spark equivalents."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lag, lit, spark_partition_id

from gridpanel.functions.cleaning import clean_code, clean_text, parse_day
from gridpanel.functions.measures import regression_metrics, strict_rolling_mean
from gridpanel.operators.correlation import (
    compute_grouped_correlations,
    fit_grouped_regressions,
)
from gridpanel.operators.joins import salted_left_join
from gridpanel.operators.ordering import (
    with_previous_value,
    build_sorted_index,
    sum_squared_differences,
)
from gridpanel.operators.rows import count_copies, explode_copies, create_local_df
from tests.helpers import bag

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


@pytest.fixture
def unmerged_partitions(spark):
    """Disable AQE coalescing so small shuffle partitions stay separate, as they would at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def evaluate(spark, column_fn, texts):
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return [value for (value,) in df.select(column_fn("text")).collect()]


def test_cleaning_strips_space_separators_but_not_tabs(spark):
    padded = "\N{NO-BREAK SPACE} é a\N{IDEOGRAPHIC SPACE} "
    assert evaluate(spark, clean_text, [padded, " \ta ", "  ", None]) == [
        "é a",
        "\ta",
        "",
        None,
    ]
    assert evaluate(spark, clean_code, [" ita"]) == ["ITA"]


def test_parse_day_accepts_only_strict_iso_dates(spark):
    valid = ["2019-03-01", "2020-02-29", "0001-01-01", "9999-12-31"]
    assert evaluate(spark, parse_day, valid) == [
        date.fromisoformat(text) for text in valid
    ]
    invalid = [
        "2019-02-29",
        "2019-13-01",
        "2019-03",
        "2019-3-01",
        " 2019-3-01",
        "20190-3-01",
    ]
    invalid += [
        "2019-03-01\n",
        "2019-03-01T00",
        "2019-3 -01",
        "+201-03-01",
        "0000-01-01",
        "",
        None,
    ]
    assert evaluate(spark, parse_day, invalid) == [None] * len(invalid)


def test_rolling_mean_requires_full_window(spark):
    df = create_local_df(
        spark, enumerate([None, 2.0, 3.0, 4.0, 5.0, 9.0]), "t int, x double"
    )
    window = Window.partitionBy(lit(0)).orderBy("t")
    means_df = df.select(
        strict_rolling_mean("x", window, 3), strict_rolling_mean("x", window, 3, lag=1)
    )
    assert list(zip(*means_df.collect())) == [
        (None,) * 3 + (3, 4, 6),
        (None,) * 4 + (3, 4),
    ]


def test_regression_metrics_match_hand_computed_values(spark):
    pairs = [(320.0, 300.0), (290.0, 320.0), (250.0, 290.0)]
    metrics = (
        create_local_df(spark, pairs, "actual double, predicted double")
        .agg(*regression_metrics())
        .first()
    )
    assert tuple(metrics) == pytest.approx(
        (3, 30, 31.091264, -16.666667, -0.175676), abs=1e-6
    )


def test_correlations_handle_tied_ranks_and_constant_columns(spark):
    tied_rows = [
        ("tied", x, y)
        for x, y in [(1, 10), (2, 30), (2, 20), (4, 40), (0, None), (None, 15)]
    ]
    rows = [*tied_rows, ("flat", 1, 5), ("flat", 1, 6), ("none", None, 1)]
    df = create_local_df(spark, rows, "g string, a double, b double")
    actual = {
        row.g: row[1:]
        for row in compute_grouped_correlations(df, "a", "b", ["g"]).collect()
    }
    assert actual.pop("tied") == pytest.approx((4, 0.923381, 0.948683), abs=1e-6)
    assert actual == {"flat": (2, None, None), "none": (0, None, None)}
    assert bag(fit_grouped_regressions(df, "a", "b", ["g"]).where("g = 'flat'")) == {
        ("flat", 2, None, None, 1, 1): 1
    }


@few_examples
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", None]),
            st.integers(0, 2),
            st.sampled_from(
                [None, -1e300, -2.0, 0.0, 1e-9, 100.0, 100.001, 100.002, 700.0]
            ),
        ),
        min_size=20,
        max_size=120,
    )
)
def test_with_previous_value_matches_window_lag(spark, rows):
    df = create_local_df(spark, rows + rows[:5] * 4, "unit string, t int, x double")
    previous = lag("x").over(Window.partitionBy("unit").orderBy("t", "x"))
    expected_df = df.where("x is not null").withColumn("previous", previous)
    assert bag(with_previous_value(df, "unit", "t", "x", chunk=2)) == bag(expected_df)


@few_examples
@given(
    *[
        st.lists(
            st.tuples(st.sampled_from([0, 0, 0, 1, 2, 3, None]), st.integers(0, 2)),
            min_size=n,
        )
        for n in (30, 10, 3)
    ]
)
def test_salted_join_matches_unsalted_join(spark, left_rows, right_rows, lookup_rows):
    left_df, right_df, lookup_df = (
        create_local_df(spark, rows, f"k int, {name} int")
        for name, rows in (("l", left_rows), ("r", right_rows), ("extra", lookup_rows))
    )
    expected_df = left_df.join(lookup_df, "k", "left").join(right_df, "k", "left")
    assert bag(
        salted_left_join(left_df, [lookup_df, right_df], ["k"], rows_per_cell=3)
    ) == bag(expected_df)


@pytest.mark.parametrize("hot_side", [0, 1, 2])
def test_salted_join_balances_duplicate_rows_across_partitions(spark, hot_side):
    dfs = [spark.range(100).selectExpr("id as k", f"1 as {name}") for name in "lmr"]
    dfs[hot_side] = dfs[hot_side].union(
        spark.range(50_000, numPartitions=1).selectExpr("7L", "1")
    )
    joined_df = salted_left_join(dfs[0], dfs[1:], ["k"], rows_per_cell=200)
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 50_100 and max(partition_sizes) < 10_000


def test_salted_join_splits_hot_keys_beyond_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("gridpanel.operators.joins.MAX_BROADCAST_GRIDS", 2)
    left_df, right_df = (
        spark.range(300).selectExpr("id % 5 as k", f"id as {name}") for name in "lr"
    )
    joined_df = salted_left_join(left_df, [right_df], ["k"], rows_per_cell=100)
    by_key = joined_df.withColumn("task", spark_partition_id()).groupBy("k")
    stats_df = by_key.agg(
        count_distinct("l", "r"), F.count("*"), count_distinct("task") > 4
    )
    assert bag(stats_df.drop("k")) == {(3600, 3600, True): 5}


def test_salted_join_drops_right_side_null_keys_before_shuffle(spark, capsys):
    left_df, *right_dfs = (
        spark.range(9).selectExpr("nullif(id, 3) as k", f"1 as {n}") for n in "lmr"
    )
    salted_left_join(left_df, right_dfs, ["k"]).explain()
    assert capsys.readouterr().out.count("Filter atleastnnonnulls") == 2


def test_count_and_explode_copies_round_trip(spark):
    df = create_local_df(spark, [("a",)] * 11 + [(None,)] * 3 + [("b",)], "x string")
    assert bag(explode_copies(count_copies(df), chunk=3)) == bag(df)


def test_sorted_index_orders_by_code_point(spark, unmerged_partitions):
    codes = [f"C{i}" for i in range(300)] + [
        "",
        "a",
        "É",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH TILDE}",
    ]
    index_df, count = build_sorted_index(
        create_local_df(spark, zip(codes * 2), "code string"), "code", "place"
    )
    assert count == len(codes)
    assert dict(index_df.collect()) == {
        code: index for index, code in enumerate(sorted(codes))
    }


def test_sum_squared_differences_spans_entities_and_partitions(
    spark, unmerged_partitions
):
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame(
        {
            "unit": rng.integers(0, 90, 400),
            "t": rng.permutation(400),
            "x": rng.random(400),
        }
    )
    expected = (pdf.sort_values(["unit", "t"]).x.diff() ** 2).sum()
    assert sum_squared_differences(
        spark.createDataFrame(pdf), "unit", "t", "x"
    ) == pytest.approx(expected)
