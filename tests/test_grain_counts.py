"""Tests for counting duplicate keys in a model with many rows per country and month."""

from gridpanel.operators import assertions
from gridpanel.operators.assertions import Grain, NotNull, run_assertions
from tests.helpers import count_shuffled_rows


def test_detects_duplicate_common_rare_and_null_labels_without_shuffling_every_key(
    spark,
):
    label_expr = "case when id < 2 then null when id < 4 then 'rare' else string(id % 13 % 12) end"
    tables = {
        "m": spark.range(3900).selectExpr(
            "id div 13 as a", "0 as b", f"{label_expr} as c"
        )
    }
    rules = [Grain("m", ("a", "b", "c")), NotNull("m", "c")]
    assert [result.failures for result in run_assertions(tables, rules)] == [301, 2]
    assert count_shuffled_rows(assertions._count_model_failures(tables, rules)) < 400
