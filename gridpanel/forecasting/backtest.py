"""Data splits, expanding-window folds, naive baselines and forecast evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    percentile_approx,
    row_number,
    struct,
)

from gridpanel.datasets import COUNTRY_MONTH_KEY, INTENSITY
from gridpanel.forecasting.features import FINAL_TEST, SPLITS, TRAINING, VALIDATION
from gridpanel.functions.measures import regression_metrics
from gridpanel.operators.rows import create_local_df

# Baselines need no training. Each maps to the feature column used as its prediction.
PERSISTENCE_COLUMN = "carbon_intensity_lag_1"
BASELINES = {
    "Persistence: previous month": PERSISTENCE_COLUMN,
    "Seasonal naive: previous year": "carbon_intensity_lag_12",
    "Three-month historical average": "carbon_intensity_rolling_3",
}

QUANTILE_ACCURACY = 10_000


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that belong to the given splits."""
    return df.filter(col("split").isin(*splits))


def build_single_fold(df: DataFrame) -> DataFrame:
    """Build a single fold for fitting on the training split and predicting every row."""
    return _explode_folds(df, [0]).withColumn("is_training", col("split") == TRAINING)


def build_expanding_folds(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Build one fold per validation year from the training split, training on all prior years."""
    year = F.year("month")
    folds_df = _explode_folds(filter_splits(df, TRAINING), years)
    return folds_df.filter(year <= col("fold")).withColumn(
        "is_training", year < col("fold")
    )


def summarise_folds(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return training and validation row counts and dates per expanding fold, even if empty."""

    def build_fold_expr(year: int) -> str:
        training_filter = f"filter (where year(month) < {year})"
        validation_filter = f"filter (where year(month) = {year})"
        return f"""struct(
            {year} as validation_year,
            count(*) {training_filter} as training_rows, max(month) {training_filter} as training_end,
            count(*) {validation_filter} as validation_rows,
            min(month) {validation_filter} as validation_start, max(month) {validation_filter} as validation_end
        )"""

    return filter_splits(df, TRAINING).selectExpr(
        f"inline(array({', '.join(map(build_fold_expr, years))}))"
    )


def split_summary(df: DataFrame) -> DataFrame:
    """Return each split's size and date range, with time-order and completeness checks."""
    stats_df = df.groupBy("split").agg(
        F.count("*").alias("row_count"),
        count_distinct("country_code"),
        count_distinct("month"),
        F.min("month"),
        F.max("month"),
    )
    stats_by_split = {split: values for split, *values in stats_df.collect()}
    sizes_add_up = stats_by_split.keys() <= set(SPLITS)
    summary, previous_end_dates = [], []
    for split in SPLITS:
        count, countries, months, first, last = stats_by_split.get(
            split, (0, 0, 0, None, None)
        )
        in_order = not count or all(end < first for end in previous_end_dates)
        checks = (
            countries * months,
            count == countries * months,
            in_order,
            sizes_add_up,
        )
        summary.append((split, count, countries, months, first, last, *checks))
        previous_end_dates += [last] if count else []
    schema = """
        split string, row_count bigint, countries bigint, distinct_months bigint,
        first_month date, last_month date, expected_rows bigint,
        is_complete boolean, in_time_order boolean, sizes_add_up boolean
    """
    return create_local_df(df.sparkSession, summary, schema)


def predict_baselines(df: DataFrame) -> DataFrame:
    """Return one row per input row and baseline, with ``model`` and ``predicted`` columns."""
    forecasts = [col(feature).alias(model) for model, feature in BASELINES.items()]
    return df.unpivot(
        [*COUNTRY_MONTH_KEY, "split", INTENSITY], forecasts, "model", "predicted"
    )


def build_leaderboard(
    predictions: DataFrame, models: Sequence[str], decimals: int | None = None
) -> DataFrame:
    """Score each model per split and rank by MAE, breaking ties by the order of ``models``."""
    mae = col("mae") if decimals is None else F.round("mae", decimals)
    rank_window = Window.partitionBy("split").orderBy(
        mae, array_position(lit(list(models)), col("model"))
    )
    scores = predictions.groupBy("model", "split").agg(*regression_metrics(INTENSITY))
    return scores.withColumn("model_rank", row_number().over(rank_window))


def to_forecast_series(predictions: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the key, ``actual``, any extra columns and ``predicted`` for reporting."""
    return predictions.select(
        *COUNTRY_MONTH_KEY, col(INTENSITY).alias("actual"), *extra_columns, "predicted"
    )


def build_persistence_series(df: DataFrame) -> DataFrame:
    """Return the persistence (previous-month) forecast series, including ``split``."""
    return to_forecast_series(
        df.withColumn("predicted", col(PERSISTENCE_COLUMN)), "split"
    )


def compute_error_intervals(
    df: DataFrame, levels: Sequence[int] = (50, 80, 95)
) -> DataFrame:
    """Compute central intervals of persistence validation errors and their final-test coverage."""
    error = col(INTENSITY) - col(PERSISTENCE_COLUMN)
    probabilities = [(100 + sign * level) / 200 for level in levels for sign in (-1, 1)]
    quantiles = percentile_approx(error, probabilities, QUANTILE_ACCURACY)
    validation_count, offsets = (
        filter_splits(df, VALIDATION).agg(F.count("*"), quantiles).first()
    )
    offsets = offsets or [0.0] * len(probabilities)
    intervals = [
        struct(
            lit(level).alias("level_pct"),
            lit(validation_count).cast("long").alias("validation_rows"),
            lit(lower).alias("lower_offset"),
            lit(upper).alias("upper_offset"),
            F.count("*").alias("test_rows"),
            count_if(error.between(lower, upper)).alias("test_covered"),
        )
        for level, lower, upper in zip(levels, offsets[::2], offsets[1::2], strict=True)
    ]
    coverage = filter_splits(df, FINAL_TEST).select(inline(array(*intervals)))
    return coverage.filter("validation_rows > 0")


def _explode_folds(df: DataFrame, folds: Sequence[int]) -> DataFrame:
    return df.withColumn("fold", explode(lit(list(folds))))
