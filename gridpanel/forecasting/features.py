"""Leakage-free features for forecasting monthly carbon intensity."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    lead,
    lit,
    month,
    sin,
    stddev_pop,
    zeroifnull,
)

from gridpanel.analysis.panel import country_window
from gridpanel.datasets import COUNTRY_MONTH_KEY, INTENSITY
from gridpanel.functions.dates import next_month_start, period_label
from gridpanel.functions.measures import strict_rolling_mean
from gridpanel.operators.moments import get_scale_factors
from gridpanel.operators.ordering import build_sorted_index
from gridpanel.settings import DEFAULTS, Settings

SPLITS = TRAINING, VALIDATION, FINAL_TEST = ("Training", "Validation", "Final test")

# Each feature is a lagged rolling mean: (source column, window size in rows, lag in rows).
HISTORY_FEATURES = {
    "carbon_intensity_lag_1": (INTENSITY, 1, 1),
    "carbon_intensity_lag_12": (INTENSITY, 1, 12),
    "carbon_intensity_rolling_3": (INTENSITY, 3, 1),
    "renewable_share_lag_1": ("renewable_share_pct", 1, 1),
    "nuclear_share_lag_1": ("nuclear_share_pct", 1, 1),
    "demand_lag_1": ("demand_twh", 1, 1),
    "import_dependence_lag_1": ("net_import_dependence_pct", 1, 1),
}
FEATURES = (*HISTORY_FEATURES, "target_month_sin", "target_month_cos")
# Panel columns required to build the target and features.
PANEL_COLUMNS = (
    *COUNTRY_MONTH_KEY,
    *dict.fromkeys(name for name, _, _ in HISTORY_FEATURES.values()),
)


def build_lag_features(panel: DataFrame) -> DataFrame:
    """Return each panel row's carbon intensity with features that use only earlier months.

    Lags count rows, not calendar months, and rows with null measures still count.
    """
    features_df = panel.withColumns(_build_feature_columns("month", rows_ahead=0))
    name_columns = ["country_name"] if "country_name" in panel.columns else []
    return features_df.select(*name_columns, *COUNTRY_MONTH_KEY, INTENSITY, *FEATURES)


def build_next_month_features(panel: DataFrame) -> DataFrame:
    """Build features for the month following each country's latest month."""
    is_latest = lead("month").over(country_window()).isNull()
    return (
        panel.withColumn("forecast_month", next_month_start("month"))
        .withColumns(
            {
                **_build_feature_columns("forecast_month", rows_ahead=1),
                "is_latest": is_latest,
            }
        )
        .filter("is_latest")
        .select(
            "country_code",
            col("month").alias("last_month"),
            "forecast_month",
            *FEATURES,
        )
    )


def model_table(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build lag features, drop rows missing the target or any feature, and assign ``split``."""
    split = period_label(
        "month", SPLITS, (settings.validation_start, settings.test_start)
    )
    return (
        build_lag_features(panel)
        .dropna(subset=(INTENSITY, *FEATURES))
        .withColumn("split", split)
    )


def encode(df: DataFrame) -> DataFrame:
    """Standardise the features and index the countries, fitting on the training split only.

    ``country_index`` represents a one-hot vector of length ``indicator_count``; it is null
    for countries not seen in training. ``df`` is scanned several times.
    """
    training_df = df.filter(col("split") == TRAINING)
    index_df, country_count = build_sorted_index(
        training_df, "country_code", "country_index"
    )
    means, stddevs = training_df.agg(
        array(*(zeroifnull(avg(name)) for name in FEATURES)),
        array(*(zeroifnull(stddev_pop(name)) for name in FEATURES)),
    ).first()
    standardised = [
        ((col(name) - mean) / scale).alias(name)
        for name, mean, scale in zip(
            FEATURES, means, get_scale_factors(stddevs).tolist(), strict=True
        )
    ]
    indicator_count = lit(country_count).cast("long").alias("indicator_count")
    indexed_df = df.filter(lit(country_count > 0)).join(
        index_df, "country_code", "left"
    )
    return indexed_df.select(
        *COUNTRY_MONTH_KEY, "split", *standardised, "country_index", indicator_count
    )


def _build_feature_columns(target_month: str, rows_ahead: int) -> dict[str, Column]:
    """Build feature expressions for a target ``rows_ahead`` rows after the current row."""
    window = country_window()
    features = {
        name: (
            F.lag(measure, lag - rows_ahead).over(window)
            if window_size == 1
            else strict_rolling_mean(measure, window, window_size, lag - rows_ahead)
        )
        for name, (measure, window_size, lag) in HISTORY_FEATURES.items()
    }
    angle = 2 * math.pi * month(target_month) / 12
    return {**features, "target_month_sin": sin(angle), "target_month_cos": cos(angle)}
