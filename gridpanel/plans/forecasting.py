"""Features, baselines, model forecasts and model selection for carbon intensity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridpanel.analysis.panel import build_panel_from_staging, apply_panel_revisions
from gridpanel.datasets import COUNTRY_MONTH_KEY, INTENSITY
from gridpanel.forecasting import backtest, features, models, monitoring
from gridpanel.forecasting.backtest import (
    BASELINES,
    PERSISTENCE_COLUMN,
    to_forecast_series,
    filter_splits,
)
from gridpanel.forecasting.features import FINAL_TEST, TRAINING, VALIDATION
from gridpanel.forecasting.models import BOOSTING, FOREST, LINEAR, PROBLEM
from gridpanel.forecasting.study import forecasting_study
from gridpanel.functions.measures import regression_metrics
from gridpanel.layout import FORECAST_MODEL_DIR, FORECASTING_STUDY_DIR
from gridpanel.operators.penalised import (
    penalised_predictions,
    separate_ridge_predictions,
)
from gridpanel.operators.trees.boosting import Boosting
from gridpanel.operators.trees.forest import Forest
from gridpanel.plans import shared
from gridpanel.settings import DEFAULTS, Settings
from gridpanel.sources.inputs import record_revisions
from gridpanel.sources.scratch import materialize, work_folder, working_tables
from gridpanel.sources.tables import Table
from gridpanel.warehouse.revisions import clean_revisions, latest_revisions


def forecast_model_selection(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tune three model families, compare them with the baselines, and test the best model once."""
    warehouse_dir = shared.warehouse(spark, folder)
    fact_df = shared.get_or_build_fact(spark, data_dir, warehouse_dir, settings).read()
    return forecasting_study(
        fact_df, warehouse_dir.parent / FORECASTING_STUDY_DIR, settings
    )


def lag_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build lag, rolling and seasonal features per country-month, using only earlier months."""
    return features.build_lag_features(shared.load_panel(spark, data_dir, settings))


def model_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return complete modelling rows, split by time into training, validation and final test."""
    return features.model_table(shared.load_panel(spark, data_dir, settings), settings)


def split_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise each split's size and date range, with ordering and completeness checks."""
    return backtest.split_summary(model_table(spark, data_dir, settings))


def expanding_folds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the size and date range of the yearly expanding-window folds used for tuning."""
    return backtest.summarise_folds(
        model_table(spark, data_dir, settings), settings.fold_years
    )


def encode_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Standardise features and index countries, fitting both on the training split only."""
    return features.encode(
        materialize(model_table(spark, data_dir, settings).drop("country_name"))
    )


def naive_baselines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate and rank the three naive baselines used to benchmark trained models."""
    df = filter_splits(model_table(spark, data_dir, settings), TRAINING, VALIDATION)
    return backtest.build_leaderboard(
        backtest.predict_baselines(df), list(BASELINES), decimals=6
    )


def persistence_evaluation(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate the persistence forecast on validation and final test, overall and by country.

    Also writes the actual and forecast series for the final test split.
    """
    df = filter_splits(model_table(spark, data_dir, settings), VALIDATION, FINAL_TEST)
    series_df = materialize(backtest.build_persistence_series(df))
    final_test_table = Table(
        work_folder(spark, folder, "job") / FORECASTING_STUDY_DIR / "final_test_series"
    )
    final_test_table.replace(filter_splits(series_df, FINAL_TEST).drop("split"))
    grouped = series_df.groupingSets(
        [["split"], ["split", "country_code"]], "split", "country_code"
    )
    return grouped.agg(*regression_metrics())


def final_test_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return actual intensity and the persistence forecast per country for the final test split."""
    test_df = filter_splits(model_table(spark, data_dir, settings), FINAL_TEST)
    return backtest.build_persistence_series(test_df).drop("split")


def forecast_error_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute prediction intervals for the persistence forecast and their final test coverage."""
    df = filter_splits(model_table(spark, data_dir, settings), VALIDATION, FINAL_TEST)
    return backtest.compute_error_intervals(
        materialize(df.select("split", INTENSITY, PERSISTENCE_COLUMN))
    )


def next_month_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast one month past each country's latest, with the three baselines and a ridge model."""
    return models.next_month_forecasts(
        shared.load_panel(spark, data_dir, settings), settings
    )


def forecast_monitoring(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a ridge model on the extract, save it, and evaluate it on months added by revisions."""
    model_dir = work_folder(spark, folder, "job") / FORECAST_MODEL_DIR
    session = shared.session_for_extract(spark, data_dir)
    staged_dfs = shared.load_all_staged(session, data_dir)
    revisions_df = clean_revisions(record_revisions(session, data_dir))
    with working_tables() as materialize_fn:
        panel_df = materialize_fn(
            build_panel_from_staging(staged_dfs, settings).select(
                *features.PANEL_COLUMNS
            )
        )
        monitoring.train_and_save_ridge_model(panel_df, model_dir, settings)
        latest_df = materialize_fn(latest_revisions(revisions_df).drop("versions"))
        revised_df = apply_panel_revisions(
            panel_df, staged_dfs, latest_df, settings, materialize_fn
        )
        return monitoring.monitor_forecasts(revised_df, model_dir, settings)


def ridge_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return validation forecasts from a ridge model on the features and country indicators."""
    return to_forecast_series(
        LINEAR.predict(_load_tuning_data(spark, data_dir, settings), models.RIDGE)
    )


def lasso_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return validation forecasts from a lasso model, which drops weak predictors."""
    return to_forecast_series(
        LINEAR.predict(_load_tuning_data(spark, data_dir, settings), models.LASSO)
    )


def elastic_net_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return validation forecasts from an elastic net model (L1 and L2 regularisation)."""
    return to_forecast_series(
        LINEAR.predict(_load_tuning_data(spark, data_dir, settings), models.ELASTIC_NET)
    )


def ridge_versus_persistence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare ridge and persistence on the training and validation splits to detect overfitting."""
    fold_df = backtest.build_single_fold(_load_tuning_data(spark, data_dir, settings))
    forecast_columns = [
        col(PERSISTENCE_COLUMN).alias("Persistence baseline"),
        col("predicted").alias("Ridge regression"),
    ]
    return (
        penalised_predictions(fold_df, PROBLEM, [models.RIDGE])
        .unpivot(["split", INTENSITY], forecast_columns, "model", "forecast")
        .groupBy("model", "split")
        .agg(*regression_metrics(INTENSITY, "forecast"))
    )


def country_ridge_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return validation forecasts from per-country ridge models, as a pooled one may fit poorly."""
    fold_df = backtest.build_single_fold(_load_tuning_data(spark, data_dir, settings))
    return to_forecast_series(
        separate_ridge_predictions(fold_df, PROBLEM, models.RIDGE.alpha),
        "training_rows",
    )


def random_forest_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return validation forecasts from a 200-tree random forest and the persistence baseline."""
    return _with_persistence_baseline(
        FOREST.predict(_load_tuning_data(spark, data_dir, settings), Forest())
    )


def boosted_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return validation forecasts from 100 gradient-boosted trees and the persistence baseline."""
    return _with_persistence_baseline(
        BOOSTING.predict(_load_tuning_data(spark, data_dir, settings), Boosting())
    )


def linear_holdout_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit each ridge, lasso and elastic net configuration once and rank by validation error."""
    return models.holdout_sweep(_load_tuning_data(spark, data_dir, settings))


def linear_grid_search(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tune the penalised linear models on expanding-window folds and refit the best model."""
    return models.grid_search(
        _load_tuning_data(spark, data_dir, settings), LINEAR, settings
    ).scores


def forest_grid_search(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tune the random forest on expanding-window folds and refit the best model."""
    return models.grid_search(
        _load_tuning_data(spark, data_dir, settings), FOREST, settings
    ).scores


def boosting_grid_search(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tune gradient boosting on expanding-window folds and refit the best model."""
    return models.grid_search(
        _load_tuning_data(spark, data_dir, settings), BOOSTING, settings
    ).scores


def _load_tuning_data(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the training and validation splits, materialized because every model rereads them."""
    df = filter_splits(model_table(spark, data_dir, settings), TRAINING, VALIDATION)
    return materialize(
        df.select(*COUNTRY_MONTH_KEY, "split", INTENSITY, *features.FEATURES)
    )


def _with_persistence_baseline(predictions_df: DataFrame) -> DataFrame:
    return to_forecast_series(
        predictions_df.withColumnRenamed(PERSISTENCE_COLUMN, "persistence"),
        "persistence",
    )
