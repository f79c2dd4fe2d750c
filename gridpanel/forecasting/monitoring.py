"""Save a trained forecast model and monitor its out-of-sample errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridpanel.datasets import COUNTRY_MONTH_KEY, INTENSITY
from gridpanel.forecasting.backtest import PERSISTENCE_COLUMN
from gridpanel.forecasting.features import model_table
from gridpanel.forecasting.models import PROBLEM, RIDGE
from gridpanel.functions.measures import regression_metrics
from gridpanel.operators.penalised import LinearModel, fit_penalised
from gridpanel.settings import DEFAULTS, Settings
from gridpanel.sources.files import Location
from gridpanel.sources.scratch import working_tables
from gridpanel.sources.tables import Table, overwrite_tables

FEATURE_WEIGHTS = "feature_weights"
COUNTRY_WEIGHTS = "country_weights"
LAST_MONTHS = "last_months"
SCORED_MONTHS = "scored_months"
MONTHLY_ERRORS = "monthly_errors"
FORECASTS = ("persistence", "ridge")


def train_and_save_ridge_model(
    panel: DataFrame, model_dir: Location, settings: Settings = DEFAULTS
) -> None:
    """Fit the ridge model on all history and save its weights and each country's latest month.

    ``panel`` is scanned twice.
    """
    with working_tables() as store:
        model = fit_penalised(store(model_table(panel, settings)), PROBLEM, RIDGE)
        last_months = panel.groupBy("country_code").agg(
            F.max("month").alias("last_month")
        )
        tables = {FEATURE_WEIGHTS: model.features, COUNTRY_WEIGHTS: model.entities}
        overwrite_tables(model_dir, tables | {LAST_MONTHS: last_months})


def monitor_forecasts(
    panel: DataFrame, model_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the months after the saved model's training period, without retraining.

    Overwrite the tables of scored rows and monthly error metrics for both forecasts, and
    return the scored rows.
    """
    feature_weights, country_weights, last_months = (
        Table(model_dir / name).read()
        for name in (FEATURE_WEIGHTS, COUNTRY_WEIGHTS, LAST_MONTHS)
    )
    features_df = model_table(panel, settings).join(last_months, "country_code", "left")
    unseen_df = features_df.filter("last_month is null or month > last_month")
    forecasts = (
        LinearModel(feature_weights, country_weights)
        .predict(unseen_df)
        .select(
            *COUNTRY_MONTH_KEY,
            col("known_entity").alias("known_country"),
            col(INTENSITY).alias("actual"),
            col(PERSISTENCE_COLUMN).alias("persistence"),
            col("predicted").alias("ridge"),
        )
    )
    errors = {f"{name}_error": col("actual") - col(name) for name in FORECASTS}
    scored_df = Table(model_dir / SCORED_MONTHS).replace(forecasts.withColumns(errors))
    long_df = scored_df.unpivot(
        ["month", "actual"], list(FORECASTS), "forecast", "predicted"
    )
    Table(model_dir / MONTHLY_ERRORS).replace(
        long_df.groupBy("month", "forecast").agg(*regression_metrics())
    )
    return scored_df
