"""Subdirectory names within a job directory."""

LANDING_DIR = "landing"
WAREHOUSE_DIR = "warehouse"
EXPORTS_DIR = "exports"
TRANSITION_STUDY_DIR = "transition_study"
FORECASTING_STUDY_DIR = "forecasting_study"
FORECAST_MODEL_DIR = "forecast_model"
