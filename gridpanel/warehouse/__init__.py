"""The star schema: models, data quality assertions and incremental updates."""
