"""One-month-ahead forecasts of carbon intensity and their backtests."""
