"""Monthly electricity statistics on Spark: warehouse, quality checks, analysis and forecasts."""

from gridpanel.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
__version__ = "0.1.0"
