"""Descriptive statistics and regressions on the country-month panel."""
