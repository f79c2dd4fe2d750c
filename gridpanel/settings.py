"""Business parameters for the warehouse and the studies."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import date
from typing import Any


@dataclass(frozen=True)
class Settings:
    """Energy source groups and date cutoffs. Use ``dataclasses.replace`` to override fields."""

    # Energy sources by group, spelled as the statistics provider publishes them.
    renewable_sources: tuple[str, ...] = (
        "Bioenergy",
        "Hydro",
        "Other renewables",
        "Solar",
        "Wind",
    )
    fossil_sources: tuple[str, ...] = ("Coal", "Gas", "Other fossil")
    nuclear_sources: tuple[str, ...] = ("Nuclear",)
    trade_sources: tuple[str, ...] = ("Net imports",)

    # First month covered by an extract, compared lexicographically with the date string.
    extract_start: str = "2015-01"

    # Date ranges for the transition study; all bounds are inclusive.
    comparable_start: date = date(2016, 1, 1)
    complete_years: tuple[int, int] = (2016, 2025)
    emissions_end: date = date(2026, 6, 1)
    holdout_start: date = date(2024, 1, 1)

    # Split boundaries and cross-validation years for the forecasting study.
    validation_start: date = date(2023, 1, 1)
    test_start: date = date(2025, 1, 1)
    fold_years: tuple[int, ...] = (2019, 2020, 2021, 2022)

    def __post_init__(self) -> None:
        if self.validation_start > self.test_start:
            raise ValueError("validation_start must not lie after test_start")

    @classmethod
    def from_json(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from parsed JSON, where dates are ISO strings and tuples are lists."""
        defaults = {field.name: field.default for field in fields(cls)}
        unknown_keys = sorted(values.keys() - defaults.keys())
        if unknown_keys:
            raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
        converters = {date: date.fromisoformat, tuple: tuple, str: str}
        return cls(
            **{name: converters[type(defaults[name])](values[name]) for name in values}
        )


DEFAULTS = Settings()
