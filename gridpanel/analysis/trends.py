"""Descriptive statistics of the energy transition, computed from the country-month panel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lag,
    last,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    struct,
    when,
)

from gridpanel.analysis.panel import country_window
from gridpanel.datasets import COUNTRY_MONTH_KEY, INTENSITY
from gridpanel.functions.dates import year_month
from gridpanel.functions.measures import strict_rolling_mean, percent
from gridpanel.operators.correlation import (
    compute_grouped_correlations,
    fit_grouped_regressions,
)

TREND_WINDOW_MONTHS = 12
RENEWABLE_TREND = "renewable_share_12m_avg"
INTENSITY_TREND = "carbon_intensity_12m_avg"
IMPORT_TREND = "import_dependence_12m_avg"
TRENDS = {
    RENEWABLE_TREND: "renewable_share_pct",
    INTENSITY_TREND: INTENSITY,
    IMPORT_TREND: "net_import_dependence_pct",
}

# Rolling mean import dependence within this tolerance of zero counts as balanced trade.
BALANCE_TOLERANCE = 1e-9
QUANTILE_ACCURACY = 2000


def country_summary(panel: DataFrame) -> DataFrame:
    """Compute unweighted monthly means of demand, mix, intensity and import dependence by country."""
    return (
        _filter_comparable_period(panel)
        .groupBy("country_code")
        .agg(
            count("*").alias("observations"),
            *map(
                _average,
                (
                    "demand_twh",
                    "renewable_share_pct",
                    "fossil_share_pct",
                    "nuclear_share_pct",
                ),
            ),
            _average(INTENSITY, "carbon_intensity"),
            _average("net_import_dependence_pct"),
        )
    )


def seasonal_profile(panel: DataFrame) -> DataFrame:
    """Compute mean demand and intensity per country and calendar month over complete years."""
    by_month = panel.filter("in_complete_years").groupBy(
        "country_code", "calendar_month"
    )
    return by_month.agg(
        count("*").alias("observations"),
        _average("demand_twh"),
        _average(INTENSITY, "carbon_intensity"),
    )


def import_dependence_summary(panel: DataFrame) -> DataFrame:
    """Summarize net imports by country. Zero-balance months count as neither import nor export."""
    exporter_months = count_if(col("net_imports_twh") < 0)
    return (
        _filter_comparable_period(panel)
        .groupBy("country_code")
        .agg(
            count("*").alias("observations"),
            _average("net_imports_twh"),
            _average("net_import_dependence_pct", "import_dependence_pct"),
            count_if(col("net_imports_twh") > 0).alias("net_importer_months"),
            exporter_months.alias("net_exporter_months"),
            percent(exporter_months, count("*")).alias("exporter_month_share_pct"),
        )
    )


def rolling_trends(panel: DataFrame) -> DataFrame:
    """Compute trailing 12-row means of renewable share, intensity and import dependence."""
    return _with_rolling_averages(panel).select(*COUNTRY_MONTH_KEY, *TRENDS)


def rolling_emissions(panel: DataFrame) -> DataFrame:
    """Compute the trailing mean of total emissions over the last 12 months with a non-null total."""
    rolling_mean = strict_rolling_mean(
        "total_emissions_mtco2", country_window(), TREND_WINDOW_MONTHS
    )
    return panel.filter("in_emissions_period").select(
        *COUNTRY_MONTH_KEY,
        "total_emissions_mtco2",
        rolling_mean.alias("total_emissions_12m_avg"),
    )


def transition_summary(panel: DataFrame) -> DataFrame:
    """Compute the change between each country's first and latest 12-month rolling means."""
    changes = (
        _with_rolling_averages(panel)
        .groupBy("country_code")
        .agg(*_transition_aggregates())
    )
    return changes.filter("start_month is not null")


def trade_position_spells(panel: DataFrame) -> DataFrame:
    """Group each country's consecutive rows by smoothed trade position (gaps and islands)."""
    trend = col(IMPORT_TREND)
    position = col("trade_position")
    position_label = when(trend > BALANCE_TOLERANCE, "importer").when(
        trend < -BALANCE_TOLERANCE, "exporter"
    )
    position_change = when(
        ~position.eqNullSafe(col("before")), struct("month", "before")
    )
    return (
        rolling_trends(panel)
        .filter(trend.isNotNull())
        .withColumn("trade_position", position_label.otherwise("balanced"))
        .withColumn("before", lag(position).over(country_window()))
        .withColumn(
            "turn", last(position_change, ignorenulls=True).over(country_window())
        )
        .withColumns(
            {"start_month": col("turn.month"), "previous_position": col("turn.before")}
        )
        .groupBy("country_code", "start_month", position, "previous_position")
        .agg(
            F.max("month").alias("end_month"),
            count("*").alias("observations"),
            _average(IMPORT_TREND, "dependence_pct"),
        )
        .select(
            "country_code",
            "start_month",
            "end_month",
            position,
            "previous_position",
            "observations",
            "average_dependence_pct",
        )
    )


def country_leaders(panel: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top countries by renewable share, intensity reduction and import dependence.

    Spark also applies the limit before the shuffle, so each task sends only its local top N.
    """
    country_metrics = (
        _with_rolling_averages(panel)
        .groupBy("country_code")
        .agg(
            _average("renewable_share_pct"),
            _average("net_import_dependence_pct", "import_dependence_pct"),
            *_transition_aggregates(),
        )
    )
    measures = [
        "average_renewable_share_pct",
        "carbon_intensity_reduction_pct",
        "average_import_dependence_pct",
    ]
    rank_window = Window.partitionBy("ranking").orderBy(
        F.round("score", 6).desc(), "country_code"
    )
    return (
        country_metrics.unpivot("country_code", measures, "ranking", "score")
        .filter("score is not null")
        .select(
            "ranking",
            row_number().over(rank_window).alias("position"),
            "country_code",
            "score",
        )
        .filter(col("position") <= top_n)
    )


def mix_correlations(panel: DataFrame) -> DataFrame:
    """Compute per-country correlations of the renewable and fossil shares with intensity."""
    return compute_grouped_correlations(
        _unpivot_shares(panel), "value", INTENSITY, ["country_code", "share"]
    )


def mix_trend_lines(panel: DataFrame) -> DataFrame:
    """Fit separate per-country OLS regressions of intensity on the renewable and fossil shares."""
    trend_lines = fit_grouped_regressions(
        _unpivot_shares(panel), "value", INTENSITY, ["country_code", "share"]
    )
    return trend_lines.withColumnsRenamed({"x_min": "share_min", "x_max": "share_max"})


def compute_transition_quantiles(panel: DataFrame) -> DataFrame:
    """Approximate monthly p10, p50 and p90 of renewable share and intensity across countries."""
    quantiles = percentile_approx("value", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        _filter_comparable_period(panel)
        .unpivot("month", ["renewable_share_pct", INTENSITY], "metric", "value")
        .filter("value is not null")
        .groupBy(year_month("month").alias("year_month"), "metric")
        .agg(
            count("*").alias("observations"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p10", "p50", "p90"))
            ),
        )
    )


def _filter_comparable_period(panel: DataFrame) -> DataFrame:
    return panel.filter("in_comparable_period")


def _average(measure: str, name: str | None = None) -> Column:
    return avg(measure).alias(f"average_{name or measure}")


def _with_rolling_averages(panel: DataFrame) -> DataFrame:
    window = country_window()
    rolling_means = {
        name: strict_rolling_mean(measure, window, TREND_WINDOW_MONTHS)
        for name, measure in TRENDS.items()
    }
    return _filter_comparable_period(panel).withColumns(rolling_means)


def _transition_aggregates() -> list[Column]:
    """Build aggregates over months that have both rolling means; null if there are no such months."""
    month = when(isnotnull(RENEWABLE_TREND) & isnotnull(INTENSITY_TREND), col("month"))
    share_start = min_by(RENEWABLE_TREND, month)
    share_end = max_by(RENEWABLE_TREND, month)
    intensity_start = min_by(INTENSITY_TREND, month)
    intensity_end = max_by(INTENSITY_TREND, month)
    return [
        F.min(month).alias("start_month"),
        F.max(month).alias("end_month"),
        share_start.alias("renewable_share_start"),
        share_end.alias("renewable_share_end"),
        intensity_start.alias("carbon_intensity_start"),
        intensity_end.alias("carbon_intensity_end"),
        (share_end - share_start).alias("renewable_change_pp"),
        percent(intensity_start - intensity_end, intensity_start).alias(
            "carbon_intensity_reduction_pct"
        ),
    ]


def _unpivot_shares(panel: DataFrame) -> DataFrame:
    """Unpivot the renewable and fossil shares into two rows per country-month.

    Shares are rounded to nine decimals so floating-point noise adds no variance to a constant mix.
    """
    shares = [
        F.round(f"{group}_share_pct", 9).alias(group)
        for group in ("renewable", "fossil")
    ]
    return _filter_comparable_period(panel).unpivot(
        ["country_code", INTENSITY], shares, "share", "value"
    )
