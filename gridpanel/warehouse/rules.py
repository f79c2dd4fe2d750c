"""Data quality assertions for the warehouse, and queries that list their violations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    rint,
    when,
)

from gridpanel.datasets import COUNTRY_MONTH_KEY, DATASETS, INTENSITY
from gridpanel.operators.assertions import (
    AcceptedValues,
    Assertion,
    ColumnRef,
    Grain,
    NotNull,
    QueryRule,
    Relationship,
    RowRule,
    Tables,
    Unique,
    null_cells,
)
from gridpanel.operators.joins import salted_left_join
from gridpanel.operators.ordering import with_previous_value
from gridpanel.operators.rows import (
    count_copies,
    explode_copies,
    union_with_label,
    union_all,
)
from gridpanel.sources.scratch import materialize
from gridpanel.warehouse.marts import (
    ABSOLUTE_ERROR,
    EMISSIONS_COLUMNS,
    ERROR,
    EVALUATION_SPLITS,
    FACT_COLUMNS,
    FORECAST_COLUMNS,
    FORECAST_METHOD,
    GENERATION_COLUMNS,
    MONTH_COLUMNS,
    PREDICTED,
    SHARE_COLUMNS,
)
from gridpanel.warehouse.models import (
    DIM_COUNTRY,
    DIM_MONTH,
    EMISSIONS_ROLLUP,
    FACT,
    FORECAST,
    GENERATION_ROLLUP,
)
from gridpanel.warehouse.rollups import ROLLUP_KEY

EXPECTED_COUNTRIES = ColumnRef("expected_countries", "entity_code")

# Emissions are published later than the other datasets, so their fact columns are nullable.
REQUIRED_FACT_COLUMNS = tuple(
    name for name in FACT_COLUMNS if name not in EMISSIONS_COLUMNS
)

ROUNDING_MARGIN = 1e-9
SHARE_TOTAL_TOLERANCE = 0.001
FORECAST_TOLERANCE = 1e-6

INVALID_FACT_CONDITION = " or ".join(
    [
        "demand_twh <= 0",
        f"{INTENSITY} <= 0",
        *(
            f"greatest(-{share}, {share} - 100) > {ROUNDING_MARGIN}"
            for share in SHARE_COLUMNS
        ),
        f"abs({' + '.join(SHARE_COLUMNS)} - 100) > {SHARE_TOTAL_TOLERANCE}",
        f"total_emissions_mtco2 < -{ROUNDING_MARGIN}",
    ]
)


def forecast_mismatches(tables: Tables) -> DataFrame:
    """Return forecast rows whose prediction or error metrics differ from the recomputed values.

    Each forecast row is compared with every fact row for its key and returned once per mismatch.
    """
    forecast_df, expected_df = map(materialize, _get_forecast_and_expected_rows(tables))
    mismatches_df = salted_left_join(
        forecast_df, [expected_df], COUNTRY_MONTH_KEY
    ).filter(~_matches_expected_forecast())
    copies = col("copies") * coalesce("fact_rows", lit(1))
    return explode_copies(mismatches_df.withColumn("copies", copies).drop("fact_rows"))


def forecast_mismatch_count(tables: Tables) -> DataFrame:
    """Return ``failures`` values that sum to the row count of ``forecast_mismatches``.

    Nearly every pair fails for a heavily duplicated key. To avoid that join fan-out, multiply the
    row counts per key and subtract the few matching pairs, found by joining on binned predictions.
    """
    forecast_df, expected_df = _get_forecast_and_expected_rows(tables)
    pair_count = F.sum("copies") * coalesce(F.sum("fact_rows"), lit(1))
    pair_counts_df = (
        union_all([forecast_df, expected_df])
        .groupBy(*COUNTRY_MONTH_KEY)
        .agg(pair_count.alias("failures"))
    )

    def assign_bin(column: str, tolerance_offset: int) -> Column:
        # Adding zero normalizes -0.0 to 0.0; array functions would otherwise treat them as distinct.
        return rint((col(column) / FORECAST_TOLERANCE + tolerance_offset) / 100) + 0.0

    candidate_bins = array_distinct(
        array(assign_bin(PREDICTED, -2), assign_bin(PREDICTED, 2))
    )
    matches_df = (
        forecast_df.withColumn("band", explode(candidate_bins))
        .join(
            expected_df.withColumn("band", assign_bin("expected_prediction", 0)),
            [*COUNTRY_MONTH_KEY, "band"],
        )
        .filter(_matches_expected_forecast())
    )
    return pair_counts_df.select("failures").union(
        matches_df.selectExpr("-copies * fact_rows")
    )


def _get_forecast_and_expected_rows(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the distinct forecast rows and the expected predictions derived from the fact table.

    Their occurrence counts are in ``copies`` and ``fact_rows``, respectively.
    """
    expected_df = with_previous_value(tables[FACT], *COUNTRY_MONTH_KEY, INTENSITY).drop(
        INTENSITY
    )
    column_names = (*COUNTRY_MONTH_KEY, "expected_prediction", "fact_rows")
    return count_copies(tables[FORECAST]), count_copies(expected_df).toDF(*column_names)


def _matches_expected_forecast() -> Column:
    error = col(ERROR)
    absolute_error = col(ABSOLUTE_ERROR)
    squared_error = col("squared_error")
    max_deviation = greatest(
        F.abs(col(PREDICTED) - col("expected_prediction")),
        F.abs(absolute_error - F.abs(error)),
        F.abs(squared_error - error * error),
    )
    is_mismatch = (max_deviation > FORECAST_TOLERANCE) | (
        least(absolute_error, squared_error) < 0
    )
    return isnotnull("expected_prediction") & ~is_mismatch.eqNullSafe(True)


def _generate_rules() -> Iterator[Assertion]:
    def build_model_rules(
        model: str, grain: tuple[str, ...], required_columns: Sequence[str]
    ) -> list[Assertion]:
        return [
            Grain(model, grain),
            AcceptedValues(model, "country_code", EXPECTED_COUNTRIES),
            *(NotNull(model, column) for column in required_columns),
        ]

    for dataset in DATASETS:
        measures = filter(None, (dataset.reading, dataset.share))
        yield from build_model_rules(
            dataset.staging_model, dataset.grain, (*dataset.grain, *measures)
        )
    yield from build_model_rules(
        GENERATION_ROLLUP, COUNTRY_MONTH_KEY, (*ROLLUP_KEY, *GENERATION_COLUMNS)
    )
    yield from build_model_rules(
        EMISSIONS_ROLLUP, COUNTRY_MONTH_KEY, (*ROLLUP_KEY, *EMISSIONS_COLUMNS)
    )
    yield from build_model_rules(FACT, COUNTRY_MONTH_KEY, REQUIRED_FACT_COLUMNS)
    yield RowRule(FACT, INVALID_FACT_CONDITION)

    yield AcceptedValues(DIM_COUNTRY, "country_code", EXPECTED_COUNTRIES)
    for column in ("country_code", "country_name"):
        yield from (NotNull(DIM_COUNTRY, column), Unique(DIM_COUNTRY, column))

    yield from (NotNull(DIM_MONTH, column) for column in MONTH_COLUMNS)
    yield from (
        Unique(DIM_MONTH, column)
        for column in ("month_key", "month_start", "year_month")
    )
    yield AcceptedValues(DIM_MONTH, "calendar_month_number", tuple(range(1, 13)))
    yield AcceptedValues(DIM_MONTH, "calendar_quarter", ("Q1", "Q2", "Q3", "Q4"))

    yield Grain(FORECAST, COUNTRY_MONTH_KEY)
    yield from (NotNull(FORECAST, column) for column in FORECAST_COLUMNS)
    yield Relationship(FORECAST, "country_code", ColumnRef(DIM_COUNTRY, "country_code"))
    yield Relationship(FORECAST, "month", ColumnRef(DIM_MONTH, "month_start"))
    yield AcceptedValues(FORECAST, "evaluation_split", EVALUATION_SPLITS)
    yield AcceptedValues(FORECAST, "forecast_method", (FORECAST_METHOD,))
    yield QueryRule(FORECAST, forecast_mismatches, forecast_mismatch_count)


WAREHOUSE_RULES: tuple[Assertion, ...] = tuple(_generate_rules())


def find_duplicate_keys(
    tables: Tables, rules: Sequence[Assertion] = WAREHOUSE_RULES
) -> DataFrame:
    """Return the keys that violate a ``Grain`` rule, with their ``model`` and ``row_count``."""
    keys_df = union_with_label(
        {
            rule.model: rule.violations(tables)
            for rule in _filter_rules_by_type(rules, Grain)
        },
        "model",
    )
    return keys_df.select(*keys_df.drop("row_count").columns, "row_count")


def find_missing_values(
    tables: Tables, rules: Sequence[Assertion] = WAREHOUSE_RULES
) -> DataFrame:
    """Return one row per ``NotNull`` violation, with the key columns available in its model."""
    required_columns: dict[str, list[str]] = {}
    for rule in _filter_rules_by_type(rules, NotNull):
        required_columns.setdefault(rule.model, []).append(rule.column)
    output_columns = ("column_name", *COUNTRY_MONTH_KEY, "energy_source")

    def find_nulls(model: str) -> DataFrame:
        nulls_df = null_cells(tables[model], required_columns[model]).withColumnRenamed(
            "month_start", "month"
        )
        return nulls_df.select(
            *(name for name in output_columns if name in nulls_df.columns)
        )

    return union_with_label(
        {model: find_nulls(model) for model in required_columns}, "model"
    )


def find_duplicate_values(
    tables: Tables, rules: Sequence[Assertion] = WAREHOUSE_RULES
) -> DataFrame:
    """Return the values that violate a ``Unique`` rule, cast to strings."""
    return _list_violating_values(
        tables, _filter_rules_by_type(rules, Unique), "repeated_value"
    )


def find_rejected_values(
    tables: Tables, rules: Sequence[Assertion] = WAREHOUSE_RULES
) -> DataFrame:
    """Return the values that violate an ``AcceptedValues`` rule, cast to strings."""
    return _list_violating_values(
        tables, _filter_rules_by_type(rules, AcceptedValues), "rejected_value"
    )


def find_orphan_keys(
    tables: Tables, rules: Sequence[Assertion] = WAREHOUSE_RULES
) -> DataFrame:
    """Return the key of each orphaned row, once per ``Relationship`` rule it violates."""
    return union_all(
        rule.violations(tables).select(
            lit(rule.column).alias("column_name"), *COUNTRY_MONTH_KEY
        )
        for rule in _filter_rules_by_type(rules, Relationship)
    )


def with_verdict(fact_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the first assertion type each fact row fails, or 'accepted'."""
    duplicate_keys_df = Grain(FACT, COUNTRY_MONTH_KEY).violations({FACT: fact_df})
    verdict = (
        when(expr("country_code is null or month is null"), "null_key")
        .when(col("entity_code").isNull(), "unexpected_country")
        .when(col("row_count").isNotNull(), "repeated_key")
        .when(
            expr(" or ".join(f"{name} is null" for name in REQUIRED_FACT_COLUMNS)),
            "null_value",
        )
        .when(expr(INVALID_FACT_CONDITION), "business_rule")
        .otherwise("accepted")
    )
    return (
        fact_df.join(duplicate_keys_df, list(COUNTRY_MONTH_KEY), "left")
        .join(expected_df, col("country_code") == col("entity_code"), "left")
        .select(*fact_df.columns, verdict.alias("verdict"))
    )


def _filter_rules_by_type[Kind](
    rules: Sequence[Assertion], rule_type: type[Kind]
) -> list[Kind]:
    return [rule for rule in rules if isinstance(rule, rule_type)]


def _list_violating_values(
    tables: Tables, rules: Sequence[Unique | AcceptedValues], alias: str
) -> DataFrame:
    return union_all(
        rule.violations(tables).select(
            lit(rule.model).alias("model"),
            lit(rule.column).alias("column_name"),
            col(rule.column).cast("string").alias(alias),
            "row_count",
        )
        for rule in rules
    )
