"""Data profiling for raw records and built tables. Findings are reported but never fail a run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lag,
    lit,
    percentile_approx,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from gridpanel.datasets import COUNTRY_MONTH_KEY, DATASET_NAMES, DATASETS, Dataset
from gridpanel.functions.dates import months_since_origin
from gridpanel.operators.labels import (
    LABEL_CODE_COLUMN,
    get_frequent_values,
    dictionary_encode_labels,
)
from gridpanel.operators.rows import create_local_df, union_with_label, union_all
from gridpanel.session import run_concurrently
from gridpanel.sources.files import Location
from gridpanel.sources.scratch import materialized
from gridpanel.sources.tables import Table

RAW_REPORTS = ("raw_findings", "raw_country_status", "raw_date_coverage")

# HyperLogLog sketches with 2^14 registers have about 1% error; quantile rank error is at most 0.05%.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 2000
# Maximum number of date strings to encode in bitmaps; the rest stay as strings.
MAX_FREQUENT_DATES = 1024


def load_summary(records_df: DataFrame) -> DataFrame:
    """Return the row count, distinct entity code count and min/max date string per dataset."""
    return records_df.groupBy("dataset").agg(
        count("*").alias("row_count"),
        count_distinct("entity_code").alias("countries"),
        F.min("date").alias("first_month"),
        F.max("date").alias("last_month"),
    )


def date_coverage(records_df: DataFrame) -> DataFrame:
    """Return the min, max and distinct count of date strings per dataset and raw entity code.

    Dates repeat across countries, so an initial scan indexes the frequent ones. Each task then
    holds one bitmap per entity code for every 64 dates, instead of one row per date.
    """
    frequent_dates = get_frequent_values(records_df, "date", MAX_FREQUENT_DATES)
    date_index_df = create_local_df(
        records_df.sparkSession, enumerate(frequent_dates), "place int, date string"
    )
    dates_df = records_df.select("dataset", "entity_code", "date")
    bitmap_bucket = expr("place div 64 as word")
    rare_date = expr("if(place is null, date, null) as rare")
    buckets_df = (
        dates_df.join(broadcast(date_index_df), "date", "left")
        .groupBy("dataset", "entity_code", bitmap_bucket, rare_date)
        .agg(
            F.min("place").alias("lowest"),
            F.max("place").alias("highest"),
            expr("bit_count(bit_or(shiftleft(1L, place % 64))) as marked"),
        )
    )
    date_lookup = lit(frequent_dates).cast("array<string>")
    return buckets_df.groupBy("dataset", "entity_code").agg(
        F.min(coalesce("rare", get(date_lookup, "lowest"))).alias("first_date"),
        F.max(coalesce("rare", get(date_lookup, "highest"))).alias("last_date"),
        (count("rare") + zeroifnull(F.sum("marked"))).alias("distinct_dates"),
    )


def country_status(
    records_df: DataFrame, expected_df: DataFrame, row_count_expr: str = "1L"
) -> DataFrame:
    """Label each dataset's entity codes as present, missing or unexpected, and count their rows.

    ``row_count_expr`` is a SQL expression for the number of rows each record represents.
    """
    observed_df = records_df.selectExpr(
        "dataset", "entity_code", f"{row_count_expr} as rows"
    )
    expected_keys_df = expected_df.select(
        explode(lit(list(DATASET_NAMES))), "entity_code", lit(0)
    )
    status = (
        when(F.min("rows") > 0, "unexpected")
        .when(F.max("rows") > 0, "present")
        .otherwise("missing")
    )
    return (
        observed_df.filter("entity_code is not null")
        .union(expected_keys_df)
        .groupBy("dataset", "entity_code")
        .agg(status.alias("status"), F.sum("rows").alias("row_count"))
    )


def validate_raw(
    records_df: DataFrame,
    expected_df: DataFrame,
    folder: Location,
    frequent_series: Sequence[str] = (),
) -> DataFrame:
    """Write the raw findings, country status and date coverage reports, and return the findings.

    The records are scanned once to build a summary by entity code and date for all three reports.
    Passing ``frequent_series`` does not affect the results, but avoids shuffling one row per record
    for those series.
    """
    findings_table, status_table, coverage_table = (
        Table(folder / name) for name in RAW_REPORTS
    )
    with materialized(_summarize_records(records_df, frequent_series)) as summary_df:

        def write_reports() -> DataFrame:
            status_df = status_table.replace(
                country_status(summary_df, expected_df, "row_count")
            )
            return findings_table.replace(_build_findings(summary_df, status_df))

        return run_concurrently(
            folder.spark,
            write_reports,
            lambda: coverage_table.replace(date_coverage(summary_df)),
        )[0]


def sketch_profile(records_df: DataFrame) -> DataFrame:
    """Estimate distinct counts and quantiles for one dataset, shuffling only the sketches."""

    def approx_distinct(hash_column: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(hash_column, SKETCH_BITS))

    # xxhash64 skips nulls, so also hash a null indicator for each key column.
    key_columns = [col(name) for name in ("entity_code", "date", "series")]
    quantiles = percentile_approx("reading", [0.01, 0.5, 0.99], QUANTILE_ACCURACY)
    return records_df.agg(
        count("*").alias("row_count"),
        count_if(isnull("reading")).alias("null_readings"),
        approx_distinct(
            when(key_columns[0].isNotNull(), xxhash64(key_columns[0]))
        ).alias("countries"),
        approx_distinct(xxhash64(*key_columns, *map(isnull, key_columns))).alias(
            "distinct_keys"
        ),
        *(
            quantiles[i].alias(f"reading_p{p}")
            for i, p in enumerate(("01", "50", "99"))
        ),
    )


def month_gaps(staged: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return each range of missing months between two observed months, per dataset and country."""
    keys_df = union_with_label(
        {d.name: df.select(*COUNTRY_MONTH_KEY) for d, df in staged.items()}, "dataset"
    )
    months_df = keys_df.withColumn("month", trunc("month", "month")).distinct()
    window = Window.partitionBy("dataset", "country_code").orderBy("month")
    return (
        months_df.withColumn("before", lag("month").over(window))
        .select(
            "dataset",
            "country_code",
            add_months("before", 1).alias("gap_start"),
            add_months("month", -1).alias("gap_end"),
            (months_since_origin("month") - months_since_origin("before") - 1).alias(
                "missing_months"
            ),
        )
        .filter("missing_months > 0 and country_code is not null")
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count``, ``column_count`` and ``null_cells``."""
    return df.selectExpr(
        "count(*) as row_count",
        f"{len(df.columns)} as column_count",
        f"{_null_count_expr(df)} as null_cells",
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Return a single row of control totals that consumers can use to verify an export is complete."""

    def build_sum_expr(sql_function: str, data_type: str, zero: str) -> str:
        columns = [name for name, column_type in df.dtypes if column_type == data_type]
        return " + ".join(
            [zero, *(f"coalesce(sum({sql_function}(`{c}`)), {zero})" for c in columns)]
        )

    return df.agg(
        lit(",".join(df.columns)).alias("header"),
        count("*").alias("row_count"),
        expr(_null_count_expr(df)).alias("empty_cells"),
        expr(build_sum_expr("char_length", "string", "0L")).alias("text_chars"),
        expr(build_sum_expr("abs", "double", "0D")).alias("abs_total"),
    )


def _null_count_expr(df: DataFrame) -> str:
    return " + ".join(f"(count(*) - count(`{name}`))" for name in df.columns)


def _summarize_records(
    records_df: DataFrame, frequent_series: Sequence[str]
) -> DataFrame:
    """Compute row, duplicate key and null counts and measure ranges per dataset, code and date."""
    measures = ("reading", "share_pct")
    columns = ("entity", "entity_code", "date", *measures)
    agg_exprs = [
        "count(*) as row_count",
        *(f"count_if({c} is null) as {c}_nulls" for c in columns),
    ]
    for name in measures:
        agg_exprs += [
            f"min({name}) as {name}_minimum",
            f"max({name}) as {name}_maximum",
        ]
    duplicate_flags = (
        f"int(count_if({LABEL_CODE_COLUMN} = {code}) > 1)"
        for code in range(len(frequent_series) + 1)
    )
    agg_exprs += [
        f"count_if(series is null and {LABEL_CODE_COLUMN} = 0) as series_nulls",
        f"{' + '.join(duplicate_flags)} as duplicate_key_groups",
    ]
    encoded_df = dictionary_encode_labels(records_df, "series", frequent_series)
    metrics_df = encoded_df.groupBy("dataset", "entity_code", "date", "series").agg(
        *map(expr, agg_exprs)
    )
    return _roll_up_metrics(metrics_df.drop("series"), "dataset", "entity_code", "date")


def _roll_up_metrics(metrics_df: DataFrame, *group_columns: str) -> DataFrame:
    """Roll metrics up to a coarser grain: min of minimums, max of maximums and sum of counts."""
    agg_by_suffix = {"minimum": "min", "maximum": "max"}
    metric_columns = (name for name in metrics_df.columns if name not in group_columns)
    agg_exprs = (
        f"{agg_by_suffix.get(name.rpartition('_')[2], 'sum')}({name}) as {name}"
        for name in metric_columns
    )
    return metrics_df.groupBy(*group_columns).agg(*map(expr, agg_exprs))


def _build_findings(summary_df: DataFrame, status_df: DataFrame) -> DataFrame:
    """Build the findings report, with one row per dataset, check and column."""
    country_counts_df = status_df.groupBy("dataset").agg(
        expr("count_if(status != 'missing') as countries"),
        expr("count_if(status = 'missing') as missing_countries"),
        expr("count_if(status = 'unexpected') as unexpected_countries"),
    )
    findings_df = union_all(
        metrics_df.unpivot("dataset", None, "figure", "finding")
        for metrics_df in (
            _roll_up_metrics(summary_df.drop("entity_code", "date"), "dataset"),
            country_counts_df,
        )
    )
    checks_df = create_local_df(
        summary_df.sparkSession,
        [
            (dataset.name, *check)
            for dataset in DATASETS
            for check in _get_check_specs(dataset)
        ],
        "dataset string, check_name string, column_name string, figure string, if_empty double",
    )
    return checks_df.join(findings_df, ["dataset", "figure"], "left").select(
        "dataset",
        "check_name",
        "column_name",
        coalesce("finding", "if_empty").alias("finding"),
    )


def _get_check_specs(
    dataset: Dataset,
) -> list[tuple[str, str | None, str, float | None]]:
    """Return a dataset's checks as (check name, raw column, metric name, default if empty)."""
    table_checks = (
        "duplicate_key_groups",
        "countries",
        "missing_countries",
        "unexpected_countries",
    )
    string_columns = ["entity", "entity_code", "date"]
    measures = {dataset.raw_reading: "reading"}
    if dataset.by_source:
        string_columns.append("series")
        measures[dataset.share] = "share_pct"
    checks = [
        ("rows", None, "row_count", 0.0),
        *((name, None, name, 0.0) for name in table_checks),
    ]
    checks += [("nulls", column, f"{column}_nulls", 0.0) for column in string_columns]
    for column, measure in measures.items():
        checks.append(("nulls", column, f"{measure}_nulls", 0.0))
        checks += [
            (stat, column, f"{measure}_{stat}", None) for stat in ("minimum", "maximum")
        ]
    return checks
