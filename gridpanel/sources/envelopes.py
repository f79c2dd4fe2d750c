"""Validate, deduplicate and parse API responses.

A valid payload is an envelope: a single JSON object whose ``data`` array holds the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    bool_or,
    col,
    concat,
    count_if,
    desc,
    exists,
    explode,
    from_json,
    get,
    inline,
    lit,
    octet_length,
    posexplode,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from gridpanel.datasets import DATASET_NAMES, Dataset
from gridpanel.sources.files import Location

FILE_KEY = ("dataset", "file_name")
RESPONSE_ORDER = ("fetched_at", "response_id")
AUDIT_COLUMNS = (
    "response_id",
    "run_id",
    *FILE_KEY,
    "status",
    "byte_count",
    "record_count",
)
USABLE = "usable"

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
AUDIT_PAYLOAD_SCHEMA = """
    bodies array<struct<data: array<struct<entity_code: string, date: string>>>>, unreadable string
"""


def envelope_schema(dataset: Dataset) -> StructType:
    """Return the envelope read schema. An explicit schema keeps whole numbers typed as doubles."""
    return StructType().add("data", ArrayType(dataset.raw_schema))


def audit_responses(responses_df: DataFrame) -> DataFrame:
    """Add ``status``, ``byte_count``, ``record_count`` and ``records`` (entity code and date)."""
    payload = col("payload")
    parsed = col("parsed")
    is_http_ok = col("http_status").eqNullSafe(200)
    # Spark's parser ignores content after the first complete JSON value. To detect it, wrap the
    # payload in an array, followed by a sentinel envelope whose date is the payload's hash.
    # The sentinel is parsed as the second element only if the payload is exactly one value.
    sentinel = xxhash64(payload).cast("string")
    prefix = lit('{"bodies":[')
    suffix = lit('"}]}]}')
    wrapped_payload = concat(
        prefix, payload, lit(',{"data":[{"date":"'), sentinel, suffix
    )
    parse_expr = from_json(
        when(is_http_ok, wrapped_payload), AUDIT_PAYLOAD_SCHEMA, STRICT_JSON
    )

    envelope = get(parsed["bodies"], 0)
    records = envelope["data"]
    is_malformed = (
        parsed["unreadable"].isNotNull()
        | envelope.isNull()
        | ~get(get(parsed["bodies"], 1)["data"], 0)["date"].eqNullSafe(sentinel)
        | exists(records, lambda record: record.isNull())
    )
    status = (
        when(~col("dataset").isin(*DATASET_NAMES).eqNullSafe(True), "unknown_dataset")
        .when(~is_http_ok, "http_error")
        .when(payload.isNull(), "missing")
        .when(payload == "", "empty")
        .when(is_malformed, "malformed")
        .when(array_size(records) > 0, USABLE)
        .otherwise("no_records")
    )
    record_count = when(status == USABLE, array_size(records)).otherwise(0)
    # The explode acts as an optimizer barrier, so downstream filters do not re-parse the payload.
    return responses_df.withColumn("parsed", explode(array(parse_expr))).select(
        *responses_df.columns,
        status.alias("status"),
        octet_length(payload).cast("long").alias("byte_count"),
        record_count.cast("long").alias("record_count"),
        records.alias("records"),
    )


def get_latest_usable_responses(audited_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest usable response for each combination of file key and ``extra_keys``."""
    usable_df = audited_df.filter(col("status") == USABLE)
    return rank_latest_responses(usable_df, 1, *extra_keys).drop("age")


def rank_latest_responses(
    responses_df: DataFrame, limit: int, *extra_keys: str
) -> DataFrame:
    """Return the latest ``limit`` responses per file and ``extra_keys``; ``age`` 1 is the latest.

    Spark also applies the limit before the shuffle, so files with many attempts cause no skew.
    """
    window = Window.partitionBy(*FILE_KEY, *extra_keys).orderBy(
        *map(desc, RESPONSE_ORDER)
    )
    return responses_df.withColumn("age", row_number().over(window)).filter(
        col("age") <= limit
    )


def with_date_range(audited_df: DataFrame) -> DataFrame:
    """Add ``first_date`` and ``last_date``, the min and max of the records' date strings."""
    dates = col("records.date")
    return audited_df.withColumns(
        {"first_date": array_min(dates), "last_date": array_max(dates)}
    )


def count_records_by_requested_code(responses_df: DataFrame) -> DataFrame:
    """Count the records per requested entity code in each file's latest usable response."""
    audited_df = with_date_range(audit_responses(responses_df)).withColumn(
        "codes", col("records.entity_code")
    )
    latest_df = get_latest_usable_responses(audited_df).withColumnRenamed(
        "record_count", "file_records"
    )
    file_stats_cols = ("file_records", "first_date", "last_date")
    # Prepend the requested codes so that a country with no records still forms a group.
    codes_df = latest_df.select(
        *FILE_KEY,
        *file_stats_cols,
        array_size("requested_codes").alias("requested"),
        posexplode(concat("requested_codes", "codes")).alias("place", "entity_code"),
    )
    is_record = col("place") >= col("requested")
    return (
        codes_df.groupBy(*FILE_KEY, "entity_code", *file_stats_cols)
        .agg(
            count_if(is_record).alias("record_count"),
            bool_or(~is_record).alias("asked"),
        )
        .filter("asked and entity_code is not null")
        .select(*FILE_KEY, "entity_code", "record_count", *file_stats_cols)
    )


def parse_records(dataset: Dataset) -> Column:
    """Parse the ``data`` array from a usable ``payload``, failing on any type mismatch."""
    return from_json("payload", envelope_schema(dataset), {"mode": "FAILFAST"})["data"]


def explode_payload_records(
    responses_df: DataFrame, dataset: Dataset, *passthrough_cols: str
) -> DataFrame:
    """Explode one dataset's usable responses into raw rows, with ``passthrough_cols`` first."""
    dataset_df = responses_df.filter(col("dataset") == dataset.name)
    return dataset_df.select(*passthrough_cols, inline(parse_records(dataset)))


def file_records(input_dir: Location, dataset: Dataset) -> DataFrame:
    """Read raw rows from envelope files, with the file name in a leading ``stored_name`` column."""
    reader = input_dir.spark.read.schema(envelope_schema(dataset))
    envelopes_df = reader.json(input_dir.uri, multiLine=True, mode="FAILFAST")
    return envelopes_df.select(
        col("_metadata.file_name").alias("stored_name"), inline("data")
    )
