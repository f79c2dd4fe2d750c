"""Sorted CSV exports for reporting tools."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, spark_partition_id
from pyspark.sql.types import StructType

from gridpanel.errors import EmptyOutput
from gridpanel.session import map_concurrently
from gridpanel.sources.files import Journal, Location

# Use RFC 4180 quoting and preserve strings exactly, including surrounding whitespace.
CSV_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(
    tables: Mapping[str, DataFrame],
    sort_keys: Mapping[str, Sequence[str]],
    output_dir: Location,
) -> Location:
    """Export each table in ``sort_keys`` to a new subdirectory of ``output_dir`` and return it.

    Tables are sorted with nulls last and range-partitioned, so file names follow the sort order.
    The export becomes visible to ``get_latest_export`` only after all tables are written.
    Raises ``EmptyOutput`` before writing anything if any table is empty.
    """
    spark = output_dir.spark
    empty_flags = map_concurrently(
        spark, lambda name: tables[name].isEmpty(), sort_keys
    )
    empty_tables = [
        name for name, is_empty in zip(sort_keys, empty_flags, strict=True) if is_empty
    ]
    if empty_tables:
        raise EmptyOutput(f"nothing to export in {', '.join(empty_tables)}")

    export_dir = output_dir.unique_child("export")

    def write_table(name: str) -> None:
        # Use the source partition id as the last sort key so a hot key can span several files.
        df = tables[name].withColumn("source_partition", spark_partition_id())
        sorted_df = df.orderBy(
            *map(asc_nulls_last, sort_keys[name]), "source_partition"
        )
        writer = sorted_df.drop("source_partition").write.options(
            **CSV_FORMAT, emptyValue=""
        )
        writer.csv((export_dir / name).uri)

    map_concurrently(spark, write_table, sort_keys)
    Journal(output_dir / "_manifest").append(
        {"folder": export_dir.name, "tables": list(sort_keys)}
    )
    return export_dir


def get_latest_export(output_dir: Location) -> Location:
    """Return the latest completed export directory, which has one subdirectory per table."""
    _, manifest = Journal(output_dir / "_manifest").last()
    if manifest is None:
        raise FileNotFoundError(f"nothing has been exported to {output_dir}")
    return output_dir / manifest["folder"]


def read_csv(table_dir: Location, schema: StructType) -> DataFrame:
    """Read an exported table, failing on any header or value that does not match the schema."""
    reader = table_dir.spark.read.schema(schema).options(**CSV_FORMAT)
    return reader.csv(
        table_dir.uri, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
