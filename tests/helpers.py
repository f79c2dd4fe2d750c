"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridpanel.datasets import DATASETS, Dataset
from gridpanel.plans import sql
from gridpanel.sources import inputs
from gridpanel.sources.files import Location

START = datetime(2026, 8, 1, tzinfo=UTC)


def make_record(
    dataset: Dataset, code, date, reading, series=None, **overrides
) -> dict:
    """Build a raw, non-aggregate country record with optional field overrides."""
    name = f"{code.strip().title()}land" if code else None
    record = {
        "entity": name,
        "entity_code": code,
        "is_aggregate_entity": False,
        "date": date,
    }
    record[dataset.raw_reading] = reading
    if dataset.by_source:
        record |= {"series": series, "is_aggregate_series": False, dataset.share: 50.0}
    return record | overrides


def make_response(
    response_id: int, dataset: str, body, hour: int = 0, **overrides
) -> dict:
    """Build an API response row, wrapping a list ``body`` in a JSON envelope."""
    return {
        "response_id": response_id,
        "run_id": "august",
        "dataset": dataset,
        "file_name": "all.json",
        "requested_codes": ["AAA"],
        "fetched_at": START + timedelta(hours=hour),
        "http_status": 200,
        "payload": json.dumps({"data": body}) if isinstance(body, list) else body,
    } | overrides


def make_revision(
    revision_id: int, dataset: str, code, date, reading, hour: int = 0, **overrides
) -> dict:
    """Build a revision row whose ``received_at`` defaults to its publication time."""
    published_at = START + timedelta(hours=hour)
    return {
        "revision_id": revision_id,
        "dataset": dataset,
        "entity": f"{code.strip().title()}land" if code else None,
        "entity_code": code,
        "is_aggregate_entity": False,
        "is_aggregate_series": False,
        "date": date,
        "reading": reading,
        "is_withdrawn": False,
        "published_at": published_at,
        "received_at": published_at,
    } | overrides


def make_valid_inputs() -> dict[str, list[dict]]:
    """Build raw rows and responses for two countries and three months that pass all assertions."""
    observations = [
        (code, f"2024-{month}-01", month)
        for code in ("AAA", "BBB")
        for month in (10, 11, 12)
    ]
    rows = {
        dataset.raw_table: [
            make_record(dataset, code, date, float(reading), series)
            for code, date, reading in observations
            for series in (("Wind", "Gas") if dataset.by_source else (None,))
        ]
        for dataset in DATASETS
    }
    return rows | {
        "expected_countries": [{"entity_code": "AAA"}, {"entity_code": "BBB"}],
        "api_responses": [
            make_response(n, d.name, rows[d.raw_table]) for n, d in enumerate(DATASETS)
        ],
    }


def write_inputs(
    data_dir: Path,
    rows: Mapping[str, Sequence[dict]],
    base_dir: str | None = None,
    folders: bool = False,
) -> str:
    """Write all input tables, appending ``rows`` to the data from ``base_dir`` if given.

    Each table is a single file or, if ``folders`` is set, a directory that accepts more files.
    """
    schemas = {dataset.raw_table: dataset.raw_schema for dataset in DATASETS} | {
        "expected_countries": StructType.fromDDL(inputs.EXPECTED_COUNTRIES_SCHEMA),
        "api_responses": StructType.fromDDL(inputs.API_RESPONSES_SCHEMA),
        "record_revisions": StructType.fromDDL(inputs.RECORD_REVISIONS_SCHEMA),
    }
    for name, schema in schemas.items():
        base_rows = (
            pq.read_table(f"{base_dir}/{name}.parquet").to_pylist() if base_dir else []
        )
        table = pa.Table.from_pylist(
            [*base_rows, *rows.get(name, [])], to_arrow_schema(schema)
        )
        path = data_dir / f"{name}.parquet" / ("first.parquet" if folders else "")
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, path)
    return str(data_dir)


def local_path(location: Location) -> Path:
    """Convert a location on the local file system to a ``Path``."""
    return Path(location.uri.removeprefix("file:"))


def read_visible_files(location: Location) -> dict[str, bytes]:
    """Return file contents by relative path, skipping the hidden paths that readers ignore."""
    root = local_path(location)
    paths = (path.relative_to(root) for path in root.rglob("*") if path.is_file())
    visible_paths = (
        path for path in paths if not any(part[0] in "_." for part in path.parts)
    )
    return {str(path): (root / path).read_bytes() for path in sorted(visible_paths)}


@contextmanager
def without_automatic_broadcasts(spark):
    """Temporarily disable automatic broadcast joins to simulate large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"create view {path.stem} as from '{path}'")
        return conn.sql(sql.build_statement(name)).to_arrow_table()


def bag(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the number of shuffle records written."""
    return _sum_plan_metric(df, "", "shuffleRecordsWritten")


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the number of rows read from Parquet files."""
    return _sum_plan_metric(df, "Scan parquet", "numOutputRows")


def _sum_plan_metric(df: DataFrame, node_prefix: str, metric_name: str) -> int:
    def sum_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        metric = node.metrics().get(metric_name)
        children = node.children()
        is_match = metric.isDefined() and node.nodeName().startswith(node_prefix)
        node_value = metric.get().value() if is_match else 0
        return node_value + sum(
            sum_subtree(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def track_write_shuffles(monkeypatch) -> dict[str, int]:
    """Patch the Parquet writer to record each write's shuffled row count by output path."""
    original_write = DataFrameWriter.parquet
    shuffle_counts = {}

    def tracked_write(writer, path):
        shuffle_counts[path] = count_shuffled_rows(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", tracked_write)
    return shuffle_counts


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows, ignoring row order and allowing a float tolerance."""
    left, right = (_sort_rows(table) for table in (actual, expected))
    assert left.schema.names == right.schema.names
    assert left.schema.types == right.schema.types
    assert len(left) == len(right)
    for name in left.schema.names:
        assert left[name].is_null() == right[name].is_null(), name
        if pa.types.is_floating(left[name].type):
            values = (table[name].drop_null().to_numpy() for table in (left, right))
            np.testing.assert_allclose(
                *values, tolerance, tolerance, equal_nan=False, err_msg=name
            )
        else:
            assert left[name] == right[name], name


def _sort_rows(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    keys = {name: table[name] for name in table.schema.names if name not in float_cols}
    keys |= {name: pc.round(table[name], 7) for name in float_cols}
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )
