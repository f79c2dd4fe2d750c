"""Landing zone that stores each file's latest usable response, byte for byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from io import BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    element_at,
    lit,
    sha2,
    split,
    substring_index,
    when,
)

from gridpanel.datasets import DATASET_NAMES, DATASETS, Dataset
from gridpanel.errors import IncompleteLanding
from gridpanel.operators.rows import create_local_df
from gridpanel.session import clone_session, register_pickle_by_value, run_concurrently
from gridpanel.sources import envelopes
from gridpanel.sources.envelopes import AUDIT_COLUMNS, FILE_KEY, RESPONSE_ORDER, USABLE
from gridpanel.sources.files import Location
from gridpanel.sources.scratch import working_tables
from gridpanel.sources.tables import Table, overwrite_tables
from gridpanel.sources.task_files import TaskFileSystems

register_pickle_by_value(__name__)

PLAIN_FILE_NAME = r"\A[a-z0-9][a-z0-9_.-]{0,150}\.json\z"
# Keep batches small, as a worker holds several copies of each. Larger payloads get their own batch.
BODY_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class LandingZone:
    """A directory containing ``files/<dataset>/<name>``, a file ledger and rejected responses."""

    folder: Location

    @property
    def files(self) -> Location:
        return self.folder / "files"

    @property
    def ledger(self) -> Table:
        """One row per landed file, with its source response, size, checksum and date range."""
        return Table(self.folder / "ledger")

    @property
    def rejected(self) -> Table:
        """One row per unusable response, with its status."""
        return Table(self.folder / "rejected")

    def land(self, responses_df: DataFrame) -> DataFrame:
        """Write each file's latest usable response unless a newer one has already landed.

        Deduplication uses only audit metadata, so only the selected payloads are read again.
        Returns the updated ledger.
        """
        audited_df = envelopes.with_date_range(envelopes.audit_responses(responses_df))
        join_keys = [*FILE_KEY, *RESPONSE_ORDER]
        for name in DATASET_NAMES:
            (self.files / name).make()
        with working_tables() as materialize:
            audited_df = materialize(
                audited_df.select(
                    *AUDIT_COLUMNS, "fetched_at", "first_date", "last_date"
                )
            )
            candidates_df = audited_df.filter(col("status") == USABLE)
            if self.ledger.exists():
                landed_df = self.ledger.read().select(*audited_df.columns)
                candidates_df = candidates_df.unionByName(
                    landed_df.join(candidates_df, join_keys, "left_anti")
                )
            latest_df = envelopes.get_latest_usable_responses(candidates_df).withColumn(
                "stored_name", _safe_file_name()
            )

            payloads_df = latest_df.join(
                responses_df.select(*join_keys, "payload"), join_keys
            )
            schema = (
                payloads_df.drop("payload")
                .withColumn("sha256", lit(None).cast("string"))
                .schema
            )
            write_payloads = partial(_write_bodies, self.files.resolved().uri)
            written_df = _with_small_arrow_batches(payloads_df).mapInArrow(
                write_payloads, schema
            )
            rejected_df = audited_df.filter(col("status") != USABLE).select(
                *AUDIT_COLUMNS
            )
            run_concurrently(
                self.folder.spark,
                lambda: self.ledger.merge(materialize(written_df), FILE_KEY),
                lambda: self.rejected.merge(rejected_df, ["response_id"]),
            )
        return self.ledger.read()

    def records(self) -> dict[Dataset, DataFrame]:
        """Read each dataset's raw rows, including the ``stored_name`` of their source file."""
        return {d: envelopes.file_records(self.files / d.name, d) for d in DATASETS}

    def inspect(self, read_content: bool = False) -> DataFrame:
        """Reconcile the ledger with storage, adding ``state``: intact, missing or altered.

        Empty files count as missing, and files with no ledger entry are added as unlisted.
        Compares sizes from a file listing by default, or checksums if ``read_content`` is set.
        """
        reader = self.folder.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(self.files.uri).select(
            element_at(split("path", "/"), -2).alias("dataset"),
            substring_index("path", "/", -1).alias("stored_name"),
            (sha2("content", 256) if read_content else col("length")).alias("found"),
        )
        state = (
            when(col("found").isNull(), "missing")
            .when(col("response_id").isNull(), "unlisted")
            .when(
                col("found") == col("sha256" if read_content else "byte_count"),
                "intact",
            )
            .otherwise("altered")
        )
        joined_df = self.ledger.read().join(
            files_df, ["dataset", "stored_name"], "full"
        )
        file_name = coalesce("file_name", "stored_name")
        return joined_df.withColumns({"file_name": file_name, "state": state}).drop(
            "found"
        )

    def load(self, warehouse_dir: Location) -> dict[Dataset, DataFrame]:
        """Overwrite the four raw tables with the landed records.

        Raises ``IncompleteLanding`` before writing if a dataset has no files or any file is
        not intact.
        """
        states = set(
            map(tuple, self.inspect().select("dataset", "state").distinct().collect())
        )
        errors = [
            f"{name} has no file"
            for name in DATASET_NAMES
            if (name, "intact") not in states
        ]
        errors += [
            f"a file of {name} is {state}"
            for name, state in states
            if state != "intact"
        ]
        if errors:
            raise IncompleteLanding("; ".join(sorted(errors)))
        raw_dfs = {
            d.raw_table: df.drop("stored_name") for d, df in self.records().items()
        }
        stored_dfs = overwrite_tables(warehouse_dir, raw_dfs)
        return {dataset: stored_dfs[dataset.raw_table] for dataset in DATASETS}


def _safe_file_name() -> Column:
    """Return the file name if it is safe on every file system, otherwise a hashed name."""
    name = col("file_name")
    hashed_name = concat(lit("~"), sha2(name, 256), lit(".json"))
    return when(name.rlike(PLAIN_FILE_NAME), name).otherwise(hashed_name)


def _with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Rebind the DataFrame to a cloned session with a small Arrow batch size limit."""
    options = {"spark.sql.execution.arrow.maxBytesPerBatch": BODY_BATCH_BYTES}
    return create_local_df(
        clone_session(df.sparkSession, options), [], df.schema
    ).union(df)


def _write_bodies(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs = TaskFileSystems()
    for batch in batches:
        rows = zip(
            batch["dataset"], batch["stored_name"], batch["payload"], strict=True
        )
        checksums = [
            _write_body(
                fs, f"{folder}/{dataset}", str(name), payload.as_buffer().to_pybytes()
            )
            for dataset, name, payload in rows
        ]
        yield batch.drop_columns("payload").append_column(
            "sha256", pa.array(checksums, pa.string())
        )


def _write_body(fs: TaskFileSystems, folder: str, name: str, payload: bytes) -> str:
    """Write a payload if changed and return its checksum. Archive the old one in ``_superseded``."""
    try:
        with fs.open(f"{folder}/{name}") as stream:
            existing = stream.read()
    except FileNotFoundError:
        existing = None
    if existing != payload:
        if existing:
            fs.put(
                BytesIO(existing),
                f"{folder}/_superseded/{hashlib.sha256(existing).hexdigest()}",
            )
        fs.put(BytesIO(payload), f"{folder}/{name}")
    return hashlib.sha256(payload).hexdigest()
