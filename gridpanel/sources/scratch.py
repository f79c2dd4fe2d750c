"""Scratch storage for intermediate results that survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridpanel.sources.files import Location

# Materializes a DataFrame and returns it as read back from storage.
type Store = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> Location:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        system_temp_dir = Location.of(spark, f"file:{tempfile.gettempdir()}")
        checkpoint_dir = system_temp_dir.temporary_child("gridpanel").uri
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return Location.of(spark, checkpoint_dir)


def work_folder(
    spark: SparkSession, path: Location | str | None, label: str
) -> Location:
    """Return ``path`` if given, otherwise a new scratch subdirectory scoped to this application."""
    if path is not None:
        return Location.of(spark, path)
    return shared_folder(spark).temporary_child(label)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared scratch directory and read it back.

    Unlike caching, this truncates the lineage, survives executor loss, and lets downstream steps
    prune columns and plan joins using the actual data size.
    """
    return _write_and_read(df, work_folder(df.sparkSession, None, "step"))


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of the context, deleting its files on exit."""
    with shared_folder(df.sparkSession).scoped_child("step") as folder:
        yield _write_and_read(df, folder)


@contextmanager
def working_tables() -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are all deleted when the context exits."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(materialized(df))


def _write_and_read(df: DataFrame, folder: Location) -> DataFrame:
    df.write.parquet((folder / "rows").uri)
    return df.sparkSession.read.schema(df.schema).parquet((folder / "rows").uri)
