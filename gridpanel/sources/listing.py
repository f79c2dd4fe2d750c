"""List files with a Spark job and fingerprint the listing to detect input changes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, unix_millis, xxhash64

from gridpanel.sources.files import Location


class Snapshot(NamedTuple):
    """A point-in-time listing summary. ``fingerprint`` covers each file's path, size and mtime."""

    fingerprint: str
    total_bytes: int
    modified: int


def list_files(locations: Sequence[Location]) -> DataFrame:
    """Recursively list the ``path``, ``length`` and ``modified`` time of files Spark would read."""
    reader = (
        locations[0].spark.read.format("binaryFile").option("recursiveFileLookup", True)
    )
    files_df = reader.load([location.uri for location in locations])
    return files_df.select(
        "path", "length", unix_millis("modificationTime").alias("modified")
    )


def compute_snapshot(files_df: DataFrame) -> Snapshot:
    """Summarize a file listing in a single aggregation, regardless of the number of files."""
    file_count, digest, total_bytes, last_modified = files_df.agg(
        count("*"),
        bit_xor(xxhash64(*files_df.columns)),
        F.sum("length"),
        F.max("modified"),
    ).first()
    return Snapshot(f"{file_count}:{digest}", total_bytes or 0, last_modified or 0)
