"""Publish a run's output files to ``runs/<run id>`` and ``latest``."""

from __future__ import annotations

import re
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import SparkSession

from gridpanel.errors import EmptyOutput, RunIdTaken
from gridpanel.session import register_pickle_by_value
from gridpanel.sources.files import Journal, Location
from gridpanel.sources.listing import list_files, compute_snapshot
from gridpanel.sources.task_files import S3_ENCRYPTION, S3_SCHEMES, TaskFileSystems

register_pickle_by_value(__name__)

DEFAULT_PREFIX = "gridpanel"


def resolve_run_id(run_id: str | None = None) -> str:
    """Return a validated, path-safe run id. Defaults to the UTC time, e.g. 20260810T000000Z."""
    run_id = run_id or f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}"
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.+-]*", run_id):
        raise ValueError(f"{run_id!r} cannot name a run folder")
    return run_id


@dataclass(frozen=True)
class Destination:
    """The root directory for published runs."""

    root: Location

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        destination: Location | str | None,
        prefix: str = DEFAULT_PREFIX,
    ) -> Destination:
        """Create a destination at ``destination/prefix``. S3 encryption defaults to AES-256."""
        if not destination:
            raise ValueError("a destination is required")
        parsed_uri = urlsplit(str(destination))
        if parsed_uri.scheme in S3_SCHEMES:
            config_key = f"fs.s3a.bucket.{parsed_uri.netloc}.encryption.algorithm"
            spark._jsc.hadoopConfiguration().setIfUnset(config_key, S3_ENCRYPTION)
        return cls(
            Location.of(spark, destination) / (prefix.strip("/") or DEFAULT_PREFIX)
        )

    @property
    def latest(self) -> Location:
        """A copy of the current run at a fixed path, rewritten non-atomically on publish."""
        return self.root / "latest"

    def run_folder(self, run_id: str) -> Location:
        return self.root / "runs" / run_id

    def current(self) -> Location | None:
        """Return the run directory in the ``latest`` manifest, if any. It is always complete."""
        run_id = published_run_id(self.latest)
        return self.run_folder(run_id) if run_id else None

    def publish(
        self,
        outputs: Mapping[str, Location],
        run_id: str | None = None,
        origin: str | None = None,
    ) -> str:
        """Copy each output directory to its relative path under the run directory and ``latest``.

        Tasks write files directly to their final paths, and manifests are committed once the run
        is complete; no directory is renamed. A run with a manifest is immutable. Republishing its
        id makes it the current run, or raises ``RunIdTaken`` if ``origin`` differs. ``origin``
        defaults to the fingerprint of the output files. Returns the run id.
        """
        run_id = resolve_run_id(run_id) if run_id else self._unused_run_id()
        snapshot = (
            compute_snapshot(list_files(list(outputs.values()))) if outputs else None
        )
        if snapshot is None or not snapshot.total_bytes:
            raise EmptyOutput(f"run {run_id} has no output files")
        run_dir = self.run_folder(run_id)
        origin = origin or snapshot.fingerprint
        _, manifest = _manifest(run_dir).last()
        if manifest is None:
            self._fill(run_dir, outputs)
            manifest = {
                "run_id": run_id,
                "origin": origin,
                "bytes": snapshot.total_bytes,
            }
            _manifest(run_dir).add(1, manifest)
        elif manifest["origin"] != origin:
            raise RunIdTaken(f"run {run_id} is already published, from other data")

        if _manifest(self.latest).last()[1] != manifest | {"copied": True}:
            _manifest(self.latest).append(manifest | {"copied": False})
            self._fill(self.latest, {"": run_dir})
            _manifest(self.latest).append(manifest | {"copied": True})
        return run_id

    def _unused_run_id(self) -> str:
        while self.run_folder(run_id := resolve_run_id()).exists():
            time.sleep(0.2)
        return run_id

    def _fill(self, folder: Location, outputs: Mapping[str, Location]) -> None:
        """Replace the data in ``folder`` with the outputs, archiving it under ``_superseded``."""
        if folder.exists() and any(name[0] not in "_." for name in folder.children()):
            archive_dir = (self.root.resolved() / "_superseded").unique_child(
                folder.name
            )
            _transfer({"": folder}, archive_dir, keep=False)
        _transfer(outputs, folder.make().resolved(), keep=True)


def published_run_id(folder: Location) -> str | None:
    """Return the run id from the manifest of a run directory or ``latest``, if it has one."""
    _, manifest = _manifest(folder).last()
    return manifest and manifest["run_id"]


def _manifest(folder: Location) -> Journal:
    return Journal(folder / "_manifest")


def _transfer(sources: Mapping[str, Location], target: Location, keep: bool) -> None:
    """Copy (if ``keep``) or move directories to paths under ``target``, balancing tasks by size."""
    sources = {path: source.resolved() for path, source in sources.items()}
    routes = {
        f"{source}/": (target / path / "").uri for path, source in sources.items()
    }
    paths_df = list_files(list(sources.values())).select("path")
    transferred_df = paths_df.mapInArrow(
        partial(_transfer_files, routes, keep), paths_df.schema
    )
    transferred_df.write.format("noop").mode("append").save()


def _transfer_files(
    routes: Mapping[str, str], keep: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs = TaskFileSystems()
    for batch in batches:
        for path in batch["path"].to_pylist():
            source_prefix = max(
                (prefix for prefix in routes if path.startswith(prefix)), key=len
            )
            target_path = routes[source_prefix] + path.removeprefix(source_prefix)
            if keep:
                with fs.open(path) as stream:
                    fs.put(stream, target_path)
            else:
                fs.move(path, target_path)
        yield batch
