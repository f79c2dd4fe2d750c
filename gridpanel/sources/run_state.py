"""Persistent job state: stage progress for resuming runs, and a lease-based run lock."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from gridpanel.errors import RunInProgress
from gridpanel.sources.files import Journal

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 2
LEASE_SECONDS = 120.0


@dataclass
class Stage:
    """The progress of one stage; ``status`` is skipped, running, failed or done."""

    name: str
    status: str = "skipped"
    attempts: int = 0
    row_count: int | None = None
    error: str | None = None


def resume_stages(
    journal: Journal, stage_funcs: Mapping[str, Callable[[], int]]
) -> list[Stage]:
    """Run the stages not marked done in the journal, in order, stopping if one exhausts its retries.

    Each attempt is recorded before it starts, so one that crashes the process still counts.
    """
    version, saved_entries = journal.last()
    saved_stages = {entry["name"]: Stage(**entry) for entry in saved_entries or []}
    stages = [saved_stages.get(name, Stage(name)) for name in stage_funcs]

    def save_progress() -> None:
        nonlocal version
        version += 1
        journal.add(version, [asdict(stage) for stage in stages])

    for stage in stages:
        while stage.status != "done" and stage.attempts < MAX_ATTEMPTS:
            stage.status, stage.attempts, stage.error = (
                "running",
                stage.attempts + 1,
                "stopped",
            )
            save_progress()
            try:
                stage.row_count, stage.status, stage.error = (
                    stage_funcs[stage.name](),
                    "done",
                    None,
                )
            except Exception as error:
                stage.status, stage.error = "failed", f"{type(error).__name__}: {error}"
                log.warning(
                    "attempt %d at %s failed: %s",
                    stage.attempts,
                    stage.name,
                    stage.error,
                )
            save_progress()
        if stage.status != "done":
            stage.status = "failed"
            log.error(
                "stage %s failed, so the run ends here: %s", stage.name, stage.error
            )
            break
    return stages


@contextmanager
def only_active_run(
    journal: Journal, run_id: str, lease: float = LEASE_SECONDS
) -> Iterator[None]:
    """Hold an exclusive run lock for the duration of the context, or raise ``RunInProgress``.

    The lock is a lease renewed by a background thread, so it expires if the process is killed.
    """
    version, current_lease = journal.last()
    if current_lease and current_lease["until"] > time.time():
        raise RunInProgress(f"run {current_lease['run_id']} is still active")

    def write_lease(ttl_seconds: float) -> None:
        nonlocal version
        journal.add(version + 1, {"run_id": run_id, "until": time.time() + ttl_seconds})
        version += 1

    def renew_lease() -> None:
        while not stop_event.wait(lease / 4):
            write_lease(lease)

    try:
        write_lease(lease)
    except FileExistsError as error:
        raise RunInProgress("another run started at the same moment") from error
    stop_event = threading.Event()
    renewal_thread = threading.Thread(target=renew_lease, daemon=True)
    renewal_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        renewal_thread.join()
        write_lease(-lease)
