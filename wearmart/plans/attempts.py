"""Retry policy and lease-based locking to prevent concurrent writers."""

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from itertools import count
from threading import Event, Thread
from time import monotonic, sleep

from py4j.protocol import Py4JError

from wearmart.folders import Folder
from wearmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_RENEWALS_PER_LEASE = 5


class RunInProgress(RuntimeError):
    """Raised when another run is writing to the warehouse."""


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed step and the delay before each one."""

    retries: int = 2
    delay: timedelta = timedelta(minutes=5)

    def run(self, name: str, step: Callable[[], object]) -> None:
        """Run an idempotent step, re-raising the last exception once retries are exhausted."""
        for attempt in count(1):
            start_time = monotonic()
            try:
                step()
            except Exception as error:
                if attempt > self.retries:
                    raise
                logger.warning("%s failed on attempt %d: %s", name, attempt, error)
                sleep(self.delay.total_seconds())
            else:
                logger.info("%s took %.1f s", name, monotonic() - start_time)
                return


DEFAULT_RETRY = RetryPolicy()


@contextmanager
def exclusive_run(
    warehouse: Warehouse, lease: timedelta = timedelta(minutes=10)
) -> Iterator[None]:
    """Hold an exclusive write lock on the warehouse, or raise :class:`RunInProgress`.

    Each run creates its marker file before checking for others, so if two runs start together,
    at least one detects the other. A heartbeat thread renews the marker while the run is active;
    the marker of a killed run expires after ``lease``.
    """
    lock_dir = Folder(warehouse.spark, warehouse.location("_running"))
    marker = f"run-{uuid.uuid4().hex}"
    stop_event = Event()

    def renew_lease() -> None:
        while not stop_event.wait(lease.total_seconds() / _RENEWALS_PER_LEASE):
            try:
                lock_dir.renew_marker(marker)
            except Py4JError as error:
                logger.warning("could not renew %s: %s", lock_dir.child(marker), error)

    lock_dir.make_marker(marker)
    heartbeat_thread = Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        heartbeats = lock_dir.modified_times()
        now = heartbeats.pop(marker)
        for other_marker, last_seen in heartbeats.items():
            if now - last_seen < lease:
                raise RunInProgress(
                    f"{lock_dir.child(other_marker)} was still running at {last_seen}"
                )
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lock_dir.discard(marker)
