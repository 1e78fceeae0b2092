"""A lease-based write lock for processes that share only a file system.

A writer creates a claim file and then lists all claims. If it finds another active claim, it removes its own and
retries later, so at most one writer acquires the lease. The holder renews its claim periodically. A claim that
isn't renewed expires, so a crashed writer blocks the others only temporarily.
"""

import random
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from time import monotonic, sleep

from wickline.sources.files import Location, ManagedFolder

LAPSE_SECONDS = 120
MAX_WAIT_SECONDS = 6 * 3600


class Lease:
    """An exclusive write lease backed by claim files in ``folder``. Reentrant for the thread that holds it."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._turn = threading.RLock()
        self._safe_until: float | None = None

    @contextmanager
    def held(self) -> Iterator[bool]:
        """Wait for the lease and hold it during the block. Yields whether it was newly acquired."""
        with self._turn:
            if self._safe_until is not None:
                yield False
                return
            claim = self._claim()
            stop_event = threading.Event()
            renewal_thread = threading.Thread(
                target=self._renew, args=(claim, stop_event), daemon=True
            )
            renewal_thread.start()
            try:
                yield True
            finally:
                stop_event.set()
                renewal_thread.join()
                self._safe_until = None
                claim.remove()

    def check(self) -> None:
        """Fail if this process stalled for so long that another writer may have taken over."""
        if monotonic() > self._safe_until:
            raise TimeoutError(f"the lease in {self._folder.uri} has lapsed")

    def _claim(self) -> ManagedFolder:
        claim = ManagedFolder(self._folder, "claim")
        deadline = monotonic() + MAX_WAIT_SECONDS
        while (now := monotonic()) < deadline:
            claim.touch()
            # Claim ages are relative to the new claim, so only the file system's clock matters.
            claim_mtimes = self._folder.modification_times()
            own_mtime = claim_mtimes.pop(claim.name)
            if all(
                own_mtime - other_mtime > LAPSE_SECONDS
                for other_mtime in claim_mtimes.values()
            ):
                self._safe_until = now + LAPSE_SECONDS
                return claim
            claim.remove()
            sleep(random.uniform(0.05, 0.5))
        raise TimeoutError(
            f"another writer has held the lease in {self._folder.uri} for too long"
        )

    def _renew(self, claim: ManagedFolder, stop_event: threading.Event) -> None:
        while (
            not stop_event.wait(LAPSE_SECONDS / 4)
            and (now := monotonic()) < self._safe_until
        ):
            claim.touch()
            self._safe_until = now + LAPSE_SECONDS
