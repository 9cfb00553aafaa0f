"""A file-based lease that prevents concurrent runs on the same tables."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from gaugehouse.functions.instants import MINUTE
from gaugehouse.sources.files import Folder

_EXPIRY_FILE = "expires_at"


class LeaseHeldError(RuntimeError):
    """Raised when another run holds the lease."""


@contextmanager
def exclusive(leases: Folder, lifetime: timedelta = 2 * MINUTE) -> Iterator[None]:
    """Hold an exclusive lease in ``leases`` until the context exits, or raise ``LeaseHeldError``.

    Each run writes its own lease file before checking for others, so if two runs start concurrently,
    at least one fails to acquire the lease. A heartbeat thread renews it. If a run is killed, its lease
    expires after ``lifetime`` and is then ignored.
    """
    with leases.working_folder("run") as lease_dir:
        released = threading.Event()

        def renew_lease() -> None:
            lease_dir.write_text(
                _EXPIRY_FILE, str(time.time() + lifetime.total_seconds())
            )

        def run_heartbeat() -> None:
            while not released.wait(lifetime.total_seconds() / 4):
                renew_lease()

        renew_lease()
        for lease_file in leases.find(f"run-*/{_EXPIRY_FILE}"):
            is_own_lease = leases / lease_file == lease_dir / _EXPIRY_FILE
            if (
                not is_own_lease
                and float(leases.read_text(lease_file) or 0) > time.time()
            ):
                raise LeaseHeldError(f"another run holds {leases / lease_file}")
        heartbeat_thread = threading.Thread(target=run_heartbeat, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            released.set()
            heartbeat_thread.join()
