"""Helpers to await streaming queries and shut them down gracefully."""

import logging
import signal
import time
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event

from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)

# Time allowed for in-flight micro-batches to finish after a stop is requested.
_GRACE_SECONDS = 20


def wait_for(*jobs: StreamingQuery) -> None:
    """Block until all queries terminate or a stop signal arrives. If one fails, stop the rest."""
    with _capture_stop_signals() as stop_requested:
        try:
            while not all([query.awaitTermination(timeout=1) for query in jobs]):
                if stop_requested.is_set():
                    log.info(
                        "Stopping. An unfinished delivery is redone at the next start."
                    )
                    return
        finally:
            deadline = time.monotonic() + _GRACE_SECONDS
            for query in jobs:
                _stop_when_idle(query, deadline)


def _stop_when_idle(query: StreamingQuery, deadline: float) -> None:
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and time.monotonic() < deadline
    ):
        time.sleep(0.05)
    query.stop()


@contextmanager
def _capture_stop_signals() -> Iterator[Event]:
    """Yield an event that is set on SIGINT or SIGTERM, and restore the handlers on exit.

    PySpark's own Ctrl+C handler calls into the JVM, which breaks the blocking call in progress.
    """
    stop_requested = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_requested
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
