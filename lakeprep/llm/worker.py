"""What a Python worker keeps between batches and tasks: loaded files and bounded caches."""

from __future__ import annotations

import os
import sys
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa

# Tasks of one stage follow each other much faster than this.
IDLE_SECONDS = 2.0


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR`` of this process."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def kept(key: tuple, make: Callable[[], Any]) -> Any:
    """``make()`` once per worker process.

    The package's functions travel by value, so their globals are new for each
    task; ``sys`` is the same module throughout the life of the process.
    """
    store = sys.__dict__.setdefault("_lakeprep_kept", {})
    if key not in store:
        store[key] = make()
    return store[key]


def forget(but: tuple | None = None) -> None:
    """Frees what earlier tasks kept in this process, except for the key ``but``, to make room."""
    store = sys.__dict__.setdefault("_lakeprep_kept", {})
    for key in store.keys() - {but}:
        store.pop(key, None)
    pa.default_memory_pool().release_unused()


@contextmanager
def borrowed(key: tuple, make: Callable[[], Any]) -> Iterator[Any]:
    """What :func:`kept` returns, freed when no task has borrowed it for a while.

    Spark leaves idle workers running for a minute, and steps that need no Python
    may need the memory meanwhile.
    """

    def free() -> None:
        sys.__dict__["_lakeprep_kept"].pop(key, None)
        pa.default_memory_pool().release_unused()

    timers = sys.__dict__.setdefault("_lakeprep_timers", {})
    if timer := timers.pop(key, None):
        timer.cancel()
        timer.join()
    try:
        yield kept(key, make)
    finally:
        timer = timers[key] = threading.Timer(IDLE_SECONDS, free)
        timer.daemon = True
        timer.start()


class Memo(dict):
    """Remembers ``compute(key)`` for up to ``limit`` keys, then starts afresh."""

    def __init__(self, compute: Callable[[Any], Any], limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key: Any) -> Any:
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value
