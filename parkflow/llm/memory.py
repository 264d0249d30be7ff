"""Memory of Python workers. They stay for later tasks, so what they keep counts beside the executor's own memory."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa


def release_memory() -> None:
    """Return memory that is free, but kept for later use, to the system."""
    pa.default_memory_pool().release_unused()
    # numpy's arrays lie in the C library's memory; not every C library has this function.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def then_release(work: Callable, *args):
    """The result of work(*args); memory that it no longer needs goes back to the system."""
    try:
        return work(*args)
    finally:
        release_memory()


def releasing(work: Callable) -> Callable:
    """`work` over the batches of a partition, which returns its memory after the last one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            release_memory()

    return run
