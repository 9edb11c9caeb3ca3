"""Release unused memory so that long-lived Python workers do not accumulate the peak usage of all their tasks.

The Arrow memory pool and the C allocator both retain memory that a task has freed, and neither can reuse the other's.
After a few different steps this adds up to hundreds of megabytes per worker, all outside the executor's heap.
"""

import ctypes
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Release freed memory to the operating system before and after a memory-intensive step."""
    _release_memory()
    try:
        yield
    finally:
        _release_memory()


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))
