"""Memory management for Python workers, which are reused across different kinds of tasks."""

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Release freed memory still held by Arrow and the C allocator back to the OS.

    Otherwise every worker stays at the peak memory usage of the largest task it has run.
    """
    pa.default_memory_pool().release_unused()
    # malloc_trim is glibc-only. Without it, glibc retains all freed memory below an in-use block.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
