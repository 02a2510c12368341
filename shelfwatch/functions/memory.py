"""Memory management for Python workers."""

import ctypes
import sys

import pyarrow as pa


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused and would otherwise retain their peak memory while idle."""
    pa.default_memory_pool().release_unused()
    # NumPy allocates from the C heap, where glibc only releases memory below the last live block on an explicit trim.
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
