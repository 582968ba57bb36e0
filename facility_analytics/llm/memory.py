"""Memory of Python workers, which serve many tasks in turn."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from functools import wraps

import pyarrow as pa


def give_back() -> None:
    """Return to the system what the last batch took; allocators would keep it for the worker's next tasks."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def giving_back(compute: Callable) -> Callable:
    """``compute``, a function of a batch's columns, which gives back its memory when it is done."""

    @wraps(compute)
    def tidy(*columns):
        try:
            return compute(*columns)
        finally:
            give_back()

    return tidy
