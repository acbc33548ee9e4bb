"""What a Python worker process keeps in memory between tasks.

Spark gives a process that ended a task to the next one, of whatever job. What one
operator keeps to save work would take memory from the next operator, so a process
keeps one thing at a time, and operators that need room release it.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")
_kept: dict = {}


def kept(key: Hashable, make: Callable[[], T]) -> T:
    """``make()``, kept for later tasks until one releases it or keeps something else."""
    if key not in _kept:
        release()
        _kept[key] = make()
    return _kept[key]


def release() -> None:
    """Give back the memory of what earlier tasks kept."""
    if _kept:
        _kept.clear()
        gc.collect()
