"""What a Python worker remembers between tasks.

Spark's Python workers outlive their tasks, so what is learnt about common words serves the next task too.
Such memories take up to some 200 MB.  A worker keeps one: the first task of another operator
replaces it, so that memories don't add up over the operators of a session.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from typing import TypeVar

Made = TypeVar("Made")


@lru_cache(maxsize=1)
def remembered(make: Callable[..., Made], *args) -> Made:
    """``make(*args)``, or what it gave to this worker's last task if that asked for the same."""
    return make(*args)
