"""Keeping Python workers small.

Arrow keeps the memory it frees for later use, and Spark keeps its Python
workers between tasks.  Idle workers would thus hold hundreds of megabytes
that the Spark steps beside them need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

_Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def give_back() -> None:
    """Return the memory that Arrow holds without using it to the machine."""
    pa.default_memory_pool().release_unused()


def released(step: _Step) -> _Step:
    """``step``, a function for ``mapInArrow``, that gives unused memory back after each input batch and at its end."""

    def in_turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch
            del batch
            give_back()

    @wraps(step)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(in_turn(batches))
        give_back()

    return run
