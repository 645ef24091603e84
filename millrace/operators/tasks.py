"""Utilities for processing Arrow or pandas batches on executors."""

import sys
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

from pyspark import cloudpickle

T = TypeVar("T")


def runs_in_tasks(function: T) -> T:
    """Register the function's module for pickling by value, so executors don't need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


@runs_in_tasks
def in_parts(
    batches: Iterable[T], limit: int, size: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Yield chunks of batches, flushing once their total ``size`` reaches ``limit`` to bound task memory."""
    buffer, buffered_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_size += size(batch)
        if buffered_size >= limit:
            yield buffer
            buffer, buffered_size = [], 0
    if buffer:
        yield buffer
