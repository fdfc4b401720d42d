"""Run independent Spark jobs concurrently so that large tables do not block small ones."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame


def for_each_table[Result](
    tables: Mapping[str, DataFrame], action: Callable[[str, DataFrame], Result]
) -> dict[str, Result]:
    """Run `action(name, table)` concurrently for all tables, inheriting the caller's job group."""
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {}
        for name, table in tables.items():
            task = inheritable_thread_target(table.sparkSession)(action)
            futures[name] = pool.submit(copy_context().run, task, name, table)
        return {name: future.result() for name, future in futures.items()}
