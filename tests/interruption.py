"""Fault injection that stops a job after its files are staged but before all are published."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

from celeiro.warehouse import Table


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_before_publishing(table_name: str, after_loads: int = 0) -> Iterator[None]:
    """Allow ``after_loads`` loads into the named table, then raise ``Stopped`` on the next."""
    original_attach = Table._attach
    load_counter = count()

    def attach_or_stop(table, *args, **kwargs):
        if table.name == table_name and next(load_counter) >= after_loads:
            raise Stopped(table_name)
        original_attach(table, *args, **kwargs)

    with mock.patch.object(Table, "_attach", attach_or_stop):
        yield
