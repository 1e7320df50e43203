"""Fault injection helpers for failing a job at a chosen point."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException


class Outage(Exception):
    """A failure injected by a test."""


def fail_once(
    monkeypatch, target, method_name: str, call: int, afterwards: bool
) -> None:
    """Patch a method to raise ``Outage`` on the given call (1-based), either before or after the original runs."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise Outage

    monkeypatch.setattr(target, method_name, wrapper)


def fail_and_resume(start_query) -> None:
    """Run a streaming query until the injected failure, then restart it and run it to completion."""
    with pytest.raises(StreamingQueryException, match="Outage"):
        start_query().awaitTermination()
    start_query().awaitTermination()
