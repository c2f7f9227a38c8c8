"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


class InjectedFailure(Exception):
    """Raised in place of the targeted call to simulate a job failure."""


@contextmanager
def stopped_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Inject a failure on the ``call``-th call to ``owner.name`` and assert that the block raises it."""
    original = getattr(owner, name)
    call_count = 0

    def inject_failure(*args, **kwargs):
        nonlocal call_count
        call_count += 1
        if call_count == call:
            raise InjectedFailure("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, name, inject_failure)
        yield
