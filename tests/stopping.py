"""Test helpers for injecting job failures and recording method calls."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


class SimulatedFailure(Exception):
    """The job was stopped on purpose."""


@contextmanager
def stop_at(owner: type, method: str, fragment: str) -> Iterator[None]:
    """Patch ``method`` to fail when a positional argument contains ``fragment``, and assert that the block raises."""
    original = getattr(owner, method)

    def fail_on_match(self, *args, **kwargs):
        if any(fragment in arg for arg in args):
            raise SimulatedFailure("stopped on purpose")
        return original(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, method, fail_on_match)
        yield


@contextmanager
def calls_of(owner: type, method: str) -> Iterator[list[tuple]]:
    """Record the positional arguments of each call to ``method`` in the block."""
    original, calls = getattr(owner, method), []

    def record_call(self, *args, **kwargs):
        calls.append(args)
        return original(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, record_call)
        yield calls
