"""Fault injection that simulates a node failure at a chosen method call."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


class SimulatedCrash(BaseException):
    """Injected failure that extends `BaseException` so retry handlers do not catch it."""


@contextmanager
def stopping_at(target: type, method: str, call_number: int = 1) -> Iterator[None]:
    """Inject a crash just before call `call_number` to `method` and assert the block raises it."""
    original = getattr(target, method)
    call_counter = count(1)

    def maybe_crash(*args, **kwargs):
        if next(call_counter) == call_number:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(target, method, maybe_crash)
        yield
