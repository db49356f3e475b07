"""Fault injection for simulating a job crash at a chosen step."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

_MESSAGE = "stopped on purpose"


@contextmanager
def stopped_at(
    owner: object, name: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Patch a function to fail on call number `call`, and assert that the block raises the injected error.

    The error is raised before the original function runs, or after it returns if `after` is true.
    """
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) == call:
            if after:
                original(*args, **kwargs)
            raise RuntimeError(_MESSAGE)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_MESSAGE
    ):
        patch.setattr(owner, name, inject_failure)
        yield
