"""Fault injection for failing a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest


@contextmanager
def stopping(
    owner: type, method: str, on_call: int = 1, afterwards: bool = False
) -> Iterator[None]:
    """Inject an error before or after the nth call to a method, and assert that the job fails."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_fault(*args, **kwargs):
        if next(call_counter) != on_call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise OSError("power cut")

    with patch.object(owner, method, inject_fault), pytest.raises(
        Exception, match="power cut"
    ):
        yield
