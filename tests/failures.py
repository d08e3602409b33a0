"""Fault injection helpers for crashing a job at a chosen point."""

from __future__ import annotations

import itertools
from contextlib import AbstractContextManager
from unittest import mock


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def crash_on_call(
    target: object, attribute: str, call: int = 1
) -> AbstractContextManager:
    """Temporarily patch a function so call number ``call`` (1-based) raises ``SimulatedCrash`` instead of running."""
    original = getattr(target, attribute)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    return mock.patch.object(target, attribute, wrapper)
