"""Fault injection helpers that simulate a crash partway through a job."""

from __future__ import annotations


class SimulatedCrash(Exception):
    pass


def spy_on_calls(monkeypatch, target, name: str, stop_at: int | None = None) -> list:
    """Record calls to ``target.name``, raising :class:`SimulatedCrash` after call number ``stop_at`` completes."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        calls.append(args)
        if len(calls) == stop_at:
            raise SimulatedCrash
        return result

    monkeypatch.setattr(target, name, wrapper)
    return calls
