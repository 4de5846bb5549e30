"""Small series builders shared by the tests."""

from __future__ import annotations

import datetime as dt


def ramp(code: str, n: int, start: float = 70.0, step: float = 0.5,
         newest: dt.date = dt.date(2026, 12, 31)) -> list[tuple]:
    """A daily series whose i-th newest point is start + step * i."""
    return [(code, newest - dt.timedelta(days=i), start + step * i) for i in range(n)]
