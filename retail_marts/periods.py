"""Reporting periods. Jobs never read the system clock: the reference date is always passed in as `as_of`."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both `start` and `end`."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"a period cannot end ({self.end}) before it starts ({self.start})"
            )

    @classmethod
    def looking_back(cls, as_of: date, days: int = 30) -> Period:
        """Return the lookback window from `days` days before `as_of` through `as_of`, inclusive."""
        return cls(as_of - timedelta(days=days), as_of)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


@dataclass(frozen=True)
class Pilot:
    """The before and after periods used to evaluate a change to the web shop."""

    before: Period
    after: Period

    def __post_init__(self) -> None:
        if self.after.start <= self.before.end:
            raise ValueError(
                "the period after a pilot must start later than the period before it ends"
            )
