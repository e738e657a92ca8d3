"""The logical time of a run. Jobs never read the system clock, so every run is reproducible."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

ACTIVE_WITHIN_DAYS = 3
HORIZON_YEARS = 2


@dataclass(frozen=True)
class RunClock:
    """A run's logical timestamp and the dates derived from it."""

    instant: dt.datetime

    def __post_init__(self) -> None:
        if self.instant.utcoffset() is None:
            raise ValueError(f"the run time {self.instant} needs a UTC offset")

    @classmethod
    def parse(cls, text: str) -> RunClock:
        """Build a clock from ISO text with an offset, such as ``2025-11-12T08:00:00Z``."""
        return cls(dt.datetime.fromisoformat(text))

    @property
    def today(self) -> dt.date:
        """The run date, in UTC."""
        return self.instant.astimezone(dt.UTC).date()

    @property
    def active_since(self) -> dt.date:
        """The activity cutoff: entities last observed on or after this date are considered active."""
        return self.today - dt.timedelta(days=ACTIVE_WITHIN_DAYS)

    def days_earlier(self, days: int) -> RunClock:
        """Return a clock set ``days`` days before this one."""
        return RunClock(self.instant - dt.timedelta(days=days))
