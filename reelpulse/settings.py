"""Defaults and validated settings shared by the batch and streaming jobs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from enum import StrEnum

# Summary defaults: window length, watermark delay, trigger interval, serving table and report size.
SUMMARY_WINDOW_DAYS = 30
WATERMARK_DELAY_DAYS = 1
SUMMARY_TRIGGER_SECONDS = 20
SERVING_TABLE_NAME = "movie_ratings"
REPORT_ROWS = 50

# Maximum title length, in characters, that a strict serving table accepts.
MAX_TITLE_LENGTH = 128

# The rating scale. Summaries and alerts accept any integer; statistics and models use only these.
RATING_VALUES = (1, 2, 3, 4, 5)

# Single-letter aliases for the summary modes, used by launch scripts.
_MODE_LETTERS = {"A": "early", "C": "final"}


class Mode(StrEnum):
    """Controls when the streaming summary emits a window's totals.

    EARLY updates them after every batch and accepts arbitrarily late ratings, so its state is
    unbounded. FINAL emits them once, when the window closes. EXPIRING updates them until the
    window closes and then evicts its state.
    """

    EARLY = "early"
    FINAL = "final"
    EXPIRING = "expiring"

    @classmethod
    def parse(cls, name: str) -> Mode:
        """Parse a mode from its name or single-letter alias."""
        try:
            return cls(_MODE_LETTERS.get(name, name))
        except ValueError:
            raise ValueError(
                f"unknown mode {name!r}; choose from {', '.join(cls)}"
            ) from None


@dataclass(frozen=True)
class AlertRule:
    """The minimum rating count and mean rating bounds that trigger a movie's alert in a window.

    Windows are `window_days` long and slide daily at UTC midnight. All bounds are inclusive.
    """

    window_days: int
    min_count: int
    min_mean: float | None = None
    max_mean: float | None = None

    def __post_init__(self) -> None:
        if not isinstance(self.window_days, int) or self.window_days < 1:
            raise ValueError(
                f"window_days must be a whole number from 1, not {self.window_days!r}"
            )
        if not isinstance(self.min_count, int) or self.min_count < 0:
            raise ValueError(
                f"min_count must be a whole number from 0, not {self.min_count!r}"
            )
        bounds = [
            bound for bound in (self.min_mean, self.max_mean) if bound is not None
        ]
        if not bounds or not all(math.isfinite(bound) for bound in bounds):
            raise ValueError("an alert rule needs a finite min_mean or max_mean")
        if bounds != sorted(bounds):
            raise ValueError("min_mean must not exceed max_mean")


# Predefined rules. The first is the application's default.
FREQUENT_ALERTS = AlertRule(window_days=1, min_count=2, min_mean=2)
QUIET_ALERTS = AlertRule(window_days=30, min_count=70, min_mean=4)
WEEKLY_HIGH_RATING_RULE = AlertRule(window_days=7, min_count=20, min_mean=4)
WEEKLY_LOW_RATING_RULE = AlertRule(window_days=7, min_count=20, max_mean=2)
