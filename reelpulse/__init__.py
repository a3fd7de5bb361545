"""Spark analytics for movie-rating events: summaries, alerts and table maintenance."""

from reelpulse.settings import FREQUENT_ALERTS, QUIET_ALERTS, AlertRule, Mode

__all__ = ["FREQUENT_ALERTS", "QUIET_ALERTS", "AlertRule", "Mode"]
