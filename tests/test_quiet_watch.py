"""Tests for the streaming quiet-period watch on purged parent rows."""

from datetime import datetime, timedelta

import pytest
from lakecull.streaming.quiet_watch import WatchConfig
from tests.comparing import values

# Quiet periods beginning at START span the end of daylight saving time in the session time zone.
START = datetime(2023, 11, 1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


def day(offset: float) -> datetime:
    return START + offset * DAY


def test_watch_config_rejects_zero_quiet_period():
    with pytest.raises(ValueError):
        WatchConfig(START, quiet_period=timedelta())
