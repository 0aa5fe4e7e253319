"""Alerts for overdue archives, also across a restart and without further rows of a url."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from conftest import rows
from folio.streaming import alerts


def test_time_is_up_a_microsecond_after_it_was_due(spark):
    start = dt.datetime(2026, 3, 1, 8)
    due = start + dt.timedelta(minutes=30)
    # Made-up attempts.
    attempts = [("late", start, 1, 404, False), ("other", due, 2, 200, True)]
    judged = lambda more: rows(alerts.overdue_archives(spark.createDataFrame(attempts + more, alerts.ATTEMPT_SCHEMA)))
    assert judged([]) == []
    assert judged([("other", due + dt.timedelta(microseconds=1), 3, 200, True)]) == [("late", start, due, 1, 404)]
