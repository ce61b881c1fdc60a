"""How a database table is split for parallel reads; no database is started."""

from __future__ import annotations

import datetime as dt

from tickerlake.sources.database import parallel_options


def test_dates_are_split_over_tasks():
    options = parallel_options(dt.date(2025, 1, 1), dt.date(2025, 12, 31), 8)
    assert options["partitionColumn"] == "added" and options["numPartitions"] == "8"
    assert (options["lowerBound"], options["upperBound"]) == ("2025-01-01", "2026-01-01")


def test_no_more_ranges_than_days():
    assert parallel_options(dt.date(2025, 1, 1), dt.date(2025, 1, 3), 50)["numPartitions"] == "3"


def test_small_tables_are_read_whole():
    day = dt.date(2025, 1, 1)
    for first, last, tasks in ((None, None, 8), (day, day, 8), (day, dt.date(2025, 2, 1), 1)):
        assert "partitionColumn" not in parallel_options(first, last, tasks)
