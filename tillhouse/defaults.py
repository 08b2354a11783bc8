"""Default dates for the predefined ``(spark, data_dir)`` queries.

Every job and plan takes its dates as parameters. The predefined queries pass these fixed values so that their results
are reproducible regardless of when they run.
"""

from datetime import date, datetime

HISTORY_START = date(2025, 9, 29)
"""The shop's first business day, used as the start date for backfills and daily histories."""

RUN_TIME = datetime(2026, 1, 5, 2)
"""The logical timestamp of the nightly run."""

RUN_DAY = RUN_TIME.date()

SNAPSHOT_DAY = date(2025, 11, 29)
"""The date of the single-day product snapshot."""

LOOKBACK_TIME = datetime(2025, 12, 1)
"""The as-of timestamp of the point-in-time order report."""

REPORT_TIMES = (datetime(2025, 10, 22, 12), datetime(2025, 11, 29, 18), RUN_TIME)
"""The as-of timestamps of the closing report."""

HOLDOUT_START = date(2025, 12, 8)
"""The train/test split date: models are trained on earlier data and evaluated on the rest."""
