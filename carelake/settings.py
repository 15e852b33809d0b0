"""Run parameters. Models never read the system clock, so past runs are reproducible."""

import calendar
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, time, timezone

DAILY_RUN_TIME = time(12, 0)
DEFAULT_GAP_DAYS = 365


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def shift_months(base_date: date, months: int) -> date:
    """Add ``months`` to ``base_date``, clamping to the last day of the target month."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(
        year, month + 1, min(base_date.day, calendar.monthrange(year, month + 1)[1])
    )


@dataclass(frozen=True)
class RunSettings:
    """The logical run time and customer-specific business rules.

    Attributes:
        run_time: Timestamp recorded on loads, marts and scores. Its date is the as-of date.
        lookback_months: Length of the trailing window used for every ``_12mo`` column.
        gap_days: Days without a measurement after which a gap opens, by condition type.
            Unlisted types use ``DEFAULT_GAP_DAYS``.
        chronic_subcodes: Also match subcodes (E11.65) of a listed chronic code (E11).
        count_deduplicated: Count each diagnosis once in the spine, not once per source.
        tiers_need_a_visit: Never classify a patient without visits as a high utilizer, which
            otherwise happens when a population percentile is zero.
    """

    run_time: datetime
    lookback_months: int = 12
    gap_days: Mapping[str, int] = field(default_factory=dict)
    chronic_subcodes: bool = False
    count_deduplicated: bool = False
    tiers_need_a_visit: bool = False

    @classmethod
    def for_date(cls, run_date: date, **options) -> "RunSettings":
        """Return the settings for the scheduled daily run on ``run_date``."""
        return cls(datetime.combine(run_date, DAILY_RUN_TIME), **options)

    @property
    def as_of(self) -> date:
        return self.run_time.date()

    @property
    def lookback_start(self) -> date:
        return shift_months(self.as_of, -self.lookback_months)
