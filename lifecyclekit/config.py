"""Report configuration: the window, the status that counts as a sale, and the
switches that choose between the readings of ambiguous metric definitions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

SIGNUP_COUNTS = ("customers", "rows")
MISSING_SIGNUP_RULES = ("unknown", "harvested")


def _month_start(value: date | str) -> date:
    if isinstance(value, str):
        value = date.fromisoformat(value)
    if not isinstance(value, date):
        raise TypeError(f"window bound must be a date or ISO string, got {value!r}")
    return value


def add_months(month: date, n: int) -> date:
    """Shift a month-start date by ``n`` calendar months."""
    index = month.year * 12 + (month.month - 1) + n
    return date(index // 12, index % 12 + 1, 1)


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of one report run.

    ``start`` and ``end`` bound the report window, start included and end
    excluded; both must be the first day of a month and ``start < end``.

    ``signup_count`` chooses how monthly signups are counted: ``"customers"``
    counts each customer once at their first registration, ``"rows"`` counts
    every registration row made in the month.

    ``missing_signup`` decides the segment of a first-time buyer with no
    registration: ``"unknown"`` (the default) or ``"harvested"``, which treats
    a missing registration as one made long ago.

    ``share_digits`` is the number of decimals of breakdown shares, and
    ``include_other`` makes the printed report show the ``Other`` label rows.
    """

    start: date = date(2024, 1, 1)
    end: date = date(2026, 4, 1)
    success_status: str = "SUCCESS"
    other_label: str = "Other"
    currency: str = "IQD"
    signup_count: str = "customers"
    missing_signup: str = "unknown"
    share_digits: int = 1
    include_other: bool = False

    def __post_init__(self) -> None:
        start = _month_start(self.start)
        end = _month_start(self.end)
        object.__setattr__(self, "start", start)
        object.__setattr__(self, "end", end)
        for name, bound in (("start", start), ("end", end)):
            if bound.day != 1:
                raise ValueError(f"window {name} {bound} is not the first day of a month")
        if start >= end:
            raise ValueError(f"window start {start} must be before its end {end}")
        if self.signup_count not in SIGNUP_COUNTS:
            raise ValueError(f"signup_count must be one of {SIGNUP_COUNTS}")
        if self.missing_signup not in MISSING_SIGNUP_RULES:
            raise ValueError(f"missing_signup must be one of {MISSING_SIGNUP_RULES}")
        if self.share_digits < 0:
            raise ValueError("share_digits must not be negative")

    @property
    def lookback_start(self) -> date:
        """Window start widened by one month, so the first month sees its predecessor."""
        return add_months(self.start, -1)

    @property
    def lookback_end(self) -> date:
        """Window end widened by one month."""
        return add_months(self.end, 1)

    def months(self) -> list[date]:
        """Every month start of the window, in order."""
        out, month = [], self.start
        while month < self.end:
            out.append(month)
            month = add_months(month, 1)
        return out


DEFAULT_CONFIG = ReportConfig()
