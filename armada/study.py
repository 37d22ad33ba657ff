"""Analysis parameters of one experiment: its name, window and control arm.

All times are UTC.  Operators turn the window into literal bounds so that
Catalyst can push them into the Parquet scan (row-group pruning, partition
pruning on date-partitioned tables).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _parse_instant(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    text = value.strip().replace("T", " ")
    if text.endswith("Z"):
        text = text[:-1]
    return dt.datetime.fromisoformat(text)


def instant_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP literal for a naive UTC datetime, independent of the session zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f") + "Z").cast("timestamp")


@dataclass(frozen=True)
class Study:
    """Experiment ``experiment`` analysed over ``[start, end]`` with arm ``control`` as control."""

    experiment: str
    start: dt.datetime
    end: dt.datetime
    control: str = "0"

    @classmethod
    def of(cls, experiment: str, start, end, control: str | None = "0") -> "Study":
        return cls(experiment, _parse_instant(start), _parse_instant(end), control or "0")

    # -- calendar views of the window ------------------------------------------------
    @property
    def start_date(self) -> dt.date:
        """date(S)."""
        return self.start.date()

    @property
    def end_date(self) -> dt.date:
        """date(E)."""
        return self.end.date()

    @property
    def first_midnight_date(self) -> dt.date:
        """The first date whose midnight is at or after S."""
        d = self.start.date()
        return d if self.start.time() == dt.time(0) else d + dt.timedelta(days=1)

    @property
    def whole_days(self) -> int:
        """Whole days elapsed from S to E."""
        return (self.end - self.start).days

    # -- literal columns ---------------------------------------------------------------
    @property
    def start_lit(self) -> Column:
        return instant_literal(self.start)

    @property
    def end_lit(self) -> Column:
        return instant_literal(self.end)

    # -- common predicates ---------------------------------------------------------------
    def midnight_in_window(self, date_col: str | Column) -> Column:
        """S <= midnight of the date <= E, expressed on the date itself (pushdown-friendly)."""
        c = F.col(date_col) if isinstance(date_col, str) else date_col
        return c.between(F.lit(self.first_midnight_date), F.lit(self.end_date))

    def dates_in_window(self, date_col: str | Column) -> Column:
        """date(S) <= d <= date(E)."""
        c = F.col(date_col) if isinstance(date_col, str) else date_col
        return c.between(F.lit(self.start_date), F.lit(self.end_date))

    def inner_days(self, date_col: str | Column) -> Column:
        """date(S) < d < date(E): the first and last calendar days are excluded."""
        c = F.col(date_col) if isinstance(date_col, str) else date_col
        return (c > F.lit(self.start_date)) & (c < F.lit(self.end_date))

    def instant_in_window(self, ts_col: str | Column) -> Column:
        """S <= ts <= E."""
        c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
        return c.between(self.start_lit, self.end_lit)
