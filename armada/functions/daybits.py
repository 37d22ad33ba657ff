"""Sets of calendar days as bits: one short array of longs per user in place of a row per day.

The bits are combined with ``bit_or``, which Spark applies before the shuffle, so copies of a day and very
active users cost no more than anyone else. Whether a user was there N days later is a bit N places on.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from armada.functions.columns import col


@dataclass(frozen=True)
class DayBits:
    """Days from ``first`` to ``last``; other days are not held."""

    first: dt.date
    last: dt.date

    def collect(self, day: str | Column) -> Column:
        """Aggregate: the set of the days in a group."""
        place = F.datediff(col(day), F.lit(self.first))
        held = col(day).between(F.lit(self.first), F.lit(self.last))
        nothing, one = F.lit(0).cast("long"), F.lit(1).cast("long")
        words = [F.bit_or(F.when(held & place.between(at, at + 63), F.call_function("shiftleft", one, place - at)).otherwise(nothing))
                 for at in range(0, max((self.last - self.first).days, 0) + 1, 64)]
        return F.array(*words)

    def holds(self, days: str | Column, day: Column) -> Column:
        """Whether the set ``days`` has ``day``, which must not lie before ``first``; false without a set."""
        place = F.datediff(day, F.lit(self.first))
        word = F.get(col(days), F.shiftright(place, 6))
        return F.coalesce(F.getbit(word, F.pmod(place, F.lit(64))) == 1, F.lit(False))

    def between(self, days: str | Column, low: dt.date, high: dt.date) -> Column:
        """The days of the set from ``low`` to ``high`` as an array of dates."""
        low, high = max(low, self.first), min(high, self.last)
        if low > high:
            return F.array().cast("array<date>")
        return F.filter(F.sequence(F.lit(low), F.lit(high)), lambda day: self.holds(days, day))
