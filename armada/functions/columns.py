"""Column expressions shared by the operators (all JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def arm_sort_key(arm: str | Column) -> Column:
    """Orders arm keys numerically where they are numbers ("2" < "10"), then as text."""
    a = col(arm)
    num = a.try_cast("long")
    return F.struct(num.isNull().alias("non_numeric"), F.coalesce(num, F.lit(0)).alias("num"),
                    a.alias("text"))


def valid_arm(arm: str | Column) -> Column:
    """An arm key that is neither null nor the text 'null'."""
    a = col(arm)
    return a.isNotNull() & (a != F.lit("null"))


def valid_user(user: str | Column) -> Column:
    u = col(user)
    return u.isNotNull() & (u != F.lit(""))


def ratio(num: str | Column, den: str | Column, places: int | None = None) -> Column:
    """num / den as DOUBLE, null when den is 0 or null; rounded half-up when ``places`` is given."""
    r = F.try_divide(col(num).cast("double"), col(den).cast("double"))
    return F.round(r, places) if places is not None else r


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column: added as DECIMAL(38, 10), returned as DOUBLE.

    Double sums depend on the order in which rows arrive, which changes with
    the partitioning, and at 4-place rounding that can flip the last digit
    between runs.  Decimal addition is exact, so every plan gives one result.
    """
    return F.sum(col(c).cast("decimal(38,10)")).cast("double")


def guarded_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den with a zero denominator read as 1."""
    d = col(den).cast("double")
    return col(num).cast("double") / F.when(d == 0, F.lit(1.0)).otherwise(d)


def parse_iso_time(text: str | Column, whole_seconds: bool = True) -> Column:
    """ISO-8601 text to a UTC timestamp, cut to whole seconds if asked; empty or unparsable text is null."""
    t = F.trim(col(text))
    time = F.when(t == "", None).otherwise(t).try_cast("timestamp")
    return F.date_trunc("second", time) if whole_seconds else time


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole days elapsed from start to end (negative when end precedes start)."""
    return F.timestamp_diff("DAY", col(start), col(end)).cast("int")


def ingest_seconds(ms: str | Column) -> Column:
    """Epoch milliseconds floored to a whole-second timestamp."""
    return F.timestamp_seconds(F.floor(col(ms) / F.lit(1000)))


def attach_control(rows: DataFrame, keys: list[str], control: str | Column, cols: list[str]) -> DataFrame:
    """Treatment rows with the control row's ``cols`` of the same ``keys`` alongside (as ``c_<col>``).

    ``rows`` are aggregated metrics, one per (keys, arm), so each window group
    holds at most one row per arm; the metric plan runs once, with no join or
    subquery.  Rows whose keys have no control row are dropped.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys])
    is_control = F.col("variation") == F.lit(control)
    out = rows.select("*", F.max(is_control.cast("int")).over(w).alias("_has_control"),
                      *[F.max(F.when(is_control, F.col(c))).over(w).alias(f"c_{c}") for c in cols])
    return out.filter((F.col("_has_control") == 1) & ~is_control).drop("_has_control")
