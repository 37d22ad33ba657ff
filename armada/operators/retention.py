"""Retention: cohort counts per (cohort day, arm), rates, and comparisons with control.

A user's active days are held as bits in one row (``armada.functions.daybits``), so whether they
returned N days later is a look at another bit, and no user-day is ever joined with another.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armada.functions import stats
from armada.functions.columns import arm_sort_key, attach_control, ratio, valid_user
from armada.functions.daybits import DayBits
from armada.operators import attribution as attr
from armada.study import Study

EPOCH_DAY = dt.date(1970, 1, 1)
HORIZONS = (1, 3, 7, 15)
# Return days counted after the window end by active-user retention.
FOLLOWUP_DAYS = 15
WIDE_COLUMNS = ["dt", "variation", "users", "d1", "d3", "d7", "d15", "total_assigned"]


def _active(activity: DataFrame) -> DataFrame:
    """Rows of real activity (flag 1, non-empty user)."""
    return activity.filter((F.col("keep_alive_flag") == 1) & valid_user("user_id"))


def _wide(users: DataFrame, returned: Callable[[Column, int], Column], by=(), horizons=HORIZONS) -> DataFrame:
    """Counts per (cohort day, arm) from one row per user with ``arms``, ``cohort`` days and ``assigned`` days.

    ``returned`` tells from a cohort day and a horizon whether the user came back. Each user's days
    become rows only here, and are summed before the one shuffle they take part in. ``total_assigned``
    counts users by assignment day and arm, whatever ``by`` is.
    """
    flags = [f"d{h}" for h in horizons]
    member = F.flatten(F.transform("arms", lambda arm: F.transform("cohort", lambda day: F.struct(
        day.alias("dt"), arm.alias("variation"), F.lit(1).alias("users"),
        *[returned(day, h).cast("int").alias(f"d{h}") for h in horizons], F.lit(0).alias("total_assigned")))))
    assigned = F.transform("assigned", lambda a: F.struct(
        a["dt"].alias("dt"), a["variation"].alias("variation"), F.lit(0).alias("users"), *[F.lit(0).alias(f) for f in flags],
        F.lit(1).alias("total_assigned")))
    none = F.array().cast("array<date>")
    rows = users.withColumn("cohort", F.coalesce("cohort", none)).select(*by, F.inline(F.concat(member, assigned)))
    counts = rows.groupBy("dt", "variation", *by).agg(*[F.sum(c).alias(c) for c in ("users", *flags, "total_assigned")])
    if by:
        of_arm = Window.partitionBy("dt", "variation")
        counts = counts.withColumn("total_assigned", F.sum("total_assigned").over(of_arm))
    return counts.filter("users > 0").select(*WIDE_COLUMNS, *by)


def _first_visit_days(first_visits: DataFrame, study: Study) -> DataFrame:
    """Per user, the first-visit days within the window (one, unless the log disagrees with itself)."""
    return (first_visits.filter(study.dates_in_window("first_visit_date") & valid_user("user_id"))
            .groupBy("user_id").agg(F.collect_set("first_visit_date").alias("cohort")))


def new_user_retention_wide(first_visits: DataFrame, activity: DataFrame, asg: DataFrame,
                            study: Study) -> DataFrame:
    """Per first-visit cohort day and arm: cohort size, users back exactly 1/3/7/15 days later, users assigned that day.

    Arms come from in-window assignments (S <= timestamp_assigned <= E).
    Returns count only activity whose midnight lies in [S, E], so horizons past
    the window end read 0.
    """
    span = DayBits(study.start_date, study.end_date)
    active = (_active(activity).filter(study.midnight_in_window("active_date"))
              .groupBy("user_id").agg(span.collect("active_date").alias("days")))
    users = (attr.user_assignments(asg, study).withColumnRenamed("window_arms", "arms")
             .join(_first_visit_days(first_visits, study), "user_id", "left").join(active, "user_id", "left"))
    return _wide(users, lambda day, h: span.holds("days", F.date_add(day, h)))


def new_user_retention_rolling(first_visits: DataFrame, activity: DataFrame, asg: DataFrame,
                               study: Study, horizons=HORIZONS) -> DataFrame:
    """Rolling form of the new-user table: users active again on day N *or any later day*.

    Cohorts, arms, activity bounds (midnight in [S, E]) and total_assigned are
    those of ``new_user_retention_wide``.  Only each user's last real activity
    day decides every horizon, so activity is reduced to one row per user by a
    map-side-combined ``max`` before it meets the cohort.
    """
    last = (_active(activity).filter(study.midnight_in_window("active_date"))
            .groupBy("user_id").agg(F.max("active_date").alias("last_active")))
    users = (attr.user_assignments(asg, study).withColumnRenamed("window_arms", "arms")
             .join(_first_visit_days(first_visits, study), "user_id", "left").join(last, "user_id", "left"))
    later = lambda day, h: F.coalesce(F.col("last_active") >= F.date_add(day, h), F.lit(False))
    return _wide(users, later, horizons=horizons)


def active_user_retention_wide(activity: DataFrame, asg: DataFrame, study: Study,
                               country: DataFrame | None = None,
                               date_only: bool = False) -> DataFrame:
    """Per active day and arm: active users and those active again exactly 1/3/7/15 days later.

    Each user takes the arm of their first in-window assignment.  Cohort days
    are active days whose midnight lies in [S, E] (or date(S) <= day <= date(E)
    when ``date_only``); returns may run until date(E) + 15.  With ``country``
    (user_id, country), counts are also split by country and users without one
    are dropped; total_assigned stays per (dt, arm).

    The activity log and the assignment log are each reduced to one row per user, which carries the user's
    days as bits; those rows meet without a further shuffle, and the last one sums the counts.
    """
    first = study.start_date if date_only else study.first_midnight_date
    span = DayBits(first, study.end_date + dt.timedelta(days=FOLLOWUP_DAYS))
    active = (_active(activity).filter(F.col("active_date").between(F.lit(span.first), F.lit(span.last)))
              .groupBy("user_id").agg(span.collect("active_date").alias("days")))
    cohort = span.between("days", first, study.end_date)
    users = attr.user_assignments(asg, study).join(active, "user_id", "left")
    if country is not None:
        users = users.join(country, "user_id", "left")
        cohort = F.when(F.col("country").isNotNull(), cohort)
    arms = F.array_compact(F.array("first_arm"))
    return _wide(users.withColumns({"arms": arms, "cohort": cohort}), lambda day, h: span.holds("days", F.date_add(day, h)),
                 ("country",) if country is not None else ())


def user_country(backend: DataFrame) -> DataFrame:
    """Per user, the greatest (binary order) non-empty ``$.country`` ever seen in backend geo JSON."""
    country = F.get_json_object("geo", "$.country")
    return (backend.filter(valid_user("user_id"))
            .select("user_id", country.alias("country"))
            .filter(F.col("country").isNotNull() & (F.col("country") != ""))
            .groupBy("user_id").agg(F.max("country").alias("country")))


def country_active_retention(activity: DataFrame, asg: DataFrame, backend: DataFrame,
                             study: Study) -> DataFrame:
    """Active-user retention split by user country; cohort and return days compared by date only."""
    return active_user_retention_wide(activity, asg, study, country=user_country(backend),
                                      date_only=True)


def retention_curve(first_visits: DataFrame, backend: DataFrame, asg: DataFrame, study: Study,
                    event_name: str, max_day: int = 16) -> DataFrame:
    """Prototype curve: per arm (null = unassigned) and day 1..n, cohort users back exactly that day.

    Arms come from assignments between noon of date(S) and noon of date(E);
    a user is active on a UTC day with a mobile backend event named ``event_name``
    on or before date(E).  Zero-filled for every arm and day.
    """
    noon = Study.of(study.experiment, f"{study.start_date} 12:00:00", f"{study.end_date} 12:00:00")
    cohort = (first_visits.filter(study.dates_in_window("first_visit_date") & valid_user("user_id"))
              .select("user_id", F.col("first_visit_date").alias("fvd")).distinct())
    arms = (attr.experiment_assignments(asg, study.experiment)
            .filter(noon.instant_in_window("timestamp_assigned"))
            .select("user_id", "variation").distinct())
    cohort_arms = cohort.join(arms, "user_id", "left")
    day = F.to_date(F.timestamp_millis("ingest_timestamp"))
    end_ms = (study.end_date - EPOCH_DAY).days * 86_400_000 + 86_400_000
    visits = (backend.filter((F.col("event_name") == F.lit(event_name))
                             & (F.col("device_type") == F.lit("MOBILE"))
                             & (F.col("ingest_timestamp") < F.lit(end_ms)))
              .select("user_id", day.alias("day")).distinct())
    returns = (cohort.join(visits, "user_id")
               .select("user_id", F.datediff("day", "fvd").alias("day"))
               .filter(F.col("day").between(1, max_day)).distinct())
    sizes = cohort_arms.groupBy("variation").agg(F.count(F.lit(1)).alias("users"))
    retained = (cohort_arms.join(returns, "user_id")
                .groupBy("variation", "day").agg(F.count(F.lit(1)).alias("retained")))
    grid = sizes.select("variation", "users", F.explode(F.sequence(F.lit(1), F.lit(max_day)))
                        .alias("day"))
    g, r = grid.alias("g"), retained.alias("r")
    on = F.col("g.variation").eqNullSafe(F.col("r.variation")) & (F.col("g.day") == F.col("r.day"))
    return (g.join(r, on, "left")
            .select(F.col("g.variation").alias("variation"), F.col("g.day").cast("int").alias("day"),
                    F.col("g.users").alias("users"),
                    F.coalesce(F.col("r.retained"), F.lit(0)).cast("long").alias("retained")))


def retention_rates(wide: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Long rates per (dt, arm, horizon) with a clipped 95% normal interval."""
    base = wide.fillna(0, subset=["users", *[f"d{h}" for h in horizons]]).filter("users > 0")
    stack = F.explode(F.array(*[F.struct(F.lit(h).alias("day"), F.col(f"d{h}").alias("retained"))
                                for h in horizons]))
    long = base.select("dt", "variation", "users", stack.alias("_h")).select(
        "dt", "variation", F.col("_h.day").cast("int").alias("day"), "users",
        F.col("_h.retained").cast("long").alias("retained"))
    rate = ratio("retained", "users")
    se = stats.proportion_se(F.col("rate"), F.col("users"))
    return (long.withColumn("rate", rate)
            .withColumn("ci_low", stats.clip01(F.col("rate") - stats.Z95 * se))
            .withColumn("ci_high", stats.clip01(F.col("rate") + stats.Z95 * se)))


def _against_control(rows: DataFrame, keys: list[str], control: str | Column, cols: list[str]) -> DataFrame:
    return attach_control(rows, keys, control, cols)


def _z_and_uplift(p_t, n_t, p_c, n_c, error: str = "relative"):
    """z of the difference of two rates, relative uplift, and half the width of its 95% interval.

    ``error`` chooses the standard error around the uplift: that of the ratio (``relative``), or that of the
    difference (``absolute``), which older reports drew around the same figure.
    """
    se_t, se_c = stats.proportion_se(p_t, n_t), stats.proportion_se(p_c, n_c)
    den = F.sqrt(se_c * se_c + se_t * se_t)
    z = F.when(den > 0, (p_t - p_c) / den)
    nonzero = (p_c != 0) & (p_t != 0)
    uplift = F.when(nonzero, (p_t - p_c) / p_c)
    around = {"relative": F.sqrt((se_c / p_c) ** 2 + (se_t / p_t) ** 2), "absolute": den}[error]
    return z, uplift, F.when(nonzero, stats.Z95 * around)


def retention_significance(rates: DataFrame, control: str = "0", error: str = "relative") -> DataFrame:
    """Per (dt, horizon, treatment): z-test and relative uplift of the rate against control.

    The interval around the uplift is ``relative``, or ``absolute`` as in older reports.
    """
    j = _against_control(rates, ["dt", "day"], control, ["rate", "users"])
    z, uplift, spread = _z_and_uplift(F.col("rate"), F.col("users"), F.col("c_rate"), F.col("c_users"), error)
    out = j.select("dt", "day", "variation", "rate", F.col("c_rate").alias("baseline"),
                   z.alias("z"), uplift.alias("uplift"), spread.alias("_s"))
    return out.select("dt", "day", "variation", "rate", "baseline", "z",
                      stats.two_sided_p("z").alias("p_value"), "uplift",
                      (F.col("uplift") - F.col("_s")).alias("uplift_low"),
                      (F.col("uplift") + F.col("_s")).alias("uplift_high"))


def _wide_rates(wide: DataFrame, by=()) -> DataFrame:
    base = wide.fillna(0, subset=["users", "d1", "d3", "d7", "d15"]).filter("users > 0")
    return base.select(*by, "dt", "variation", "users", "d1", "total_assigned",
                       ratio("d1", "users").alias("r1"), ratio("d3", "users").alias("r3"),
                       ratio("d7", "users").alias("r7"), ratio("d15", "users").alias("r15"))


def retention_report_frequentist(wide: DataFrame, control: str | Column = "0", by=()) -> DataFrame:
    """Per (dt, treatment) with a control row: sizes, D1 rates, rates per horizon, D1 interval, uplift, z, p.

    Here and in the reports below, ``by`` names further key columns of ``wide``, such as the
    experiment and its control, and ``control`` may be one of them.
    """
    j = _against_control(_wide_rates(wide, by), [*by, "dt"], control, ["users", "r1"])
    p_t, p_c = F.col("r1"), F.col("c_r1")
    se_t = stats.proportion_se(p_t, F.col("users"))
    z, uplift, spread = _z_and_uplift(p_t, F.col("users"), p_c, F.col("c_users"))
    z = F.when((p_t != 0) & (p_c != 0), z)
    out = j.select(*by, "dt", "variation", F.col("c_users").alias("control_users"), "users",
                   F.col("c_r1").alias("control_d1"), F.col("r1").alias("d1"),
                   F.col("r3").alias("d3"), F.col("r7").alias("d7"), F.col("r15").alias("d15"),
                   stats.clip01(p_t - stats.Z95 * se_t).alias("d1_ci_low"),
                   stats.clip01(p_t + stats.Z95 * se_t).alias("d1_ci_high"),
                   uplift.alias("uplift"), spread.alias("_s"), z.alias("z"))
    return out.select(*by, "dt", "variation", "control_users", "users", "control_d1", "d1", "d3", "d7",
                      "d15", "d1_ci_low", "d1_ci_high", "uplift",
                      (F.col("uplift") - F.col("_s")).alias("uplift_low"),
                      (F.col("uplift") + F.col("_s")).alias("uplift_high"), "z",
                      stats.two_sided_p("z").alias("p_value"))


def trim_observed_days(wide: DataFrame, key: str = "dt", by=()) -> DataFrame:
    """Drop the earliest and latest observed day (pooled over arms) when there are more than 2.

    The wide table has one row per (day, arm), so the window over all of it
    sees at most days x arms rows.
    """
    everything = Window.partitionBy(*by)
    days = F.size(F.collect_set(key).over(everything))
    keep = (F.col("_n") <= 2) | ((F.col(key) > F.col("_lo")) & (F.col(key) < F.col("_hi")))
    return (wide.select("*", F.min(key).over(everything).alias("_lo"), F.max(key).over(everything).alias("_hi"),
                        days.alias("_n"))
            .filter(keep).drop("_lo", "_hi", "_n"))


def retention_report_bayes(wide: DataFrame, control: str | Column = "0", trim: bool = True, by=()) -> DataFrame:
    """Per (dt, treatment): raw D1 rates, posterior uplift, exact chance to win, credible interval, coverage."""
    rows = _wide_rates(trim_observed_days(wide, by=by) if trim else wide, by)
    j = _against_control(rows, [*by, "dt"], control, ["users", "d1", "r1"])
    valid = (F.col("d1") <= F.col("users")) & (F.col("c_d1") <= F.col("c_users"))
    post_t = stats.posterior_mean("d1", "users")
    post_c = stats.posterior_mean("c_d1", "c_users")
    interval = stats.beta_uplift_interval("d1", "users", "c_d1", "c_users")
    chance = stats.beta_chance_to_win("d1", "users", "c_d1", "c_users")
    return j.select(
        *by, "dt", "variation", F.col("c_users").alias("control_users"), "users",
        F.col("c_r1").alias("control_d1"), F.col("r1").alias("d1"),
        F.col("r3").alias("d3"), F.col("r7").alias("d7"), F.col("r15").alias("d15"),
        F.when(valid, post_t / post_c - 1.0).alias("uplift"),
        interval["low"].alias("uplift_low"), interval["high"].alias("uplift_high"),
        chance.alias("chance_to_win"),
        ratio("users", "total_assigned").alias("coverage_ratio"))


def pooled_retention(wide: DataFrame, control: str | Column = "0", by=()) -> DataFrame:
    """Whole-experiment D1 retention per treatment: trimmed days pooled, user-days as trials."""
    sums = (trim_observed_days(wide, by=by).fillna(0, subset=["users", "d1"])
            .groupBy(*by, "variation").agg(F.sum("users").alias("users"), F.sum("d1").alias("retained")))
    j = _against_control(sums, list(by), control, ["users", "retained"])
    post_t = stats.posterior_mean("retained", "users")
    post_c = stats.posterior_mean("c_retained", "c_users")
    return j.select(
        *by, "variation", F.col("c_users").alias("control_users"),
        F.col("c_retained").alias("control_retained"), "users", "retained",
        F.round(ratio("c_retained", "c_users"), 6).alias("control_rate"),
        F.round(ratio("retained", "users"), 6).alias("rate"),
        F.round(post_c, 6).alias("control_posterior"), F.round(post_t, 6).alias("posterior"),
        F.round(post_t / post_c - 1.0, 6).alias("uplift"),
        F.round(stats.beta_chance_to_win("retained", "users", "c_retained", "c_users"), 6)
        .alias("chance_to_win"))


def large_count_chance_to_win(wide: DataFrame, control: str = "0") -> DataFrame:
    """Pooled D1 chance to win by the normal approximation of both Beta posteriors."""
    pooled = pooled_retention(wide, control)
    return pooled.select("variation", stats.approx_chance_to_win(
        "retained", "users", "control_retained", "control_users").alias("chance_to_win"))


def bayes_interval_sampled(wide: DataFrame, control: str = "0", trim: bool = True) -> DataFrame:
    """Credible interval of relative D1 uplift per (dt, treatment) from draws seeded by the row keys."""
    rows = _wide_rates(trim_observed_days(wide) if trim else wide)
    j = _against_control(rows, ["dt"], control, ["users", "d1"])
    seed = F.xxhash64(F.col("dt").cast("string"), "variation")
    iv = stats.beta_uplift_interval_sampled("d1", "users", "c_d1", "c_users", seed)
    return j.select("dt", "variation", iv["low"].alias("uplift_low"),
                    iv["high"].alias("uplift_high"))


def _pct(c) -> F.Column:
    v = F.col(c) if isinstance(c, str) else c
    return F.when(v.isNull() | (v == 0), F.lit("/")).otherwise(
        F.format_string("%.2f%%", F.round(v * 100.0, 2)))


def _pair(a, b, percent: bool) -> F.Column:
    fmt = "(%.2f%%, %.2f%%)" if percent else "(%.2f, %.2f)"
    scale = 100.0 if percent else 1.0
    return F.when(a.isNull() | b.isNull(), F.lit("/")).otherwise(
        F.format_string(fmt, F.round(a * scale, 2), F.round(b * scale, 2)))


def retention_report_display(report: DataFrame) -> DataFrame:
    """Text form of the frequentist report: '12.34%' rates, '(a, b)' intervals, '/' for null or 0."""
    return report.select(
        "dt", "variation", _pct("control_d1").alias("control_d1"), _pct("d1").alias("d1"),
        _pct("d3").alias("d3"), _pct("d7").alias("d7"), _pct("d15").alias("d15"),
        _pair(F.col("d1_ci_low"), F.col("d1_ci_high"), True).alias("d1_ci"),
        _pct("uplift").alias("uplift"),
        _pair(F.col("uplift_low"), F.col("uplift_high"), True).alias("uplift_ci"),
        _pair(F.col("z"), F.col("p_value"), False).alias("z_p"))


def mean_retention_curve(rates: DataFrame, control: str = "0") -> DataFrame:
    """Per (arm, horizon): unweighted mean rate over cohort days, with the control's mean alongside."""
    means = rates.groupBy("variation", "day").agg(F.avg("rate").alias("mean_rate"))
    ctrl = means.filter(F.col("variation") == F.lit(control)).select(
        "day", F.col("mean_rate").alias("control_mean"))
    return means.join(ctrl, "day", "left").select("variation", "day", "mean_rate", "control_mean")


def baseline_retention_test(curve: DataFrame) -> DataFrame:
    """Prototype test of each arm's daily rate against the lowest arm's unweighted mean rate b.

    The curve has one row per (arm, day), so the windows over it are small.
    """
    everything = Window.partitionBy()
    rows = (curve.filter(F.col("variation").isNotNull() & (F.col("users") > 0))
            .withColumn("rate", ratio("retained", "users"))
            .withColumn("_low", F.min(arm_sort_key("variation")).over(everything)["text"]))
    lowest = F.col("variation") == F.col("_low")
    others = (rows.withColumn("baseline", F.avg(F.when(lowest, F.col("rate"))).over(everything))
              .filter(~lowest))
    bb = F.col("baseline")
    z = F.when((bb > 0) & (bb < 1),
               (F.col("rate") - bb) / F.sqrt(bb * (1.0 - bb) / F.col("users").cast("double")))
    spread = stats.Z95 * stats.proportion_se(F.col("rate"), F.col("users"))
    return (others.withColumn("uplift", F.col("rate") - bb).withColumn("z", z)
            .select("variation", "day", "rate", "baseline", "uplift",
                    (F.col("uplift") - spread).alias("ci_low"),
                    (F.col("uplift") + spread).alias("ci_high"), "z",
                    stats.two_sided_p("z").alias("p_value")))
