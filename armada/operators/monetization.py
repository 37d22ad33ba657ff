"""Revenue metrics per (day, arm) or per arm, and their comparisons with control.

Facts are reduced to one row per user (or user-day) before they meet the
arms, which keeps the joins narrow and lets partial aggregation run map-side.
Purchases are de-duplicated on ``order_id`` (copies are at-least-once
deliveries); a null revenue reads 0 and refunds keep their sign.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armada.functions import stats
from armada.functions.columns import attach_control, money_sum, ratio
from armada.operators import attribution as attr
from armada.study import Study

PAID_TYPES = ("subscription", "currency")
# LTV horizon in days after exposure or first payment (inclusive, so 8 calendar days).
LTV_DAYS = 7


def purchases(purchase_log: DataFrame, *more: str) -> DataFrame:
    """One row per order, revenue null -> 0, with a ``paid`` flag; ``more`` names further columns to keep.

    Repeated orders are exact copies, so distinct rows are distinct orders. Unlike a choice of one
    row per id, that lets callers' filters on days and types pass through to the scan.
    """
    return (purchase_log.select("order_id", "user_id", "event_date", "type", "revenue", *more).distinct()
            .withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
            .withColumn("paid", F.col("type").isin(*PAID_TYPES)))


def user_day_revenue(purchase_log: DataFrame) -> DataFrame:
    """Per (user, day) with a paid order: subscription, currency and total revenue."""
    p = purchases(purchase_log).filter("paid")
    out = p.groupBy("user_id", "event_date").agg(
        money_sum(F.when(F.col("type") == "subscription", F.col("revenue")).otherwise(0.0))
        .alias("subscription_revenue"),
        money_sum(F.when(F.col("type") == "currency", F.col("revenue")).otherwise(0.0))
        .alias("currency_revenue"))
    return out.withColumn("revenue", F.col("subscription_revenue") + F.col("currency_revenue"))


def arpu_daily(purchase_log: DataFrame, ui_events: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per (day, arm): revenue of attributed user-days over users with a page view that day.

    A user-day counts for every arm assigned to the user that day; payers need no page view.
    """
    arms = attr.day_arms(asg, study)
    rev = (user_day_revenue(purchase_log.filter(study.inner_days("event_date")))
           .join(arms, ["user_id", "event_date"])
           .groupBy("event_date", "variation").agg(money_sum("revenue").alias("revenue")))
    act = (ui_events.filter((F.col("event_name") == "page_view") & study.inner_days("event_date"))
           .select("user_id", "event_date").distinct()
           .join(arms, ["user_id", "event_date"])
           .groupBy("event_date", "variation").agg(F.count(F.lit(1)).alias("active_users")))
    out = act.join(rev, ["event_date", "variation"], "left").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0.0)))
    return out.select("event_date", "variation", "revenue", "active_users",
                      ratio("revenue", "active_users", 4).alias("arpu"))


def arppu_daily(purchase_log: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per (day, arm) with a paid order: revenue split by type, payers and revenue per payer."""
    out = (user_day_revenue(purchase_log.filter(study.inner_days("event_date")))
           .join(attr.ever_arms(asg, study), "user_id")
           .groupBy("event_date", "variation").agg(
               money_sum("subscription_revenue").alias("subscription_revenue"),
               money_sum("currency_revenue").alias("currency_revenue"),
               money_sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("payers")))
    return out.select("event_date", "variation", "subscription_revenue", "currency_revenue",
                      "revenue", "payers", F.col("payers").alias("active_users"),
                      ratio("revenue", "payers", 4).alias("arppu"))


def _exposed_orders(purchase_log: DataFrame, asg: DataFrame, study: Study, paid_only: bool = True):
    """Per (user, arm, day on or after exposure and <= date(E)): revenue and offset from exposure."""
    p = purchases(purchase_log).filter(F.col("event_date") <= F.lit(study.end_date))
    if paid_only:
        p = p.filter("paid")
    per_day = p.groupBy("user_id", "event_date").agg(money_sum("revenue").alias("revenue"))
    j = per_day.join(attr.first_exposure(asg, study), "user_id").filter(
        F.col("event_date") >= F.col("first_date"))
    return j.withColumn("offset", F.datediff("event_date", "first_date"))


def ltv_daily(purchase_log: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per (arm, purchase day after first exposure): payers, revenue, 7-day LTV and revenue per payer.

    The experiment's earliest qualifying purchase day (pooled over arms) is dropped.
    """
    rows = _exposed_orders(purchase_log, asg, study)
    out = rows.groupBy("variation", "event_date").agg(
        F.count(F.lit(1)).alias("payers"), money_sum("revenue").alias("revenue"),
        money_sum(F.when(F.col("offset") <= LTV_DAYS, F.col("revenue")).otherwise(0.0)).alias("_r7"))
    # one row per (arm, day) remains, so the pooled first day is a small window minimum
    out = (out.withColumn("_first", F.min("event_date").over(Window.partitionBy()))
           .filter(F.col("event_date") > F.col("_first")))
    return out.select("variation", "event_date", "payers", F.round("revenue", 4).alias("revenue"),
                      ratio("_r7", "payers", 4).alias("ltv7"),
                      ratio("revenue", "payers", 4).alias("arppu"))


def payment_rate_daily(purchase_log: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """ltv_daily plus purchase_users (any purchase row that day, on/after exposure) and payers / purchase_users."""
    ltv = ltv_daily(purchase_log, asg, study)
    p = purchases(purchase_log).filter(F.col("event_date") <= F.lit(study.end_date))
    # the trimmed first day is already absent from ltv, so the left join drops it here too
    anyone = (p.select("user_id", "event_date").distinct()
              .join(attr.first_exposure(asg, study), "user_id")
              .filter(F.col("event_date") >= F.col("first_date"))
              .groupBy("variation", "event_date").agg(F.count(F.lit(1)).alias("purchase_users")))
    out = ltv.join(anyone, ["variation", "event_date"], "left")
    return out.select("variation", "event_date", "payers", "revenue", "ltv7", "arppu",
                      F.coalesce("purchase_users", F.lit(0)).cast("long").alias("purchase_users"),
                      ratio("payers", "purchase_users", 4).alias("payment_rate"))


def _user_paid_revenue(purchase_log: DataFrame) -> DataFrame:
    return (purchases(purchase_log).filter("paid").groupBy("user_id")
            .agg(money_sum("revenue").alias("revenue")))


def arpu_total(purchase_log: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per arm: all-time paid revenue of assigned users / assigned users."""
    arms = attr.window_arms(asg, study, "date_ts")
    out = (arms.join(_user_paid_revenue(purchase_log), "user_id", "left")
           .groupBy("variation").agg(F.count(F.lit(1)).alias("assigned_users"),
                                     F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("revenue")))
    return out.select("variation", "assigned_users", "revenue",
                      ratio("revenue", "assigned_users", 4).alias("arpu"))


def arppu_total(purchase_log: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per arm with a payer: all-time paid revenue of assigned payers / payers."""
    arms = attr.window_arms(asg, study, "date_ts")
    out = (arms.join(_user_paid_revenue(purchase_log), "user_id")
           .groupBy("variation").agg(F.count(F.lit(1)).alias("payers"),
                                     money_sum("revenue").alias("revenue")))
    return out.select("variation", "payers", "revenue", ratio("revenue", "payers", 4).alias("arppu"))


def ltv_from_first_payment(purchase_log: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per arm: revenue in [first payment, +7 days] and [first payment, date(E)], totals and per payer.

    The anchor is a window minimum over each user's paid days, a group bounded
    by the calendar rather than by the user's order count.
    """
    days = payment_days(purchase_log).join(attr.window_arms(asg, study, "date_ts"), "user_id")
    return first_payment_summary(days, F.lit(study.end_date))


def payment_days(purchase_log: DataFrame) -> DataFrame:
    """Per (user, day) with a paid order: revenue, and the user's first such day as ``anchor``."""
    return (purchases(purchase_log).filter("paid").groupBy("user_id", "event_date")
            .agg(money_sum("revenue").alias("revenue"))
            .withColumn("anchor", F.min("event_date").over(Window.partitionBy("user_id"))))


def first_payment_summary(days: DataFrame, end: Column, by=()) -> DataFrame:
    """Payers, revenue and revenue per payer from payment days with their users' arms; ``end`` is date(E)."""
    day, revenue = F.col("event_date"), F.col("revenue")
    out = days.groupBy(*by, "variation").agg(
        F.count(F.when(day == F.col("anchor"), 1)).alias("payers"),
        money_sum(F.when(day <= F.date_add("anchor", LTV_DAYS), revenue).otherwise(0.0)).alias("revenue_7"),
        money_sum(F.when(day <= end, revenue).otherwise(0.0)).alias("revenue_to_end"))
    return out.select(*by, "variation", "payers", F.round("revenue_7", 4).alias("revenue_7"),
                      F.round("revenue_to_end", 4).alias("revenue_to_end"),
                      ratio("revenue_7", "payers", 4).alias("ltv7"),
                      ratio("revenue_to_end", "payers", 4).alias("ltv_to_end"))


def recharge_metrics(purchase_log: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per arm: assigned users, currency orders, payers, revenue and the ratios (null without orders)."""
    arms = attr.window_arms(asg, study, "date_ts")
    per_user = (purchases(purchase_log)
                .filter((F.col("type") == "currency") & study.midnight_in_window("event_date"))
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"),
                                        money_sum("revenue").alias("revenue")))
    out = (arms.join(per_user, "user_id", "left").groupBy("variation").agg(
        F.count(F.lit(1)).alias("assigned_users"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"),
        F.count("orders").alias("payers"),
        F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("revenue")))
    has = F.col("orders") > 0
    return out.select("variation", "assigned_users", "orders", "payers", "revenue",
                      F.when(has, ratio("revenue", "assigned_users")).alias("arpu"),
                      F.when(has, ratio("payers", "assigned_users")).alias("conversion"),
                      F.when(has, ratio("orders", "payers")).alias("orders_per_payer"))


# Store notice codes and their ledger kind: google codes (int) and apple types (text).
GOOGLE_KINDS = {4: "new", 2: "renewal"}
APPLE_KINDS = {"SUBSCRIBED": "new", "DID_RENEW": "renewal", "DID_CHANGE_RENEWAL_PREF": "change"}


def subscription_ledger(store_notices: DataFrame, purchase_log: DataFrame, study: Study) -> DataFrame:
    """Store notices in the window typed new / renewal / change, priced with that user-day's largest subscription payment."""
    google = F.create_map(*[F.lit(x) for kv in GOOGLE_KINDS.items() for x in kv])
    apple = F.create_map(*[F.lit(x) for kv in APPLE_KINDS.items() for x in kv])
    kind = (F.when(F.col("store") == "google", F.try_element_at(google, F.col("notification_code")))
            .when(F.col("store") == "apple", F.try_element_at(apple, F.col("notification_type"))))
    first, after = (F.lit(d).cast("timestamp") for d in (study.start_date, study.end_date + dt.timedelta(days=1)))
    notices = (store_notices.filter((F.col("sub_date") >= first) & (F.col("sub_date") < after))  # reaches the scan
               .select("notice_id", "user_id", "store", "notification_code", "notification_type", "sub_date", "expiration_date")
               .distinct()
               .withColumn("_day", F.to_date("sub_date"))
               .filter(study.dates_in_window("_day"))
               .withColumn("kind", kind).filter(F.col("kind").isNotNull()))
    price = (purchases(purchase_log).filter(F.col("type") == "subscription")
             .groupBy("user_id", F.col("event_date").alias("_day"))
             .agg(F.max("revenue").alias("revenue")))
    out = notices.join(price, ["user_id", "_day"], "left")
    return out.select("notice_id", "user_id", "store", "kind", "sub_date", "expiration_date",
                      F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def subscription_metrics(store_notices: DataFrame, purchase_log: DataFrame, asg: DataFrame,
                         study: Study) -> DataFrame:
    """Per arm: assigned users, new subscribers and events, rates per assigned user, renewal rate of due users."""
    ledger = subscription_ledger(store_notices, purchase_log, study)
    due_lo, due_hi = F.lit(study.start_date).cast("timestamp"), F.lit(study.end_date).cast("timestamp")
    due_row = F.col("expiration_date").between(due_lo, due_hi)
    per_user = ledger.groupBy("user_id").agg(*notice_sums(due_row))
    return subscription_summary(attr.window_arms(asg, study, "days").join(per_user, "user_id", "left"))


def notice_sums(due_row: Column) -> list[Column]:
    """What a user's notices add up to; ``due_row`` tells whether a notice's term ends in the window."""
    return [
        F.sum(F.when(F.col("kind") == "new", 1).otherwise(0)).alias("new_events"),
        money_sum("revenue").alias("revenue"),
        F.max(due_row.cast("int")).alias("due"),
        F.max((F.col("kind") == "renewal").cast("int")).alias("renewed")]


def subscription_summary(users: DataFrame, by=()) -> DataFrame:
    """Subscription measures per arm from one row per assigned user and arm."""
    out = (users.groupBy(*by, "variation").agg(
               F.count(F.lit(1)).alias("assigned_users"),
               F.count(F.when(F.col("new_events") > 0, 1)).alias("new_users"),
               F.coalesce(F.sum("new_events"), F.lit(0)).cast("long").alias("new_events"),
               F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("revenue"),
               F.count(F.when(F.col("due") == 1, 1)).alias("due_users"),
               F.count(F.when((F.col("due") == 1) & (F.col("renewed") == 1), 1)).alias("renewing_users")))
    return out.select(*by, "variation", "assigned_users", "new_users", "new_events",
                      ratio("new_events", "assigned_users").alias("new_rate"), "revenue",
                      ratio("revenue", "assigned_users").alias("arpu"), "due_users", "renewing_users",
                      F.coalesce(ratio("renewing_users", "due_users"), F.lit(0.0)).alias("renewal_rate"))


def subscription_metrics_by_flag(purchase_log: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per arm from purchase flags: new subscribers, revenue, ARPU, renewing and due users, renewal rate."""
    per_user = flagged_subscriptions(purchase_log).groupBy("user_id").agg(
        *flag_sums(study.instant_in_window("sub_date"), study.instant_in_window("expiration_date")))
    return flag_summary(attr.window_arms(asg, study, "date_ts").join(per_user, "user_id", "left"))


def flagged_subscriptions(purchase_log: DataFrame) -> DataFrame:
    return (purchases(purchase_log, "sub_date", "expiration_date", "new_subscription")
            .filter(F.col("type") == "subscription"))


def flag_sums(in_win: Column, due: Column) -> list[Column]:
    """What a user's subscription orders add up to: begun in the window, and due to end in it."""
    return [
        F.max((in_win & F.col("new_subscription")).cast("int")).alias("new"),
        F.max((in_win & ~F.col("new_subscription")).cast("int")).alias("renew"),
        money_sum(F.when(in_win, F.col("revenue")).otherwise(0.0)).alias("revenue"),
        F.max(due.cast("int")).alias("due")]


def flag_summary(users: DataFrame, by=()) -> DataFrame:
    """Flag-based subscription measures per arm from one row per assigned user and arm."""
    out = (users.groupBy(*by, "variation").agg(
               F.count(F.lit(1)).alias("assigned_users"),
               F.count(F.when(F.col("new") == 1, 1)).alias("new_users"),
               F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("revenue"),
               F.count(F.when(F.col("renew") == 1, 1)).alias("renewing_users"),
               F.count(F.when(F.col("due") == 1, 1)).alias("due_users")))
    return out.select(*by, "variation", "assigned_users", "new_users",
                      ratio("new_users", "assigned_users").alias("new_rate"), "revenue",
                      ratio("revenue", "assigned_users").alias("arpu"), "renewing_users", "due_users",
                      ratio("renewing_users", "due_users").alias("renewal_rate"))


def ad_metrics(ad_log: DataFrame, asg: DataFrame, study: Study) -> DataFrame:
    """Per arm: assigned users, ad revenue and ARPU, exposed users and rate, impressions, eCPM."""
    return ad_summary(attr.window_arms(asg, study, "days").join(ads_per_user(ad_log), "user_id", "left"))


def ads_per_user(ad_log: DataFrame) -> DataFrame:
    """Per user: revenue of finished ads and impressions; repeated events are exact copies."""
    ads = ad_log.select("event_id", "user_id", "kind", "ad_revenue").distinct()
    return ads.groupBy("user_id").agg(
        money_sum(F.when(F.col("kind") == "end", F.coalesce("ad_revenue", F.lit(0.0))).otherwise(0.0))
        .alias("revenue"),
        F.count(F.when(F.col("kind") == "impression", 1)).alias("impressions"))


def ad_summary(users: DataFrame, by=()) -> DataFrame:
    """Ad measures per arm from one row per assigned user and arm."""
    out = (users.groupBy(*by, "variation").agg(
               F.count(F.lit(1)).alias("assigned_users"),
               F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("revenue"),
               F.count(F.when(F.col("impressions") > 0, 1)).alias("exposed_users"),
               F.coalesce(F.sum("impressions"), F.lit(0)).cast("long").alias("impressions")))
    none = F.col("impressions") == 0
    return out.select(
        *by, "variation", "assigned_users", "revenue", ratio("revenue", "assigned_users").alias("arpu"),
        "exposed_users", ratio("exposed_users", "assigned_users").alias("exposure_rate"), "impressions",
        F.when(none, 0.0).otherwise(ratio(F.col("revenue") * 1000.0, "impressions")).alias("ecpm"),
        F.when(none, 0.0).otherwise(ratio("impressions", "exposed_users")).alias("impressions_per_exposed"))


# -- comparisons -----------------------------------------------------------------------------

def _raw_uplift(t, c, zero_value):
    return F.when(c == 0, F.lit(zero_value)).otherwise((t - c) / c)


def _compare(metrics: DataFrame, control: str | Column, by, x: str, n: str, arpu_num: str, rate_name: str,
             stem: str, shown: str = "raw", zero_uplift=0.0) -> DataFrame:
    """Treatment vs control: Beta comparison of x / n and normal comparison of arpu_num / n.

    Values are rounded to 6 places; uplifts use raw rates and read ``zero_uplift``
    when the control value is 0.  Rate columns are null when x > n.  ``by`` names further
    key columns, such as the experiment and its control; ``control`` may be one of them.
    """
    m = metrics.select(*by, "variation", x, n, arpu_num)
    j = attach_control(m, list(by), control, [x, n, arpu_num])
    rate_t = ratio(x, n)
    rate_c = ratio(f"c_{x}", f"c_{n}")
    arpu_t = F.coalesce(ratio(arpu_num, n), F.lit(0.0))
    arpu_c = F.coalesce(ratio(f"c_{arpu_num}", f"c_{n}"), F.lit(0.0))
    valid = (F.col(x) <= F.col(n)) & (F.col(f"c_{x}") <= F.col(f"c_{n}"))
    if shown == "posterior":
        show_t, show_c = stats.posterior_mean(x, n), stats.posterior_mean(f"c_{x}", f"c_{n}")
    else:
        show_t, show_c = rate_t, rate_c
    chance = stats.beta_chance_to_win(x, n, f"c_{x}", f"c_{n}")

    def r6(c):
        return F.round(c, 6)

    return j.select(
        *by, "variation",
        r6(F.when(valid, show_c)).alias(f"control_{rate_name}"),
        r6(F.when(valid, show_t)).alias(rate_name),
        r6(F.when(valid, _raw_uplift(rate_t, rate_c, zero_uplift))).alias(f"{stem}_uplift"),
        r6(chance).alias(f"{stem}_chance_to_win"),
        r6(arpu_c).alias("control_arpu"), r6(arpu_t).alias("arpu"),
        r6(_raw_uplift(arpu_t, arpu_c, zero_uplift)).alias("arpu_uplift"),
        r6(stats.normal_chance_to_win(arpu_t, arpu_c)).alias("arpu_chance_to_win"))


def recharge_comparison(metrics: DataFrame, control: str | Column = "0", by=()) -> DataFrame:
    """Per treatment: Bayesian conversion (payers / assigned) and normal ARPU comparison with control."""
    return _compare(metrics, control, by, "payers", "assigned_users", "revenue", "conversion", "conversion")


def subscription_comparison(metrics: DataFrame, control: str | Column = "0", by=()) -> DataFrame:
    """Per treatment: Bayesian new-subscription events per assigned user (posterior rates shown) and ARPU."""
    return _compare(metrics, control, by, "new_events", "assigned_users", "revenue", "new_rate", "new",
                    shown="posterior", zero_uplift=None)


def ad_comparison(metrics: DataFrame, control: str | Column = "0", by=()) -> DataFrame:
    """Per treatment: Bayesian ad exposure (exposed / assigned) and normal ad-ARPU comparison."""
    return _compare(metrics, control, by, "exposed_users", "assigned_users", "revenue",
                    "exposure_rate", "exposure")
