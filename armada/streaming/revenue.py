"""Live revenue per experiment and arm in the days after assignment, from two streams.

Assignments and purchases arrive in any order, so both are routed to the state of their user: the first
arm in each experiment, and the orders that can count. Whenever one changes, the user's figures for the
experiment are written anew, under the batch that changed them; the latest ones of the earliest assignment
count. With a lateness, timers forget arms whose days are over and orders that no assignment can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from armada import streaming
from armada.functions.columns import arm_sort_key, money_sum, ratio, valid_arm
from armada.sinks import folder_exists

DAYS = 7  # an order counts from the day of assignment to this many days later
DAY_MS = 86_400_000
STATE = ("arms array<struct<experiment: string, at: long, non_numeric: boolean, num: long, arm: string>>, "
         "orders array<struct<id: string, day: int, revenue: double>>")
FIGURES = ("experiment_id string, user_id string, at long, non_numeric boolean, num long, variation string, "
           "orders long, revenue double")
Figures = Row(*[field.split()[0] for field in FIGURES.split(", ")])


class RevenueAfterExposure(StatefulProcessor):
    """First arms and orders of one user."""

    def __init__(self, forget: bool):
        self.forget = forget

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState("user", STATE)

    def load(self) -> tuple[dict, dict]:
        if not self.state.exists():
            return {}, {}
        arms, orders = self.state.get()
        return {experiment: tuple(first) for experiment, *first in arms}, {order: (day, revenue) for order, day, revenue in orders}

    def save(self, arms: dict, orders: dict, now: int) -> None:
        """Store what can still matter at watermark ``now`` (in ms), and wake up when that changes."""
        if self.forget:
            arms = {e: first for e, first in arms.items() if self.end(first) > now}
            useful = lambda day: (day + 1) * DAY_MS > now or any(0 <= day - self.day(first) <= DAYS for first in arms.values())
            orders = {o: order for o, order in orders.items() if useful(order[0])}
            ends = [self.end(first) for first in arms.values()] + [(day + 1) * DAY_MS for day, _ in orders.values()]
            if ends := [end for end in ends if end > now]:
                self.handle.registerTimer(min(ends))
        if arms or orders:
            self.state.update(([(e, *first) for e, first in arms.items()], [(o, *order) for o, order in orders.items()]))
        else:
            self.state.clear()

    @staticmethod
    def day(first: tuple) -> int:
        return first[0] // (1000 * DAY_MS)

    def end(self, first: tuple) -> int:
        return (self.day(first) + DAYS + 1) * DAY_MS

    def figures(self, arms: dict, orders: dict) -> dict:
        """Per experiment: first assignment, orders and revenue in its days."""
        out = {}
        for experiment, first in arms.items():
            counted = sorted(revenue for day, revenue in orders.values() if 0 <= day - self.day(first) <= DAYS)
            out[experiment] = (*first, len(counted), sum(counted))
        return out

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        arms, orders = self.load()
        before = self.figures(arms, orders)
        for r in rows:
            if r.order_id is not None:
                orders[r.order_id] = (r.day, r.revenue)
            else:
                first = (r.at, r.non_numeric, r.num, r.arm)
                arms[r.experiment_id] = min(first, arms.get(r.experiment_id, first))
        for experiment, figures in self.figures(arms, orders).items():
            if before.get(experiment) != figures:
                yield Figures(experiment, key[0], *figures)
        self.save(arms, orders, timerValues.getCurrentWatermarkInMs() if self.forget else 0)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.save(*self.load(), timerValues.getCurrentWatermarkInMs())
        return iter(())


def _rows(spark: SparkSession, assignments: str, purchases: str, max_files: int | None) -> DataFrame:
    """Both logs in one shape; ``time`` is when the row happened, for an order the start of its day."""
    arm = arm_sort_key("variation_id")
    asg = (streaming.read_stream(spark, assignments, "assignment_log", max_files)
           .filter(valid_arm("variation_id") & F.col("user_id").isNotNull())
           .select("user_id", F.col("timestamp_assigned").alias("time"), "experiment_id", F.unix_micros("timestamp_assigned").alias("at"),
                   arm["non_numeric"].alias("non_numeric"), arm["num"].alias("num"), F.col("variation_id").alias("arm"),
                   F.lit(None).cast("string").alias("order_id"), F.lit(None).cast("int").alias("day"), F.lit(None).cast("double").alias("revenue")))
    none = {"experiment_id": "string", "at": "long", "non_numeric": "boolean", "num": "long", "arm": "string"}
    orders = (streaming.read_stream(spark, purchases, "purchase_log", max_files)
              .filter(F.col("type").isin("subscription", "currency") & F.col("user_id").isNotNull() & F.col("order_id").isNotNull())
              .select("user_id", F.col("event_date").cast("timestamp").alias("time"), *[F.lit(None).cast(t).alias(c) for c, t in none.items()],
                      "order_id", F.unix_date("event_date").alias("day"), F.coalesce("revenue", F.lit(0.0)).alias("revenue")))
    return asg.unionByName(orders)


def run_revenue(spark: SparkSession, assignments: str, purchases: str, target: str, checkpoint: str,
                lateness: int | None = None, max_files: int | None = None, available_now: bool = True):
    """Keep each user's revenue after exposure in ``target`` from two log folders; ``read_revenue`` sums it up.

    With ``lateness``, rows more than that many seconds (and the day that an order's date leaves open) behind the
    newest one read may be left out; they are counted (``streaming.late_rows``), and users whose days are over leave the state.
    """
    rows = _rows(spark, assignments, purchases, max_files)
    if lateness is not None:
        rows = rows.withWatermark("time", f"{lateness + 86_400} seconds")
    figures = rows.groupBy("user_id").transformWithState(
        RevenueAfterExposure(lateness is not None), FIGURES, "Update", "None" if lateness is None else "EventTime")

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/users/batch_id={batch_id}")

    writer = figures.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", checkpoint)
    with streaming.keyed_state(spark):
        return streaming.run_stream(writer, available_now, lambda query: streaming.note_late_rows(spark, query, f"{target}/late"))


def read_users(spark: SparkSession, target: str) -> DataFrame:
    """Per experiment and assigned user: first arm, its time, and orders and revenue in the days after it.

    A user whose state was forgotten and who is logged again starts anew, with a later time that does not count here.
    """
    path = f"{target}/users"
    schema = f"{FIGURES}, batch_id long"
    rows = spark.read.schema(schema).parquet(path) if folder_exists(spark, path) else spark.createDataFrame([], schema)
    current = F.min(F.struct("at", "non_numeric", "num", "variation", (-F.col("batch_id")).alias("newest"), "orders", "revenue"))
    return (rows.groupBy("experiment_id", "user_id").agg(current.alias("_c"))
            .select("experiment_id", "user_id", "_c.variation", F.timestamp_micros("_c.at").alias("timestamp_assigned"), "_c.orders", "_c.revenue"))


def read_revenue(spark: SparkSession, target: str) -> DataFrame:
    """Per experiment and arm: assigned users, payers, orders, revenue and revenue per assigned user."""
    out = read_users(spark, target).groupBy("experiment_id", "variation").agg(
        F.count(F.lit(1)).alias("assigned_users"), F.count_if(F.col("orders") > 0).alias("payers"),
        F.sum("orders").alias("orders"), money_sum("revenue").alias("revenue"))
    return out.withColumn("revenue_per_user", ratio("revenue", "assigned_users"))
