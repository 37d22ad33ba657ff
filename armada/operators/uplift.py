"""How much each user gains from a treatment, learnt from behaviour before assignment.

Two models, one per arm, predict whether a user returns on the next day. Users are dealt into folds, and
those of a fold are scored by models fitted on the other folds, so no score has seen the user's outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armada.operators import attribution as attr
from armada.operators.comparisons import active_days, paid_orders, sent_messages, user_days
from armada.study import Study

#: Days before assignment that count as recent behaviour.
RECENT_DAYS = 28
FOLDS = 5
FEATURES = ["known", "age", "active_before", "active_week", "active_month", "messages_week", "messages_month", "orders_month", "web"]


def users_before_assignment(asg: DataFrame, first_visits: DataFrame, activity: DataFrame, chat_sends: DataFrame, purchase_log: DataFrame,
                            study: Study, treatment: str) -> DataFrame:
    """One row per user of both arms: ``returned`` on the day after assignment, and features dated before its day.

    The features are whether and how long ago (in log days) the user first came, on the web or not, activity on the day
    before, in the week and in the month before, and the logs of messages and paid orders in that time.
    """
    users = (attr.first_assignment(asg, study).filter(F.col("variation").isin(study.control, treatment))
             .select("user_id", "variation", F.to_date("timestamp_assigned").alias("assigned")))
    near = lambda day: F.col(day).between(F.date_sub(F.lit(study.start_date), RECENT_DAYS), F.date_add(F.lit(study.end_date), 1))
    facts = user_days([active_days(activity.filter(near("active_date"))), sent_messages(chat_sends.filter(near("event_date"))),
                       paid_orders(purchase_log.filter(near("event_date")))])
    ago = F.datediff("assigned", "day")
    recent = lambda measure, days: F.coalesce(F.sum(F.when(ago.between(1, days), measure)), F.lit(0))
    orders = F.col("subscription_orders") + F.col("currency_orders")
    behaviour = (users.join(facts, "user_id").groupBy("user_id").agg(
        F.max((ago == -1) & (F.col("active_days") > 0)).alias("returned"),
        recent(F.col("active_days"), 1).alias("active_before"), recent(F.col("active_days"), 7).alias("active_week"),
        recent(F.col("active_days"), RECENT_DAYS).alias("active_month"), F.log1p(recent(F.col("messages"), 7)).alias("messages_week"),
        F.log1p(recent(F.col("messages"), RECENT_DAYS)).alias("messages_month"), F.log1p(recent(orders, RECENT_DAYS)).alias("orders_month")))
    visits = first_visits.groupBy("user_id").agg(F.min(F.struct("first_visit_date", "platform")).alias("visit"))
    known = F.coalesce(F.col("visit.first_visit_date") < F.col("assigned"), F.lit(False))
    out = users.join(behaviour, "user_id", "left").join(visits, "user_id", "left").select(
        "*", known.cast("int").alias("known"), F.when(known, F.log1p(F.datediff("assigned", "visit.first_visit_date"))).alias("age"),
        (known & (F.col("visit.platform") == "WEB")).cast("int").alias("web"))
    return out.select("user_id", "variation", F.coalesce("returned", F.lit(False)).alias("returned"),
                      *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in FEATURES])


def uplift_model(users: DataFrame, control: str, treatment: str, folds: int = FOLDS) -> DataFrame:
    """Per user: chance of return under each arm, and the predicted uplift; no rows if an arm has no users.

    ``users`` are rows of ``users_before_assignment``. An arm without users in the other folds scores 0.5.
    The model parameters, a few numbers per arm and fold, are the only thing that reaches the driver.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    dealt = users.withColumn("fold", F.pmod(F.xxhash64("user_id"), F.lit(folds)).cast("int"))
    data = (VectorAssembler(inputCols=FEATURES, outputCol="features")
            .transform(dealt.withColumn("label", F.col("returned").cast("double"))).cache())
    sizes = {(r.variation, r.fold): r["count"] for r in data.groupBy("variation", "fold").count().collect()}

    # Reweighted least squares take a handful of passes over the users, fewer than a gradient search.
    logistic = GeneralizedLinearRegression(family="binomial", maxIter=8, regParam=1e-3)

    def score(arm: str) -> Column:
        weights = []
        for fold in range(folds):
            if any(n for (own, other), n in sizes.items() if own == arm and other != fold):
                model = logistic.fit(data.filter((F.col("variation") == arm) & (F.col("fold") != fold)))
                weights.append([model.intercept, *map(float, model.coefficients)])
            else:
                weights.append([0.0] * (1 + len(FEATURES)))
        own = F.element_at(F.array(*[F.array(*map(F.lit, w)) for w in weights]), F.col("fold") + 1)
        return 1 / (1 + F.exp(-sum((own[i + 1] * F.col(f) for i, f in enumerate(FEATURES)), own[0])))

    arms = {own for own, _ in sizes}
    if not {control, treatment} <= arms:
        scored = dealt.filter("false").withColumns({"control_score": F.lit(0.0), "treatment_score": F.lit(0.0)})
    else:
        scored = dealt.withColumns({"control_score": score(control), "treatment_score": score(treatment)})
    data.unpersist()
    return scored.select("user_id", "variation", "returned", "control_score", "treatment_score",
                         (F.col("treatment_score") - F.col("control_score")).alias("predicted_uplift"))
