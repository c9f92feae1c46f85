"""Learned and fitted models over the delivery and usage history.

* ``bounce_classifier`` trains a logistic regression (Spark ML, distributed) on
  features of each destination and its message, holds out a deterministic slice
  of destinations, and scores every destination.
* ``cancellation_risk`` learns the same way which customer plans were cancelled, from
  their terms and use, and scores the active ones.
* ``monthly_units_forecast`` fits a least-squares trend to each account's
  monthly accepted units with plain aggregates (n, sums of x, y, xy and x²), so
  one grouped pass fits every account, however many there are.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.functions.periods import AS_OF
from msgledger.functions.text import fold_address, mail_domain
from msgledger.operators.skew import join_per_key
from msgledger.plans.delivery import BOUNCED
from msgledger.plans.plan_reports import PLAN_STATUS_CATEGORY, normalize_catalog
from msgledger.plans.reporting import build_units_by_customer_month
from msgledger.session import checkpointed
from msgledger.sources.tables import Tables

HOLDOUT_BUCKETS = 5          # one destination in five is held out, by hash of its id
FEATURE_SPACE = 1 << 14
PENDING = "Pending"


def destination_features(destinations: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per destination with its label and model inputs.

    Message fan-out and the sender's volume are per-key counts (combined map-side)
    joined back with the heavy-key split, so neither the bulk message nor the bulk
    sender gathers in one task.  Both steps are written once, as each split reads its
    inputs several times.
    """
    fanout = destinations.groupBy("message_id").agg(F.count(F.lit(1)).alias("fanout"))
    msg = messages.select("message_id", "message_type", "date", "subject",
                          fold_address("sender_address").alias("sender"))
    # One row per message id found in destinations, weighted by its destinations.
    per_message = checkpointed(fanout.join(msg, "message_id", "left"))
    per_sender = (per_message.groupBy("sender")
                  .agg(F.sum("fanout").alias("sender_destinations"),
                       F.count("message_type").alias("sender_messages")))
    # A bulk message or a bulk sender is attached by broadcast, the rest by shuffle.
    with_message = checkpointed(join_per_key(
        destinations.select("destination_id", "message_id", "recipient_address", "status"),
        per_message, "message_id", "fanout", how="left"))
    return (join_per_key(with_message, per_sender, "sender", "sender_destinations", how="left")
            .select(
                "destination_id", "message_id",
                # A pending destination has no outcome yet: it is scored, never learned from.
                F.when(F.col("status") != PENDING, F.col("status").isin(*BOUNCED).cast("double")).alias("label"),
                F.coalesce("message_type", F.lit("none")).alias("message_type"),
                F.coalesce(mail_domain("recipient_address"), F.lit("none")).alias("domain"),
                F.coalesce(mail_domain("sender"), F.lit("none")).alias("sender_domain"),
                F.coalesce(F.hour("date").cast("string"), F.lit("none")).alias("hour"),
                F.log1p(F.coalesce("fanout", F.lit(0))).alias("log_fanout"),
                F.log1p(F.coalesce("sender_messages", F.lit(0))).alias("log_sender_messages"),
                F.log1p(F.coalesce(F.length("subject"), F.lit(0))).alias("log_subject_length"),
                (F.abs(F.xxhash64("destination_id")) % HOLDOUT_BUCKETS == 0).alias("held_out")))


def hashed_classifier(categories: list[str], numbers: list[str]) -> Pipeline:
    """Logistic regression on hashed categories and plain numbers."""
    hasher = FeatureHasher(inputCols=categories + numbers, categoricalCols=categories,
                           outputCol="features", numFeatures=FEATURE_SPACE)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30,
                               regParam=0.01, probabilityCol="probability")
    return Pipeline(stages=[hasher, model])


def train_and_score(features: DataFrame) -> DataFrame:
    """Fit on the training slice; score every row with its bounce probability.

    The features are written once to the checkpoint folder: fitting and scoring
    both read them, and neither repeats the joins that built them.
    """
    features = checkpointed(features)
    classifier = hashed_classifier(["message_type", "domain", "sender_domain", "hour"],
                                   ["log_fanout", "log_sender_messages", "log_subject_length"])
    fitted = classifier.fit(features.where(~F.col("held_out") & F.col("label").isNotNull()))
    scored = fitted.transform(features)
    return scored.select("destination_id", "message_id", "label", "held_out",
                         vector_to_array(F.col("probability"))[1].alias("bounce_probability"))


def bounce_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each destination bounces or fails, learned from delivery history."""
    t = Tables(spark, root)
    return train_and_score(destination_features(t.destinations, t.messages))


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the held-out slice (rank statistic, distributed)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    held = scored.where("held_out and label is not null").withColumn("raw", F.col("bounce_probability"))
    return BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label",
                                         metricName="areaUnderROC").evaluate(held)


def plan_features(plans: DataFrame, instances: DataFrame, usage: DataFrame, catalog: DataFrame,
                  lookups: DataFrame) -> DataFrame:
    """Active and cancelled customer plans with their terms and use; the label says cancelled.

    Dates, flags and notes are left out: cancelling a plan changes them, so they would give
    the outcome away.
    """
    status = (lookups.where((F.col("category") == PLAN_STATUS_CATEGORY) & F.lower("value").isin("active", "cancelled"))
              .select(F.col("lookup_id").alias("status_lookup_id"), F.lower("value").alias("status")))
    terms = normalize_catalog(catalog).select("plan_id", "range_key", "renewal_key").join(
        catalog.select("plan_id", "included_units"), "plan_id")
    # Periods shrink to one row per instance before they meet their plan.
    per_instance = usage.where(~F.coalesce("is_deleted", F.lit(False))).groupBy("customer_plan_instance_id").agg(
        F.count(F.lit(1)).alias("periods"), F.sum(F.coalesce("units_sent", F.lit(0))).alias("units"))
    per_plan = (instances.join(per_instance, "customer_plan_instance_id").groupBy("customer_plan_id")
                .agg(F.sum("periods").alias("periods"), F.sum("units").alias("units")))
    included = F.coalesce("included_units", F.lit(0))
    return (plans.select("customer_plan_id", "customer_id", "plan_id", "status_lookup_id", "allowed_renewals")
            .join(status, "status_lookup_id").join(terms, "plan_id", "left").join(per_plan, "customer_plan_id", "left")
            .select("customer_plan_id", "customer_id", (F.col("status") == "cancelled").cast("double").alias("label"),
                    F.coalesce(F.col("plan_id").cast("string"), F.lit("none")).alias("plan"),
                    F.coalesce("range_key", F.lit("none")).alias("range"),
                    F.coalesce("renewal_key", F.lit("none")).alias("renewal"),
                    F.coalesce(F.col("allowed_renewals").cast("string"), F.lit("none")).alias("cap"),
                    F.log1p(F.coalesce("periods", F.lit(0))).alias("log_periods"),
                    F.log1p(F.greatest(F.coalesce(F.col("units") / F.col("periods"), F.lit(0)), F.lit(0))).alias("log_units"),
                    F.log1p(F.greatest(included, F.lit(0))).alias("log_included"),
                    (F.abs(F.xxhash64("customer_plan_id")) % HOLDOUT_BUCKETS == 0).alias("held_out")))


def score_cancellations(features: DataFrame) -> DataFrame:
    """Fit on the training slice and give every plan its probability of being cancelled."""
    features = checkpointed(features)
    classifier = hashed_classifier(["plan", "range", "renewal", "cap"], ["log_periods", "log_units", "log_included"])
    fitted = classifier.fit(features.where(~F.col("held_out")))
    return fitted.transform(features).select(
        "customer_plan_id", "customer_id", "label", "held_out",
        vector_to_array(F.col("probability"))[1].alias("cancellation_probability"))


def cancellation_risk(spark: SparkSession, root: str) -> DataFrame:
    """How likely each active customer plan is to be cancelled, judged by what became of others like it."""
    t = Tables(spark, root)
    scored = score_cancellations(plan_features(t.customer_plans, t.plan_instances, t.plan_usage, t.plan_catalog, t.lookups))
    return scored.where("label = 0").drop("label")


def fit_trends(history: DataFrame) -> DataFrame:
    """Least-squares line per account through (month index, units); forecast the next month.

    ``history`` has customer_id, year, month and units, one row per month with
    accepted usage.  Months between an account's first month and the last month
    of the whole history count as zero when missing.
    """
    indexed = history.withColumn("m", F.col("year") * 12 + F.col("month") - 1)
    last = indexed.agg(F.max("m")).scalar()
    spans = (indexed.groupBy("customer_id").agg(F.min("m").alias("first_m"))
             .withColumn("last_m", last))
    months = spans.select("customer_id", "last_m",
                          F.explode(F.sequence("first_m", "last_m")).alias("m"))
    filled = (months.join(indexed.select("customer_id", "m", "units"), ["customer_id", "m"], "left")
              .withColumn("y", F.coalesce("units", F.lit(0)).cast("double"))
              .withColumn("x", (F.col("m") - F.col("last_m")).cast("double")))
    sums = filled.groupBy("customer_id", "last_m").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.max_by("y", "x").alias("last_units"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom) \
        .otherwise(F.lit(0.0))
    fitted = sums.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    next_m = F.col("last_m") + 1
    return fitted.select(
        "customer_id",
        (F.floor(next_m / 12)).cast("int").alias("forecast_year"),
        (next_m % 12 + 1).cast("int").alias("forecast_month"),
        F.greatest(F.col("intercept") + F.col("slope"), F.lit(0.0)).alias("forecast_units"),
        F.col("slope").alias("trend_per_month"),
        F.col("n").alias("history_months"),
        F.col("last_units"))


def complete_months(history: DataFrame, as_of: datetime) -> DataFrame:
    """The months that had ended by ``as_of``; a month under way would bend every trend."""
    return history.where(F.col("year") * 12 + F.col("month") < as_of.year * 12 + as_of.month)


def monthly_units_forecast(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """Accepted units per account in the month after the last complete one, from a linear trend."""
    t = Tables(spark, root)
    history = build_units_by_customer_month(t.accounts, t.portal_users, t.messages,
                                            t.message_usages)
    return fit_trends(complete_months(history, as_of))
