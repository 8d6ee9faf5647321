"""Cancellation propensity: score active policies by their risk of cancelling next quarter.

Training examples are the policies active at a cutoff one horizon before the data ends; the
label says whether a cancellation followed within the horizon. Features describe each
policy's history up to the cutoff only. The fitted logistic regression then scores the
policies active at the end of the data, with features computed the same way.

Features are per-policy aggregates (combined map-side, so a fleet policy costs one partial
row per task) and the model is Spark ML's distributed logistic regression. What several steps
read is written once: the history, its reactivations and the training examples.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.plans.history import count_by_policy, reactivations, status_as_of
from eventmart.session import materialize

FEATURES = (
    "tenure_days",
    "days_since_last_event",
    "renewals",
    "claims",
    "cancellations",
    "reactivations",
    "last_premium",
    "coverage_amount",
    "age_of_insured",
)


# Columns of the fact that the features and labels are made of.
_HISTORY = (
    "event_sk", "policy_id", "event_type", "event_timestamp", "premium_amount", "coverage_amount", "age_of_insured",
)


def _features(fact: DataFrame, reactivated: DataFrame, as_of: Column) -> DataFrame:
    """Per-policy history features from events, and of them the ``reactivated`` ones, strictly before ``as_of``."""
    past = fact.filter(F.col("event_timestamp") < as_of)
    again = count_by_policy(reactivated.filter(F.col("event_timestamp") < as_of))
    order = F.struct("event_timestamp", "event_sk")
    priced = F.when(F.col("premium_amount").isNotNull(), order)

    def days(ts: str) -> Column:
        return F.datediff(F.to_date(as_of), F.to_date(ts)).cast("double")

    agg = past.groupBy("policy_id").agg(
        F.min("event_timestamp").alias("first_at"),
        F.max("event_timestamp").alias("last_at"),
        F.count_if(F.col("event_type") == "renewal").cast("double").alias("renewals"),
        F.count_if(F.col("event_type") == "claim").cast("double").alias("claims"),
        F.count_if(F.col("event_type") == "cancellation").cast("double").alias("cancellations"),
        F.max_by("premium_amount", priced).alias("last_premium"),
        F.max_by("coverage_amount", order).alias("coverage_amount"),
        F.max_by("age_of_insured", order).alias("age_of_insured"),
    )
    return agg.join(again, "policy_id", "left").select(
        "policy_id",
        days("first_at").alias("tenure_days"),
        days("last_at").alias("days_since_last_event"),
        "renewals",
        "claims",
        "cancellations",
        F.coalesce("reactivations", F.lit(0)).cast("double").alias("reactivations"),
        F.coalesce("last_premium", F.lit(0.0)).alias("last_premium"),
        F.coalesce("coverage_amount", F.lit(0.0)).alias("coverage_amount"),
        F.coalesce("age_of_insured", F.lit(0.0)).alias("age_of_insured"),
    )


def _active_at(fact: DataFrame, as_of: Column) -> DataFrame:
    return status_as_of(fact, as_of).filter(F.col("status") == "active").select("policy_id")


_OUTPUT = "policy_id string, scored_at timestamp, cancellation_probability double"


def cancellation_propensity(fact: DataFrame, horizon_days: int = 91) -> DataFrame:
    """Active policies at the end of the data with their modelled cancellation probability."""
    spark = fact.sparkSession
    fact = materialize(fact.select(*_HISTORY), "policy-history")
    end_us = fact.agg(F.unix_micros(F.max("event_timestamp"))).first()[0]
    if end_us is None:
        return spark.createDataFrame([], _OUTPUT)
    horizon_us = horizon_days * 86_400 * 1_000_000
    now = F.timestamp_micros(F.lit(end_us))
    cutoff = F.timestamp_micros(F.lit(end_us - horizon_us))
    reactivated = materialize(reactivations(fact), "reactivations")

    # Label: a cancellation in [cutoff, cutoff + horizon).
    cancelled = (
        fact.filter(
            (F.col("event_type") == "cancellation")
            & (F.col("event_timestamp") >= cutoff)
            & (F.col("event_timestamp") < now)
        )
        .select("policy_id")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    training = materialize(
        _active_at(fact, cutoff)
        .join(_features(fact, reactivated, cutoff), "policy_id")
        .join(cancelled, "policy_id", "left")
        .na.fill(0.0, ["label"]),
        "training-examples",
    )
    after_end = F.timestamp_micros(F.lit(end_us + 1))
    labels = training.agg(F.count_distinct("label").alias("kinds"), F.avg("label").alias("rate")).first()
    if labels["kinds"] < 2:  # nothing to tell apart: every policy has the observed rate
        return _active_at(fact, after_end).select(
            "policy_id", now.alias("scored_at"), F.lit(labels["rate"] or 0.0).alias("cancellation_probability")
        )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.01, labelCol="label"),
        ]
    )
    fitted = pipeline.fit(training)

    current = _active_at(fact, after_end).join(_features(fact, reactivated, after_end), "policy_id")
    return fitted.transform(current).select(
        "policy_id",
        now.alias("scored_at"),
        vector_to_array("probability")[1].alias("cancellation_probability"),
    )
