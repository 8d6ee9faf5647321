"""The partner feed: events pushed already typed, one row per received message copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.fields import decode_policy_type_struct
from eventmart.functions.rules import validation_issues
from eventmart.plans.quality import FEED_PARTNER, VALIDATED_COLUMNS

PARTNER_CONTENT = (
    "message_id",
    "policy_id",
    "customer_id",
    "event_type",
    "event_timestamp",
    "policy_type",
    "premium_amount",
    "coverage_amount",
    "age_of_insured",
    "channel",
)


# Expected result of partner_duplicate_messages, stated in SQL over the raw partner table.
PARTNER_DUPLICATE_MESSAGES_SQL = """
SELECT message_id,
       COUNT(*) AS copies,
       COUNT(DISTINCT struct_pack(message_id, policy_id, customer_id, event_type, event_timestamp,
                                  policy_type, premium_amount, coverage_amount, age_of_insured,
                                  channel)) AS versions,
       MIN(received_at) AS first_received_at,
       MAX(received_at) AS last_received_at
FROM policy_event_objects
GROUP BY message_id
HAVING COUNT(*) >= 2
"""


def partner_duplicate_messages(partner: DataFrame) -> DataFrame:
    """Messages received more than once, and how many different contents their copies carry.

    Content compares every column except ``received_at``; Spark's grouping treats nulls as equal
    and NaN as equal to NaN.
    """
    per_message = partner.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*PARTNER_CONTENT)).alias("versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return per_message.filter(F.col("copies") >= 2)


def partner_events_deduplicated(partner: DataFrame) -> DataFrame:
    """One row per message: the first received copy, plus the message's copy count."""
    kept = ("policy_id", "customer_id", "event_type", "event_timestamp", "premium_amount", "received_at")
    per_message = partner.groupBy("message_id").agg(
        F.min_by(F.struct(*kept), F.col("received_at")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return per_message.select("message_id", *[F.col(f"first.{c}").alias(c) for c in kept], "copies")


def validate_partner(partner: DataFrame) -> DataFrame:
    """Partner rows in the internal validated shape, checked by the same rules as text feeds.

    Typed values are kept: a NaN premium becomes null, coverage and age become doubles, the
    struct's 'null'/'None' strings become null, and there is no region.
    """
    decoded = partner.select(
        "*",
        decode_policy_type_struct(F.col("policy_type")).alias("_decoded"),
    )
    premium = F.col("premium_amount").cast("double")
    typed = decoded.select(
        F.col("policy_id"),
        F.col("customer_id"),
        F.col("event_type"),
        F.col("event_timestamp").cast("timestamp").alias("event_timestamp"),
        F.lit(None).cast("string").alias("event_timestamp_text"),
        F.col("_decoded.product_type").alias("product_type"),
        F.col("_decoded.brand").alias("brand"),
        F.when(~F.isnan(premium), premium).alias("premium_amount"),
        F.col("coverage_amount").cast("double").alias("coverage_amount"),
        F.col("age_of_insured").cast("double").alias("age_of_insured"),
        F.lit(None).cast("string").alias("region"),
        F.col("channel"),
        F.lit(None).cast("string").alias("_source_file"),
        F.lit(None).cast("long").alias("_source_line"),
        F.lit(None).cast("string").alias("_extracted_at"),
        F.col("message_id"),
        F.col("received_at").cast("timestamp").alias("received_at"),
        F.lit(FEED_PARTNER).alias("_feed"),
    )
    issues = validation_issues(
        F.col("policy_id"), F.col("customer_id"), F.col("event_type"),
        F.col("event_timestamp"), F.col("coverage_amount"),
    )
    checked = typed.withColumn("validation_issues", issues)
    return checked.withColumn("is_valid", F.size("validation_issues") == 0).select(*VALIDATED_COLUMNS)
