"""Typing, decoding and validation of raw events, and the data-quality reports built on them.

All of it is one narrow projection per row: no shuffle until a report groups its output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.config import SOURCE_FIELDS
from eventmart.functions.fields import (
    decode_policy_type,
    parse_event_timestamp,
    parse_number,
    present,
)
from eventmart.functions.rules import validation_issues

# Feeds, in arrival order: the staged extract, JSON Lines deliveries, the typed partner feed.
FEED_STAGED, FEED_DELIVERED, FEED_PARTNER = 0, 1, 2

# Columns of the internal validated frame, shared by every feed.
VALIDATED_COLUMNS = (
    "policy_id",
    "customer_id",
    "event_type",
    "event_timestamp",
    "event_timestamp_text",
    "product_type",
    "brand",
    "premium_amount",
    "coverage_amount",
    "age_of_insured",
    "region",
    "channel",
    "_source_file",
    "_source_line",
    "_extracted_at",
    "message_id",
    "received_at",
    "_feed",
    "validation_issues",
    "is_valid",
)

CLEAN_COLUMNS = (
    "policy_id",
    "customer_id",
    "event_type",
    "event_timestamp",
    "product_type",
    "brand",
    "premium_amount",
    "coverage_amount",
    "age_of_insured",
    "region",
    "channel",
    "_source_file",
    "_source_line",
)

QUARANTINE_COLUMNS = (
    "policy_id",
    "customer_id",
    "event_type",
    "event_timestamp",
    "event_timestamp_text",
    "product_type",
    "brand",
    "premium_amount",
    "coverage_amount",
    "age_of_insured",
    "region",
    "channel",
    "_source_file",
    "_source_line",
    "validation_issues",
    "is_valid",
)

# Sort order that defines arrival across feeds.
ARRIVAL_ORDER = ("_feed", "_source_file", "_source_line", "received_at", "message_id")


def arrival_key() -> Column:
    """Struct comparing rows by arrival (feed, then file and line, then partner receipt)."""
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def arrival_sort() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in ARRIVAL_ORDER]


def type_fields(staged: DataFrame) -> DataFrame:
    """Add the typed instant ``event_ts``, the three numbers as doubles and the decoded policy type.

    Text columns stay as received. The decoded struct is computed in its own projection so
    that the decoder runs once per row. The instant comes from a generator, as a filter on valid
    rows would otherwise read the text again for each rule that mentions it.
    """
    timed = staged.select("*", F.explode(F.array(parse_event_timestamp(F.col("event_timestamp")))).alias("event_ts"))
    step = timed.select(
        "*",
        parse_number(F.col("premium_amount")).alias("_premium"),
        parse_number(F.col("coverage_amount")).alias("_coverage"),
        parse_number(F.col("age_of_insured")).alias("_age"),
        decode_policy_type(F.col("policy_type")).alias("_decoded"),
    )
    return step.select(
        *[c for c in staged.columns if c not in ("premium_amount", "coverage_amount", "age_of_insured")],
        "event_ts",
        F.col("_premium").alias("premium_amount"),
        F.col("_coverage").alias("coverage_amount"),
        F.col("_age").alias("age_of_insured"),
        F.col("_decoded.product_type").alias("product_type"),
        F.col("_decoded.brand").alias("brand"),
    )


def with_validation(typed: DataFrame, ts_col: str = "event_ts") -> DataFrame:
    """Add ``validation_issues`` (ordered codes) and ``is_valid`` to typed rows."""
    issues = validation_issues(
        F.col("policy_id"),
        F.col("customer_id"),
        F.col("event_type"),
        F.col(ts_col),
        F.col("coverage_amount"),
    )
    step = typed.withColumn("validation_issues", issues)
    return step.withColumn("is_valid", F.size("validation_issues") == 0)


def validate_staged(staged: DataFrame, feed: int = FEED_STAGED) -> DataFrame:
    """Staged text rows to the internal validated frame (typed, decoded, with issues)."""
    typed = with_validation(type_fields(staged))
    return typed.select(
        "policy_id",
        "customer_id",
        "event_type",
        F.col("event_ts").alias("event_timestamp"),
        F.col("event_timestamp").alias("event_timestamp_text"),
        "product_type",
        "brand",
        "premium_amount",
        "coverage_amount",
        "age_of_insured",
        "region",
        (F.col("channel") if "channel" in staged.columns else F.lit(None).cast("string")).alias("channel"),
        "_source_file",
        F.col("_source_line").cast("long").alias("_source_line"),
        "_extracted_at",
        F.lit(None).cast("string").alias("message_id"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(feed).alias("_feed"),
        "validation_issues",
        "is_valid",
    )


def clean_rows(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("is_valid"))


def quarantined_rows(validated: DataFrame) -> DataFrame:
    return validated.filter(~F.col("is_valid"))


def clean_events(validated: DataFrame) -> DataFrame:
    """Rows that pass every rule, in the published clean-event shape."""
    return clean_rows(validated).select(*CLEAN_COLUMNS)


def quarantined_events(validated: DataFrame) -> DataFrame:
    """Rows failing at least one rule, with their reasons and the received timestamp text."""
    return quarantined_rows(validated).select(*QUARANTINE_COLUMNS)


# --- per-row views --------------------------------------------------------------------------


def typed_fields_view(staged: DataFrame) -> DataFrame:
    typed = type_fields(staged)
    return typed.select(
        "_source_file", "_source_line", "event_ts", "premium_amount", "coverage_amount", "age_of_insured"
    )


def decoded_policy_type_view(staged: DataFrame) -> DataFrame:
    decoded = staged.select(
        "_source_file", "_source_line", decode_policy_type(F.col("policy_type")).alias("d")
    )
    return decoded.select("_source_file", "_source_line", "d.product_type", "d.brand")


def validation_view(staged: DataFrame) -> DataFrame:
    return validate_staged(staged).select("_source_file", "_source_line", "validation_issues", "is_valid")


# --- reports --------------------------------------------------------------------------------


def run_counts(validated: DataFrame) -> DataFrame:
    """One row: raw, clean and quarantined counts of a validation run (0 when empty)."""
    return validated.agg(
        F.count(F.lit(1)).alias("raw_row_count"),
        F.count_if(F.col("is_valid")).alias("clean_row_count"),
        F.count_if(~F.col("is_valid")).alias("quarantine_row_count"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (
        "raw_row_count", "clean_row_count", "quarantine_row_count")])


def quarantine_counts_by_issue(validated: DataFrame) -> DataFrame:
    """Rows carrying each issue code, and their share of all rows, in one pass over the data."""
    everyone = "__all_rows__"
    exploded = validated.select(
        F.explode(F.concat(F.col("validation_issues"), F.array(F.lit(everyone)))).alias("issue")
    )
    counts = exploded.groupBy("issue").agg(F.count(F.lit(1)).alias("row_count"))
    # The grouped result has at most eight rows, so a global window over it is harmless.
    total = F.max(F.when(F.col("issue") == everyone, F.col("row_count"))).over(Window.partitionBy())
    return (
        counts.withColumn("share", F.col("row_count") / total)
        .filter(F.col("issue") != everyone)
        .select("issue", F.col("row_count").cast("long"), "share")
    )


def quarantine_rate_by_file(validated: DataFrame) -> DataFrame:
    return validated.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~F.col("is_valid")).alias("quarantined_rows"),
        F.min("_extracted_at").alias("extracted_at"),
    ).select(
        "_source_file",
        "raw_rows",
        "quarantined_rows",
        (F.col("quarantined_rows") / F.col("raw_rows")).alias("quarantine_rate"),
        "extracted_at",
    )


_REPORTED_FIELDS = ("event_timestamp", "premium_amount", "coverage_amount", "age_of_insured", "policy_type")


def unreadable_values_report(staged: DataFrame) -> DataFrame:
    """Per source field: values present, values present but unreadable, and their share."""
    step = staged.select(
        *_REPORTED_FIELDS, decode_policy_type(F.col("policy_type")).alias("_decoded")
    )
    unreadable = {
        "event_timestamp": parse_event_timestamp(F.col("event_timestamp")).isNull(),
        "premium_amount": parse_number(F.col("premium_amount")).isNull(),
        "coverage_amount": parse_number(F.col("coverage_amount")).isNull(),
        "age_of_insured": parse_number(F.col("age_of_insured")).isNull(),
        "policy_type": F.col("_decoded.product_type").isNull() & F.col("_decoded.brand").isNull(),
    }
    aggs = []
    for i, name in enumerate(_REPORTED_FIELDS):
        aggs.append(F.count_if(present(F.col(name))).alias(f"p{i}"))
        aggs.append(F.count_if(present(F.col(name)) & unreadable[name]).alias(f"u{i}"))
    wide = step.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            F.coalesce(F.col(f"p{i}"), F.lit(0)).cast("long").alias("present_rows"),
            F.coalesce(F.col(f"u{i}"), F.lit(0)).cast("long").alias("unreadable_rows"),
        )
        for i, name in enumerate(_REPORTED_FIELDS)
    ])
    out = wide.select(F.inline(rows))
    return out.withColumn(
        "unreadable_share",
        F.when(F.col("present_rows") > 0, F.col("unreadable_rows") / F.col("present_rows")),
    )


def undecodable_policy_types(staged: DataFrame) -> DataFrame:
    """Distinct non-empty policy_type texts that decode to neither product nor brand."""
    decoded = staged.select("policy_id", "policy_type", decode_policy_type(F.col("policy_type")).alias("d"))
    bad = decoded.filter(
        present(F.col("policy_type")) & F.col("d.product_type").isNull() & F.col("d.brand").isNull()
    )
    return bad.groupBy("policy_type").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("policy_id").alias("policies"),
    )


def duplicate_events(staged: DataFrame) -> DataFrame:
    """Groups of rows equal in all nine source fields (null equal to null), with their first copy."""
    first = F.min(F.struct("_source_file", "_source_line"))
    grouped = staged.groupBy(*SOURCE_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"),
        first.alias("first"),
        F.countDistinct("_source_file").alias("files"),
    )
    return grouped.filter(F.col("copies") > 1).select(
        F.col("first._source_file").alias("first_source_file"),
        F.col("first._source_line").alias("first_source_line"),
        "copies",
        "files",
        "policy_id",
        "event_type",
        F.col("event_timestamp").alias("event_timestamp"),
    )


def late_arriving_events(validated: DataFrame, lag_days: int = 7) -> DataFrame:
    """Clean events extracted more than ``lag_days`` days after their UTC event date."""
    extracted = parse_event_timestamp(F.col("_extracted_at"))
    rows = clean_rows(validated).select(
        "_source_file", "_source_line", "policy_id", "event_type", "event_timestamp",
        extracted.alias("extracted_at"),
    ).filter(F.col("extracted_at").isNotNull())
    lag = F.datediff(F.to_date("extracted_at"), F.to_date("event_timestamp")).cast("long")
    return rows.withColumn("lag_days", lag).filter(F.col("lag_days") > lag_days)

