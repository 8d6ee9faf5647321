"""Reports on versions of a policy and on its cover: history, claim frequency, customer value, claims growth.

All of them look back along a policy's events. None gathers a policy in one task: events are numbered once
in order of policy and time, and :mod:`eventmart.operators.carry` brings the latest value forward.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.config import ACTIVATING_EVENTS, LIFECYCLE_EVENTS, SOURCE_FIELDS
from eventmart.functions.fields import parse_event_timestamp
from eventmart.operators.carry import BLOCK_ROWS, with_latest_before
from eventmart.operators.keys import with_dense_key
from eventmart.operators.pick import first_non_null
from eventmart.plans.quality import clean_rows, validate_staged
from eventmart.session import materialize

ATTRIBUTES = ("customer_id", "product_type", "brand", "region")


def _numbered(events: DataFrame, *within_instant: Column) -> DataFrame:
    """Events with ``seq``, 1..N by policy, time and arrival."""
    order = [F.col("policy_id").asc(), F.col("event_timestamp").asc(), *within_instant, F.col("event_sk").asc()]
    return materialize(with_dense_key(events, order, "seq"), "policy-order")


def policy_attribute_history(events: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every version of a policy's customer, product type, brand and region, with effective dates.

    An event without an attribute leaves it as it was. A version starts with the policy's first event and
    with every event that changes one of the four, and is valid to the start of the next one.
    """
    rows = _numbered(events.select("policy_id", "event_timestamp", "event_sk", *ATTRIBUTES, F.lit(True).alias("seen")))
    rows = with_latest_before(rows, "policy_id", "seq", [*ATTRIBUTES, "seen"], block_rows)
    changed = F.col("latest_seen").isNull()
    for name in ATTRIBUTES:
        changed |= F.col(name).isNotNull() & ~F.col(name).eqNullSafe(F.col(f"latest_{name}"))
    starts = rows.filter(changed).select(
        "policy_id", "seq", F.col("event_timestamp").alias("valid_from"),
        *[F.coalesce(name, f"latest_{name}").alias(name) for name in ATTRIBUTES],
    )
    versions = materialize(with_dense_key(starts, [F.col("seq").asc()], "place"), "policy-versions")
    first = versions.groupBy("policy_id").agg(F.min("place").alias("first_place"))
    following = versions.select(
        (F.col("place") - 1).alias("place"), F.col("policy_id").alias("next_policy"), F.col("valid_from").alias("next_from")
    )
    return versions.join(first, "policy_id").join(following, "place", "left").select(
        "policy_id", (F.col("place") - F.col("first_place") + 1).alias("version_no"), *ATTRIBUTES, "valid_from",
        F.when(F.col("next_policy") == F.col("policy_id"), F.col("next_from")).alias("valid_to"),
    )


def claim_frequency_by_product(
    events: DataFrame, spells: DataFrame, year: int = 2024, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Claims per policy-year of cover in a calendar year (UTC), by the policy's first known product type.

    ``spells`` are the periods of cover as :func:`eventmart.plans.history.active_spells` gives them. A claim
    is covered if the policy's latest lifecycle event up to its instant left the policy active.
    """
    start, end = (F.lit(f"{y}-01-01 00:00:00+00:00").cast("timestamp") for y in (year, year + 1))
    seconds = (dt.date(year + 1, 1, 1) - dt.date(year, 1, 1)).days * 86_400
    products = events.groupBy("policy_id").agg(first_non_null("product_type", F.col("event_sk")))

    lifecycle = F.col("event_type").isin(*LIFECYCLE_EVENTS)
    rows = _numbered(
        events.select("policy_id", "event_timestamp", "event_sk", "event_type", F.when(lifecycle, F.col("event_type")).alias("turn")),
        F.col("turn").isNull().asc(),  # at one instant, claims follow what changes the cover
    )
    covered = with_latest_before(rows, "policy_id", "seq", ["turn"], block_rows).filter(
        (F.col("event_type") == "claim") & F.col("latest_turn").isin(*ACTIVATING_EVENTS)
        & (F.col("event_timestamp") >= start) & (F.col("event_timestamp") < end)
    )
    claims = covered.groupBy("policy_id").agg(F.count("*").alias("claims"))

    def exact(instant: Column) -> Column:
        return F.unix_micros(instant) / 1_000_000

    inside = spells.select(
        "policy_id", F.greatest("started_at", start).alias("low"), F.least(F.coalesce("ended_at", end), end).alias("high")
    ).filter("low < high")
    exposure = inside.groupBy("policy_id").agg(F.sum(exact(F.col("high")) - exact(F.col("low"))).alias("seconds"))
    return exposure.join(products, "policy_id").join(claims, "policy_id", "left").groupBy("product_type").agg(
        F.count("*").alias("covered_policies"), (F.sum("seconds") / seconds).alias("exposure_years"),
        F.coalesce(F.sum("claims"), F.lit(0)).cast("long").alias("claims"),
    ).withColumn("claims_per_policy_year", F.col("claims") / F.col("exposure_years"))


def customer_lifetime_value(events: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Premium income and periods of cover of every customer, ended and open ones alike.

    Each purchase and renewal counts for the customer it names, so that a transferred policy's income is
    split. A period of cover starts with the first of them, or the first after a cancellation, and is
    open if no cancellation follows.
    """
    activating = F.col("event_type").isin(*ACTIVATING_EVENTS)
    income = events.groupBy("customer_id").agg(
        F.coalesce(F.sum(F.when(activating, F.col("premium_amount"))), F.lit(0.0)).alias("premium_income")
    )
    rows = _numbered(events.filter(F.col("event_type").isin(*LIFECYCLE_EVENTS)).select(
        "policy_id", "customer_id", "event_timestamp", "event_sk", "event_type"
    ))
    rows = with_latest_before(rows, "policy_id", "seq", ["event_type"], block_rows)
    starts = activating & ~F.coalesce(F.col("latest_event_type").isin(*ACTIVATING_EVENTS), F.lit(False))
    rows = materialize(rows.withColumn("spell", F.when(starts, F.col("seq"))), "spell-starts")

    still_open = rows.groupBy("policy_id").agg(F.max_by("event_type", "seq").alias("last"), F.max("spell").alias("spell"))
    still_open = still_open.filter(F.col("last").isin(*ACTIVATING_EVENTS)).select("spell", F.lit(1).alias("is_open"))
    named = with_latest_before(rows.drop("latest_event_type"), "policy_id", "seq", ["spell"], block_rows).filter(activating)
    named = named.select("customer_id", F.coalesce("spell", "latest_spell").alias("spell")).distinct()
    held = named.join(still_open, "spell", "left").groupBy("customer_id").agg(
        F.count("*").alias("spells"), F.count("is_open").alias("open_spells")
    )
    return income.join(held, "customer_id", "left").na.fill(0, ["spells", "open_spells"]).select(
        "customer_id", "premium_income", "spells", "open_spells"
    )


def claims_development(staged: DataFrame) -> DataFrame:
    """Per month of occurrence, how many claims were reported up to each later month, without gaps.

    Copies of one claim, equal in all source fields, count once, at their earliest extraction. Months run
    up to that of the latest extraction of any event. Claims without a readable extraction time are left out.
    """
    def month(instant: str) -> Column:
        return F.trunc(F.to_date(instant), "month")

    timed = staged.withColumn("_extracted_at", parse_event_timestamp(F.col("_extracted_at")))
    last = timed.agg(month(F.max("_extracted_at"))).first()[0]
    single = timed.filter((F.col("event_type") == "claim") & F.col("_extracted_at").isNotNull()).groupBy(*SOURCE_FIELDS).agg(
        F.min("_extracted_at").alias("_extracted_at"), F.min("_source_file").alias("_source_file"), F.min("_source_line").alias("_source_line")
    )
    counts = clean_rows(validate_staged(single)).groupBy(
        month("event_timestamp").alias("occurred_month"),
        F.greatest(F.months_between(month("_extracted_at"), month("event_timestamp")), F.lit(0)).cast("long").alias("development_month"),
    ).agg(F.count("*").alias("n"))
    counts = materialize(counts, "claim-months")

    # From here on there is a row for each pair of months, so the grid and its windows are small.
    reach = F.greatest(F.months_between(F.lit(last), "occurred_month"), F.lit(0)).cast("long")
    grid = counts.select("occurred_month").distinct().select(
        "occurred_month", F.explode(F.sequence(F.lit(0).cast("long"), reach)).alias("development_month")
    )
    running = Window.partitionBy("occurred_month").orderBy("development_month")
    return grid.join(counts, ["occurred_month", "development_month"], "left").na.fill(0, ["n"]).select(
        "occurred_month", "development_month", F.col("n").alias("new_claims"), F.sum("n").over(running).alias("reported_claims")
    )
