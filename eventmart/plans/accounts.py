"""Figures for accounts, audit and reinsurance: earned premium, restated month ends, retention, peak sums insured.

Each is a quantity that changes at some events and holds in between. The changes are found per event or per
policy and month, added up by month and group, and only these few rows are spread over a gap-free calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.config import ACTIVATING_EVENTS, LIFECYCLE_EVENTS
from eventmart.functions.fields import parse_event_timestamp
from eventmart.operators.carry import BLOCK_ROWS, with_latest_before, with_running_total
from eventmart.operators.keys import with_dense_key
from eventmart.operators.pick import first_non_null
from eventmart.plans.quality import arrival_key
from eventmart.session import materialize

_DAY = 86_400_000_000
# Sums insured are added as decimals, so that cover which comes and goes leaves no rounding behind.
_AMOUNT = "decimal(28,4)"


def _month(instant: Column | str) -> Column:
    return F.trunc(F.to_date(instant), "month")


def _next_month(month: Column | str) -> Column:
    return F.add_months(month, 1)


def _months(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last, F.expr("interval 1 month")))


def _calendar(events: DataFrame) -> tuple[Column, Column]:
    """The months of the earliest and the latest event."""
    bounds = events.agg(_month(F.min("event_timestamp")), _month(F.max("event_timestamp"))).first()
    return tuple(F.lit(month).cast("date") for month in bounds)


def _active(event_type: str = "event_type") -> Column:
    return F.col(event_type).isin(*ACTIVATING_EVENTS)


def earned_premium_by_month(events: DataFrame, term_days: int = 365, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Written, earned and unearned premium by month and the event's own product type.

    A purchase's or renewal's premium is earned evenly over ``term_days``. The policy's next cancellation
    earns what is left at once. Product types without any premium have no rows; the others have one for every
    month between the first and the last event.
    """
    first, last = _calendar(events)
    lifecycle = events.filter(F.col("event_type").isin(*LIFECYCLE_EVENTS)).select(
        "policy_id", "event_timestamp", "event_sk", "product_type",
        F.when(_active(), F.col("premium_amount")).alias("premium"),
        F.when(~_active(), F.unix_micros("event_timestamp")).alias("cancelled"),
    )
    # Numbered backwards in time, the latest cancellation before an event is the next one after it.
    backwards = [F.col("policy_id").asc(), F.col("event_timestamp").desc(), F.col("event_sk").desc()]
    rows = materialize(with_dense_key(lifecycle, backwards, "seq"), "premium-order")
    written = with_latest_before(rows, "policy_id", "seq", ["cancelled"], block_rows).filter(F.col("premium").isNotNull())

    start, term = F.unix_micros("event_timestamp"), term_days * _DAY
    end = F.least(start + term, "latest_cancelled")
    last_month = F.least(_month(F.timestamp_micros(end)), last)
    spread = written.select(
        "product_type", "premium", start.alias("start"), F.col("latest_cancelled").alias("cancelled"),
        _month("event_timestamp").alias("written_month"), _months(_month("event_timestamp"), last_month).alias("month"),
    )

    def earned_before(month: Column) -> Column:
        instant = F.unix_micros(month.cast("timestamp"))
        share = F.least(F.greatest((instant - F.col("start")) / term, F.lit(0.0)), F.lit(1.0))
        return F.col("premium") * F.when(F.col("cancelled") < instant, 1.0).otherwise(share)

    by_end = earned_before(_next_month("month"))
    parts = spread.groupBy("month", "product_type").agg(
        F.sum(F.when(F.col("month") == F.col("written_month"), F.col("premium")).otherwise(0.0)).alias("written_premium"),
        F.sum(by_end - earned_before(F.col("month"))).alias("earned_premium"),
        F.sum(F.col("premium") - by_end).alias("unearned_premium"),
    )
    parts = materialize(parts, "premium-months")
    nothing = F.lit(0.0)
    empty = parts.select("product_type").distinct().select(
        _months(first, last).alias("month"), "product_type", nothing, nothing, nothing
    )
    amounts = ("written_premium", "earned_premium", "unearned_premium")
    return parts.union(empty).groupBy("month", "product_type").agg(*[F.sum(c).alias(c) for c in amounts])


def restated_month_ends(clean: DataFrame, delay_days: int = 7) -> DataFrame:
    """Active policies at each month's end as first reported and as known today, and how many policies differ.

    A report is made ``delay_days`` after the month's end from the events extracted by then. An event without
    a readable extraction time counts as known from the start.
    """
    first, last = _calendar(clean)
    happened = _month("event_timestamp")
    reported_in = _month(parse_event_timestamp(F.col("_extracted_at")) - F.expr(f"interval {delay_days} days"))
    state = F.struct("event_timestamp", arrival_key().alias("arrival"), _active().alias("active"))
    nothing = F.when(F.lit(False), state)
    # An event counts from the month in which it happened on, and in reports from when it was known, too.
    told = clean.filter(F.col("event_type").isin(*LIFECYCLE_EVENTS)).select("policy_id", F.explode(F.array(
        F.struct(happened.alias("month"), state.alias("restated"), nothing.alias("reported")),
        F.struct(F.greatest(happened, reported_in).alias("month"), nothing.alias("restated"), state.alias("reported")),
    )).alias("told")).select("policy_id", "told.*")
    monthly = told.groupBy("policy_id", "month").agg(F.max("restated").alias("restated"), F.max("reported").alias("reported"))

    # A policy has one row a month at most from here on, however many events it has.
    so_far = Window.partitionBy("policy_id").orderBy("month")
    known = monthly.select("policy_id", "month", *[
        F.max(c).over(so_far.rowsBetween(Window.unboundedPreceding, 0)).getField("active").alias(c) for c in ("restated", "reported")
    ])
    figures = {
        "reported_active": F.coalesce("reported", F.lit(False)),
        "restated_active": F.coalesce("restated", F.lit(False)),
        "changed_policies": ~F.col("reported").eqNullSafe(F.col("restated")),
    }
    counted = known.select("policy_id", "month", *[value.cast("long").alias(name) for name, value in figures.items()])
    steps = counted.select("month", *[(F.col(c) - F.lag(c, 1, 0).over(so_far)).alias(c) for c in figures])
    return _accumulate(steps, clean.sparkSession, first, last, list(figures))


def _accumulate(steps: DataFrame, spark, first: Column, last: Column, columns: list[str]) -> DataFrame:
    """Running sums of monthly changes for every month from ``first`` to ``last``."""
    changes = steps.groupBy("month").agg(*[F.sum(c).alias(c) for c in columns])
    calendar = spark.range(1).select(_months(first, last).alias("month"))
    # One row for each month of the calendar.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(changes, "month", "left").na.fill(0, columns).select(
        "month", *[F.sum(c).over(running).alias(c) for c in columns]
    )


def policy_retention_by_cohort(clean: DataFrame) -> DataFrame:
    """Of the policies first bought in a month, how many are active at the end of that and each later month.

    Policies never purchased are left out. A cancelled policy that is renewed counts again.
    """
    _, last = _calendar(clean)
    lifecycle = clean.filter(F.col("event_type").isin(*LIFECYCLE_EVENTS))
    monthly = lifecycle.groupBy("policy_id", _month("event_timestamp").alias("month")).agg(
        F.max_by(_active().cast("long"), F.struct("event_timestamp", arrival_key())).alias("active"),
        F.min(F.when(F.col("event_type") == "purchase", F.col("event_timestamp"))).alias("bought"),
    )
    policy = Window.partitionBy("policy_id")
    steps = monthly.select(
        _month(F.min("bought").over(policy)).alias("cohort_month"), "month",
        (F.col("active") - F.lag("active", 1, 0).over(policy.orderBy("month"))).alias("change"),
        (F.row_number().over(policy.orderBy("month")) == 1).cast("long").alias("policies"),
    ).filter(F.col("cohort_month").isNotNull())
    # What happened before the purchase belongs to the state in its month.
    changes = materialize(steps.groupBy("cohort_month", F.greatest("month", "cohort_month").alias("month")).agg(
        F.sum("change").alias("change"), F.sum("policies").alias("policies")
    ), "cohort-months")
    sizes = changes.groupBy("cohort_month").agg(F.sum("policies").alias("policies"))
    grid = sizes.select("cohort_month", "policies", _months(F.col("cohort_month"), last).alias("month"))
    running = Window.partitionBy("cohort_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(changes.drop("policies"), ["cohort_month", "month"], "left").na.fill(0, ["change"]).select(
        "cohort_month", F.months_between("month", "cohort_month").cast("long").alias("months_since"), "policies",
        F.sum("change").over(running).alias("active_policies"),
    ).withColumn("retention", F.col("active_policies") / F.col("policies"))


def peak_sum_insured_by_region(events: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The highest total sum insured in force at one time, by the policy's first known region and month.

    While a policy is active, its sum insured is the latest coverage amount of at least 0 that a purchase or
    renewal gave since it last became active, or 0. Amounts count to four decimals; those of 10^24 and more
    are ignored. All events of one instant count together. Of equal peaks the first is reported.
    """
    first, last = _calendar(events)
    amount = F.when(F.col("coverage_amount") >= 0, F.col("coverage_amount").try_cast(_AMOUNT))
    lifecycle = events.filter(F.col("event_type").isin(*LIFECYCLE_EVENTS)).select(
        "policy_id", "event_timestamp", "event_sk", _active().cast("long").alias("active"),
        # A cancellation sets the sum to nothing, also for what follows.
        F.when(_active(), amount).otherwise(F.lit(0).cast(_AMOUNT)).alias("insured"),
    )
    in_order = [F.col("policy_id").asc(), F.col("event_timestamp").asc(), F.col("event_sk").asc()]
    rows = materialize(with_dense_key(lifecycle, in_order, "seq"), "cover-order")
    rows = with_latest_before(rows, "policy_id", "seq", ["active", "insured"], block_rows)
    held = F.coalesce("latest_insured", F.lit(0).cast(_AMOUNT))
    steps = rows.select(
        "policy_id", "event_timestamp", (F.coalesce("insured", held) - held).cast(_AMOUNT).alias("insured"),
        (F.col("active") - F.coalesce("latest_active", F.lit(0))).alias("policies"),
    )
    regions = materialize(events.groupBy("policy_id").agg(first_non_null("region", F.col("event_sk"))), "policy-regions")
    # Every month starts with a row of its own, which holds what earlier months leave in force.
    starts = regions.select("region").distinct().select("region", _months(first, last).alias("month")).select(
        "region", F.col("month").cast("timestamp").alias("event_timestamp"),
        F.lit(0).cast(_AMOUNT).alias("insured"), F.lit(0).cast("long").alias("policies"),
    )
    instants = steps.join(regions, "policy_id").select(*starts.columns).union(starts).groupBy("region", "event_timestamp").agg(
        F.sum("insured").alias("insured"), F.sum("policies").alias("policies")
    )
    ordered = with_dense_key(instants, [F.col("region").asc_nulls_first(), F.col("event_timestamp").asc()], "place")
    totals = with_running_total(materialize(ordered, "cover-changes"), "region", "place", ["insured", "policies"], block_rows)
    peak = F.max(F.struct("total_insured", (-F.col("place")).alias("place"), "event_timestamp", "total_policies"))
    return totals.groupBy(_month("event_timestamp").alias("month"), "region").agg(peak.alias("peak")).select(
        "month", "region", F.col("peak.total_insured").cast("double").alias("peak_sum_insured"),
        F.col("peak.event_timestamp").alias("peak_at"), F.col("peak.total_policies").alias("policies"),
    )
