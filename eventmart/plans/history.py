"""Queries over each policy's event history: reactivations, spells, point-in-time status.

A policy can hold a large share of all events (a fleet policy), so nothing here gathers one
policy's rows into a single task. Where an event needs its predecessor, the events get one
global sequence number in (policy, time, arrival) order (see :mod:`eventmart.operators.keys`)
and the predecessor is found by an equi-join on ``seq - 1``: a unique, evenly spread key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.config import ACTIVATING_EVENTS, LIFECYCLE_EVENTS
from eventmart.operators.keys import with_dense_key
from eventmart.operators.pick import latest


def _in_policy_order(rows: DataFrame, seq: str = "seq") -> DataFrame:
    """Number rows 1..N by (policy_id, event_timestamp, event_sk)."""
    order = [F.col("policy_id").asc(), F.col("event_timestamp").asc(), F.col("event_sk").asc()]
    return with_dense_key(rows, order, seq)


def _with_previous(seqd: DataFrame, columns: list[str]) -> DataFrame:
    """Attach ``prev_<c>`` of the preceding row of the same policy (null for a policy's first row)."""
    prev = seqd.select(
        (F.col("seq") + 1).alias("seq"),
        F.col("policy_id").alias("_prev_policy"),
        *[F.col(c).alias(f"prev_{c}") for c in columns],
    )
    joined = seqd.join(prev, "seq", "left")
    same = F.col("_prev_policy") == F.col("policy_id")
    return joined.select(
        *seqd.columns, *[F.when(same, F.col(f"prev_{c}")).alias(f"prev_{c}") for c in columns]
    )


def renewal_premium_change(fact: DataFrame) -> DataFrame:
    """Each priced renewal against the same policy's previous priced purchase or renewal."""
    priced = fact.filter(
        F.col("event_type").isin(*ACTIVATING_EVENTS) & F.col("premium_amount").isNotNull()
    ).select("event_sk", "policy_id", "event_type", "event_timestamp", "premium_amount")
    linked = _with_previous(_in_policy_order(priced), ["premium_amount"])
    renewals = linked.filter((F.col("event_type") == "renewal") & F.col("prev_premium_amount").isNotNull())
    change = F.when(
        F.col("prev_premium_amount") != 0,
        100 * (F.col("premium_amount") - F.col("prev_premium_amount")) / F.col("prev_premium_amount"),
    )
    return renewals.select(
        "event_sk",
        "policy_id",
        "event_timestamp",
        "premium_amount",
        F.col("prev_premium_amount").alias("previous_premium"),
        change.alias("change_pct"),
    )


def _rank_within_policy(rows: DataFrame, name: str) -> DataFrame:
    """Number rows 1, 2, ... within each policy in ``seq`` order, without a per-policy window.

    A global dense key over ``seq`` minus the policy's smallest such key gives the rank.
    """
    ranked = with_dense_key(rows, [F.col("seq").asc()], "_g")
    base = ranked.groupBy("policy_id").agg(F.min("_g").alias("_g0"))
    return ranked.join(base, "policy_id").withColumn(name, F.col("_g") - F.col("_g0") + 1).drop("_g", "_g0")


def active_spells(fact: DataFrame) -> DataFrame:
    """Continuous periods of cover: an activating event after a cancellation (or first) to the next cancellation.

    Within a policy the lifecycle rows are consecutive ``seq`` numbers. A spell is a maximal run of
    activating rows; it starts where the previous row is a cancellation or absent, and ends at the
    cancellation right after the run. The k-th start of a policy pairs with its k-th ending.
    """
    lifecycle = fact.filter(F.col("event_type").isin(*LIFECYCLE_EVENTS)).select(
        "event_sk", "policy_id", "event_type", "event_timestamp"
    )
    seqd = _in_policy_order(lifecycle).checkpoint(eager=True)
    linked = _with_previous(seqd, ["event_type"])
    activating = F.col("event_type").isin(*ACTIVATING_EVENTS)
    prev_activating = F.col("prev_event_type").isin(*ACTIVATING_EVENTS)

    starts = linked.filter(activating & ~F.coalesce(prev_activating, F.lit(False))).select(
        "policy_id", "seq", F.col("event_timestamp").alias("started_at")
    )
    ends = linked.filter(~activating & F.coalesce(prev_activating, F.lit(False))).select(
        "policy_id", F.col("seq").alias("end_seq"), F.col("event_timestamp").alias("ended_at")
    )
    starts = _rank_within_policy(starts, "spell_no")
    ends = _rank_within_policy(ends.withColumnRenamed("end_seq", "seq"), "spell_no").withColumnRenamed(
        "seq", "end_seq"
    )
    last_seq = seqd.groupBy("policy_id").agg(F.max("seq").alias("last_seq"))
    spells = starts.join(ends, ["policy_id", "spell_no"], "left").join(last_seq, "policy_id")
    length = F.when(F.col("end_seq").isNotNull(), F.col("end_seq") - F.col("seq")).otherwise(
        F.col("last_seq") - F.col("seq") + 1
    )
    return spells.select(
        "policy_id",
        F.col("spell_no").cast("long"),
        "started_at",
        "ended_at",
        length.cast("long").alias("activating_events"),
    )


def reactivations(fact: DataFrame) -> DataFrame:
    """``policy_id`` and ``event_timestamp`` of every activating event that directly follows a cancellation."""
    lifecycle = fact.filter(F.col("event_type").isin(*LIFECYCLE_EVENTS)).select(
        "event_sk", "policy_id", "event_type", "event_timestamp"
    )
    linked = _with_previous(_in_policy_order(lifecycle), ["event_type"])
    again = linked.filter(F.col("event_type").isin(*ACTIVATING_EVENTS) & (F.col("prev_event_type") == "cancellation"))
    return again.select("policy_id", "event_timestamp")


def count_by_policy(reactivated: DataFrame) -> DataFrame:
    """``policy_id`` and its number of ``reactivations``."""
    return reactivated.groupBy("policy_id").agg(F.count(F.lit(1)).alias("reactivations"))


def reactivation_counts(fact: DataFrame) -> DataFrame:
    """``policy_id`` and ``reactivations``: how often an activating event directly follows a cancellation."""
    return count_by_policy(reactivations(fact))


def reactivated_policies(fact: DataFrame) -> DataFrame:
    """Policies renewed or repurchased strictly after their first cancellation."""
    first_cancel = (
        fact.filter(F.col("event_type") == "cancellation")
        .groupBy("policy_id")
        .agg(F.min("event_timestamp").alias("first_cancelled_at"))
    )
    activating = fact.filter(F.col("event_type").isin(*ACTIVATING_EVENTS)).select(
        "policy_id", "event_type", "event_timestamp"
    )
    later = activating.join(first_cancel, "policy_id").filter(
        F.col("event_timestamp") > F.col("first_cancelled_at")
    )
    # Earliest reactivation; among events at that instant a purchase sorts before a renewal.
    kind = F.when(F.col("event_type") == "purchase", 0).otherwise(1)
    first = later.groupBy("policy_id", "first_cancelled_at").agg(
        F.min(F.struct(F.col("event_timestamp"), kind.alias("k"), F.col("event_type"))).alias("r")
    )
    return first.select(
        "policy_id",
        "first_cancelled_at",
        F.col("r.event_timestamp").alias("reactivated_at"),
        F.col("r.event_type").alias("reactivation_event_type"),
    )


def status_as_of(fact: DataFrame, as_of: str | Column = "2025-01-01T00:00:00Z") -> DataFrame:
    """Each policy's status from its latest lifecycle event strictly before ``as_of``."""
    cutoff = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    before = fact.filter(F.col("event_type").isin(*LIFECYCLE_EVENTS) & (F.col("event_timestamp") < cutoff))
    picked = before.groupBy("policy_id").agg(
        latest(["event_timestamp", "event_type"], F.struct("event_timestamp", "event_sk"))
    )
    return picked.select(
        "policy_id",
        F.when(F.col("_latest.event_type").isin(*ACTIVATING_EVENTS), "active").otherwise("inactive").alias("status"),
        F.col("_latest.event_timestamp").alias("last_event_at"),
        F.col("_latest.event_type").alias("last_event_type"),
    )


def month_end_active_policies(fact: DataFrame) -> DataFrame:
    """Active and inactive policies at the end of every month between the first and last event.

    Per policy and month only the month's last lifecycle event matters; its status holds until
    a later month changes it. Each policy contributes +1/-1 where its month-end status changes,
    and a running sum over the month spine turns changes into counts. The per-policy window runs
    over at most one row per month, however many events the policy has.
    """
    month = F.trunc(F.to_date("event_timestamp"), "month")
    lifecycle = fact.filter(F.col("event_type").isin(*LIFECYCLE_EVENTS))
    month_end = lifecycle.groupBy("policy_id", month.alias("month")).agg(
        F.max_by("event_type", F.struct("event_timestamp", "event_sk")).alias("last_type")
    )
    is_active = F.col("last_type").isin(*ACTIVATING_EVENTS).cast("int")
    prev = F.lag(is_active).over(Window.partitionBy("policy_id").orderBy("month"))
    changes = month_end.select(
        "month",
        (is_active - F.coalesce(prev, F.lit(0))).alias("d_active"),
        ((1 - is_active) - F.coalesce(1 - prev, F.lit(0))).alias("d_inactive"),
    ).groupBy("month").agg(F.sum("d_active").alias("d_active"), F.sum("d_inactive").alias("d_inactive"))

    bounds = fact.agg(F.min(month).alias("lo"), F.max(month).alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    # The spine has one row per month of data, so a running sum over it in one task is cheap.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    filled = spine.join(changes, "month", "left").na.fill(0, ["d_active", "d_inactive"])
    return filled.select(
        "month",
        F.sum("d_active").over(running).cast("long").alias("active_policies"),
        F.sum("d_inactive").over(running).cast("long").alias("inactive_policies"),
    )
