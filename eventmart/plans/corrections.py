"""Corrections of a growing warehouse: take a faulty delivery back out, or load repaired events from quarantine.

Neither rebuilds the warehouse. Only policies, days and dimension members that the events in question touch are
worked out again, from the events that remain, and in order of arrival: a repaired event counts from where its
line stood, not from when it was repaired. All other rows are carried over with their keys. Keys of members
that leave are not used again.

A correction is listed as the last step, as a load is (:mod:`eventmart.plans.loads`), so that one that stopped
half-way is invisible and can simply be repeated.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.config import QUARANTINE_TABLE
from eventmart.functions.rules import validation_issues
from eventmart.operators.keys import with_dense_key
from eventmart.plans import model as M
from eventmart.plans.loads import (
    MEMBERS, PLACE, WITHDRAWAL, GrowingWarehouse, StepCallback, finish, grown_renewals, new_members, without,
)
from eventmart.plans.warehouse import new_run_id, write_fact
from eventmart.session import materialize

REPLAY = "replay"
_ARRIVAL = ("arrived_in", "_source_file", "_source_line", "event_sk")
_NATURAL = ("policy_id", "customer_id", "event_type", "event_timestamp", "product_type", "brand", "region", *_ARRIVAL)
_STATUS = ("status", "last_event_at", "last_event_type", "customer_id")


def _correct(
    warehouse: GrowingWarehouse, correction: str, files: DataFrame, kept: DataFrame, gone: DataFrame, added: DataFrame,
    quarantine: DataFrame, on_written: StepCallback | None,
) -> None:
    """Write the tables as they are once ``gone`` has left the fact and ``added`` has entered it."""
    load, done = new_run_id(), on_written or (lambda name: None)

    def write(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{warehouse.root}/{name}/load={load}")
        done(name)
        return warehouse.table(name, [load])

    write(QUARANTINE_TABLE, quarantine)
    touched = materialize(gone.select(*_NATURAL).unionByName(added.select(*_NATURAL)), "touched-events")
    remaining = kept.select(*_NATURAL).unionByName(added.select(*_NATURAL))

    dimensions = []
    for name, (columns, key) in MEMBERS.items():
        known = warehouse.table(name)
        lost = without(touched.select(*columns).distinct(), remaining.select(*columns).distinct(), columns)
        found = added.filter(F.col("region").isNotNull()) if name == "dim_region" else added
        entered = new_members(known, found, columns, key, warehouse.last_key(name, key))
        dimensions.append(write(name, without(known, lost, columns).unionByName(entered)))

    policies = materialize(touched.select("policy_id").distinct(), "touched-policies")
    known = warehouse.table("dim_policy")
    firsts = M.first_attributes(remaining.join(policies, "policy_id", "left_semi"), F.struct(*_ARRIVAL))
    firsts = materialize(firsts.join(known.select("policy_id", "policy_sk"), "policy_id", "left"), "policy-attributes")
    entered = with_dense_key(firsts.filter("policy_sk is null").drop("policy_sk"), [F.col("policy_id").asc()], "policy_sk")
    entered = entered.withColumn("policy_sk", F.col("policy_sk") + warehouse.last_key("dim_policy", "policy_sk"))
    dimensions.append(write("dim_policy", known.join(policies, "policy_id", "left_anti").unionByName(
        firsts.filter("policy_sk is not null")
    ).unionByName(entered)))

    write_fact(M.fact_policy_events(added, M.Dimensions(*dimensions), PLACE), f"{warehouse.root}/fact_policy_events/load={load}")
    done("fact_policy_events")
    fact = kept.unionByName(warehouse.table("fact_policy_events", [load], places=True))
    write("mart_policy_status", warehouse.table("mart_policy_status").join(policies, "policy_id", "left_anti").unionByName(
        M.mart_policy_status(fact.join(policies, "policy_id", "left_semi"), _ARRIVAL)
    ))
    write("mart_renewals_daily", grown_renewals(
        warehouse.table("mart_renewals_daily"), fact, touched.withColumn("event_date", F.to_date("event_timestamp"))
    ))
    finish(warehouse, load, files, added, correction)


def _status_by_customer(warehouse: GrowingWarehouse, prefix: str) -> DataFrame:
    status = warehouse.table("mart_policy_status").join(warehouse.table("dim_customer"), "customer_sk")
    return status.select("policy_id", *[F.col(c).alias(f"{prefix}_{c}") for c in _STATUS])


def withdraw_file(warehouse: GrowingWarehouse, file: str | None = None, on_written: StepCallback | None = None) -> DataFrame:
    """Take all events of a delivered file out of the warehouse; return the policies whose status this changes.

    ``file`` is a ``_source_file``, by default the greatest in binary order. Copies of its events that came in
    other files stay. Each returned policy has its status, latest lifecycle event and that event's customer as
    they were (``old_``) and are now (``new_``, null if no such event is left). A file that is unknown or
    already withdrawn changes nothing and returns no rows. It may be delivered again afterwards.
    """
    before = _status_by_customer(warehouse, "old")
    if file is None:
        file = warehouse.files().agg(F.max("source_file")).first()[0]
    found = warehouse.files().filter(F.col("source_file") == file)
    if not found.isEmpty():
        fact, of_file = warehouse.table("fact_policy_events", places=True), F.col("_source_file") == file
        none = fact.filter(F.lit(False)).drop("policy_sk", "customer_sk", "product_sk", "region_sk")
        quarantine = warehouse.table(QUARANTINE_TABLE, places=True).filter(~of_file)
        _correct(warehouse, WITHDRAWAL, found, fact.filter(~of_file), fact.filter(of_file), none, quarantine, on_written)
    both = before.join(_status_by_customer(warehouse, "new"), "policy_id", "left")
    unchanged = F.lit(True)
    for name in _STATUS:
        unchanged &= F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
    return both.filter(~unchanged).select("policy_id", *[f"{age}_{name}" for name in _STATUS for age in ("old", "new")])


def replay_quarantine(warehouse: GrowingWarehouse, on_written: StepCallback | None = None) -> DataFrame:
    """Repair miswritten event types in quarantine and load the events that then pass every rule.

    The repair strips spaces, tabs and line breaks around the type and lowers its ASCII letters. The other events
    stay in quarantine with their present reasons. The warehouse then equals, but for key numbers, one whose
    events had arrived repaired. Returns every event that was in quarantine, with ``loaded``; if none
    can be loaded and no type or reason changes, nothing is written.
    """
    held = warehouse.table(QUARANTINE_TABLE, places=True)
    repaired = F.translate(F.btrim("_received", F.lit(" \t\r\n")), string.ascii_uppercase, string.ascii_lowercase)
    issues = validation_issues(*map(F.col, ("policy_id", "customer_id", "event_type", "event_timestamp", "coverage_amount")))
    checked = held.withColumnRenamed("event_type", "_received").withColumn("event_type", repaired)
    checked = materialize(
        checked.withColumn("_old_issues", F.col("validation_issues")).withColumn("validation_issues", issues)
        .withColumn("is_valid", F.size("validation_issues") == 0), "repaired-events",
    )
    changed = ~F.col("_received").eqNullSafe(F.col("event_type")) | (F.col("_old_issues") != F.col("validation_issues"))
    if not checked.filter(changed).isEmpty():
        order = [F.col(c).asc() for c in ("arrived_in", "_source_file", "_source_line")]
        added = with_dense_key(checked.filter("is_valid"), order, "event_sk")
        added = materialize(added.withColumn("event_sk", F.col("event_sk") + warehouse.last_event_sk), "replayed-events")
        fact = warehouse.table("fact_policy_events", places=True)
        no_file = warehouse.spark.createDataFrame([(None,)], "source_file string")
        rejected = checked.filter(~F.col("is_valid")).select(*held.columns)
        _correct(warehouse, REPLAY, no_file, fact, fact.filter(F.lit(False)), added, rejected, on_written)
    return checked.select(
        "_source_file", "_source_line", "policy_id", "event_type", "validation_issues", F.col("is_valid").alias("loaded")
    )
