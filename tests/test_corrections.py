"""Withdrawn files and replayed events leave the warehouse that a build without the fault gives."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from eventmart import jobs
from eventmart.config import QUARANTINE_TABLE
from eventmart.plans import corrections as K
from eventmart.plans import loads as L
from eventmart.plans import model as M
from eventmart.plans.quality import validate_staged

KEYS = {"event_sk", "policy_sk", "customer_sk", "product_sk", "region_sk"}


class _Stopped(Exception):
    pass


def _rows(frame, columns=None):
    return sorted(repr(tuple(row[c] for c in columns or frame.columns)) for row in frame.collect())


def _tables(warehouse):
    return {name: _rows(warehouse.table(name)) for name in M.SCHEMAS}


def _assert_equals_build(warehouse, staged):
    built = M.build_model(validate_staged(staged))
    whole = {**built.dimensions.by_name(), "fact_policy_events": built.fact, "mart_policy_status": built.status,
             "mart_renewals_daily": built.renewals, QUARANTINE_TABLE: built.quarantine}
    for name, expected in whole.items():
        columns = [c for c in expected.columns if c not in KEYS]
        assert _rows(warehouse.table(name), columns) == _rows(expected, columns), name
    # Keys of the fact lead to the members that its rows name.
    fact = warehouse.table("fact_policy_events")
    for name, key, value in (("dim_policy", "policy_sk", "policy_id"), ("dim_customer", "customer_sk", "customer_id")):
        members = warehouse.table(name)
        assert members.count() == members.select(key).distinct().count()
        assert fact.join(members.select(key, F.col(value).alias("named")), key, "left").filter(
            ~F.col("named").eqNullSafe(F.col(value))
        ).isEmpty()


def _filled(spark, staged, tmp_path):
    warehouse = L.GrowingWarehouse(spark, str(tmp_path))
    L.add_staged_events(warehouse, staged)
    return warehouse


@pytest.mark.parametrize("scale", ["odd"])
def test_withdrawal(spark, tmp_path, scale):
    staged = jobs.staged(spark, data_dir(scale))
    warehouse = _filled(spark, staged, tmp_path)
    first = _tables(warehouse)
    file = staged.agg(F.max("_source_file")).first()[0]

    def stop(name):
        if name == "mart_policy_status":
            raise _Stopped

    with pytest.raises(_Stopped):
        K.withdraw_file(warehouse, on_written=stop)
    warehouse = L.GrowingWarehouse(spark, warehouse.root)
    assert _tables(warehouse) == first

    changes = {row.policy_id: row for row in K.withdraw_file(warehouse).collect()}
    kept = staged.filter(F.col("_source_file") != file)
    _assert_equals_build(warehouse, kept)

    def status(rows):
        return {r.policy_id: (r.status, r.last_event_at, r.last_event_type, r.customer_id)
                for r in M.latest_status(M.sequence_events(validate_staged(rows).filter("is_valid"))).collect()}

    old, new = status(staged), status(kept)
    assert set(changes) == {policy for policy in old if old[policy] != new.get(policy)}
    for policy, row in changes.items():
        assert (row.old_status, row.old_last_event_at, row.old_last_event_type, row.old_customer_id) == old[policy]
        assert (row.new_status, row.new_last_event_at, row.new_last_event_type, row.new_customer_id) == new.get(policy, (None,) * 4)

    after = _tables(warehouse)
    assert set(after["fact_policy_events"]) <= set(first["fact_policy_events"])
    for again in (file, "unknown"):
        assert K.withdraw_file(warehouse, again).count() == 0
        assert _tables(warehouse) == after


@pytest.mark.parametrize("scale", ["odd"])
def test_replay(spark, tmp_path, scale):
    # Types are miswritten for the test, so that first arrivals and ties depend on repaired events.
    spoilt = F.when(F.col("_source_line") % 5 == 0, F.concat(F.lit("\t"), F.upper("event_type"), F.lit(" \r\n")))
    staged = jobs.staged(spark, data_dir(scale)).withColumn("event_type", F.coalesce(spoilt, "event_type"))
    warehouse = _filled(spark, staged, tmp_path)
    rejected = warehouse.table(QUARANTINE_TABLE).count()
    result = K.replay_quarantine(warehouse)
    assert result.count() == rejected
    assert result.filter("loaded").count() == rejected - warehouse.table(QUARANTINE_TABLE).count() > 0
    repaired = F.lower(F.regexp_replace("event_type", r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
    _assert_equals_build(warehouse, staged.withColumn("event_type", repaired))

    loads = list(warehouse.names)
    assert K.replay_quarantine(warehouse).filter("loaded").count() == 0
    assert warehouse.names == loads


def test_corrections_between_deliveries(spark, tmp_path):
    folder = data_dir("odd")
    staged, lines = jobs.staged(spark, folder), jobs.delivery_lines(spark, folder)
    warehouse = _filled(spark, staged, tmp_path)
    file = L.add_delivery(warehouse, lines).agg(F.max("_source_file")).first()[0]
    K.replay_quarantine(warehouse)
    both = {name: _rows(warehouse.table(name), [c for c in warehouse.table(name).columns if c not in KEYS]) for name in M.SCHEMAS}
    K.withdraw_file(warehouse, file)
    assert warehouse.table("fact_policy_events").filter(F.col("_source_file") == file).isEmpty()
    # The file may come again; its miswritten types are repaired again.
    assert L.add_delivery(warehouse, lines).select("_source_file").distinct().count() == 1
    K.replay_quarantine(warehouse)
    again = {name: _rows(warehouse.table(name), [c for c in warehouse.table(name).columns if c not in KEYS]) for name in M.SCHEMAS}
    assert again == both
