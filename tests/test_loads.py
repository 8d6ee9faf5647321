"""A growing warehouse equals one built at once, keeps its keys, and survives repeated and stopped loads."""

import pytest

from conftest import data_dir
from eventmart import jobs
from eventmart.config import QUARANTINE_TABLE
from eventmart.plans import loads as L
from eventmart.plans import model as M

KEYS = {"event_sk", "policy_sk", "customer_sk", "product_sk", "region_sk"}


def _rows(frame, columns=None):
    return sorted((repr(tuple(row[c] for c in columns or frame.columns)) for row in frame.collect()))


class _Stopped(Exception):
    pass


@pytest.fixture(scope="module", params=["odd"])
def case(request, spark, tmp_path_factory):
    folder = data_dir(request.param)
    warehouse = L.GrowingWarehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    L.add_staged_events(warehouse, jobs.staged(spark, folder))
    return folder, warehouse, {name: _rows(warehouse.table(name)) for name in M.SCHEMAS}


def test_first_load_equals_the_model(case, spark):
    folder, _, first = case
    assert first["fact_policy_events"] == _rows(jobs.fact_policy_events(spark, folder))
    assert first["dim_policy"] == _rows(jobs.dim_policy(spark, folder))


def test_stopped_then_repeated_delivery(case, spark):
    folder, warehouse, first = case
    lines = jobs.delivery_lines(spark, folder)

    def stop(name):
        if name == "mart_policy_status":
            raise _Stopped

    with pytest.raises(_Stopped):
        L.add_delivery(warehouse, lines, stop)
    again = L.GrowingWarehouse(spark, warehouse.root)
    assert {name: _rows(again.table(name)) for name in M.SCHEMAS} == first

    # Half of the files first, then all of them: the known half is skipped.
    part = lines.filter("hash(file_name) % 2 = 0")
    early = L.add_delivery(again, part).count()
    late = L.add_delivery(again, lines)
    both = {name: _rows(again.table(name)) for name in M.SCHEMAS}
    assert L.add_delivery(again, lines).count() == 0
    assert {name: _rows(again.table(name)) for name in M.SCHEMAS} == both

    for name in ("dim_customer", "dim_product", "dim_region", "fact_policy_events"):
        assert set(first[name]) <= set(both[name])
    keys = [(row.policy_id, row.policy_sk) for row in again.table("dim_policy").collect()]
    assert sorted(key for _, key in keys) == list(range(1, len(keys) + 1))
    events = [row.event_sk for row in again.table("fact_policy_events").select("event_sk").collect()]
    assert sorted(events) == list(range(1, len(events) + 1))
    assert late.count() + early == len(events) - len(first["fact_policy_events"])


def test_delivery_equals_a_model_of_both_feeds(spark, tmp_path):
    folder = data_dir("sf0.001")
    warehouse = L.GrowingWarehouse(spark, str(tmp_path))
    L.add_staged_events(warehouse, jobs.staged(spark, folder))
    added = L.add_delivery(warehouse, jobs.delivery_lines(spark, folder))
    events = jobs.validated(spark, folder).unionByName(jobs.delivered_validated(spark, folder))
    built = M.build_model(events)
    whole = {**built.dimensions.by_name(), "fact_policy_events": built.fact, "mart_policy_status": built.status,
             "mart_renewals_daily": built.renewals, QUARANTINE_TABLE: built.quarantine}
    for name, expected in whole.items():
        columns = [c for c in expected.columns if c not in KEYS]
        assert _rows(warehouse.table(name), columns) == _rows(expected, columns), name
    # New keys follow the order of the natural keys and of arrival.
    order = [row._source_file for row in added.orderBy("event_sk").collect()]
    assert order == sorted(order)
    known = {row.policy_id for row in jobs.dim_policy(spark, folder).collect()}
    new = [row.policy_id for row in warehouse.table("dim_policy").orderBy("policy_sk").collect() if row.policy_id not in known]
    assert new == sorted(new)
