"""Tables published beyond a session, exact quartiles, and the split by status."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

import brute
from conftest import data_dir
from eventmart import jobs
from eventmart.config import QUARANTINE_TABLE
from eventmart.plans import model as M
from eventmart.plans import warehouse as W


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    folder = data_dir(request.param)
    return folder, brute.model(pq.read_table(f"{folder}/policy_events.parquet").to_pylist())


def test_another_session_finds_the_tables(spark, case):
    folder, model = case
    for _ in range(2):  # publishing again adds no rows
        found = jobs.publish_lasting_tables(spark, folder).collect()
    columns = defaultdict(dict)
    for row in found:
        columns[row.table_name][row.position] = (row.column_name, row.data_type)
    for name, schema in M.SCHEMAS.items():
        expected = [(f.name, f.dataType.simpleString()) for f in spark.createDataFrame([], schema).schema]
        assert [columns[name][place] for place in sorted(columns[name])] == expected
    counts = {(row.table_name, row.column_name): (row.row_count, row.null_count) for row in found}
    fact = model["fact"]
    assert counts["fact_policy_events", "product_type"] == (len(fact), sum(f["product_type"] is None for f in fact))
    assert counts["dim_policy", "policy_id"] == (len(model["dim_policy"]), 0)


def test_empty_tables_are_published_too(spark, tmp_path):
    validated = jobs.validated(spark, data_dir("odd")).filter("false")
    written = W.write_model(spark, M.build_model(validated), W.WarehousePaths(str(tmp_path)))
    W.publish_lasting(spark, written)
    found = W.describe_tables(spark.newSession(), ("fact_policy_events", QUARANTINE_TABLE)).collect()
    assert len(found) == len(M.FACT_COLUMNS) + 16 and {(r.row_count, r.null_count) for r in found} == {(0, 0)}


def test_quartiles_and_status_counts(spark, case):
    folder, model = case
    premiums = defaultdict(list)
    for event in model["fact"]:
        if event["event_type"] in brute.ACTIVE and event["premium"] is not None:
            premiums[event["product_type"]].append(event["premium"])
    got = {r.product_type: r for r in jobs.premium_quartiles_by_product(spark, folder).collect()}
    assert set(got) == set(premiums)
    for product, values in premiums.items():
        row = got[product]
        assert row.priced_events == len(values)
        assert [row.p25, row.p50, row.p75] == pytest.approx(np.percentile(values, [25, 50, 75]).tolist())

    policies, customers = Counter(), defaultdict(set)
    for event in model["status"].values():
        status = "active" if event["event_type"] in brute.ACTIVE else "inactive"
        policies[status] += 1
        customers[status].add(event["customer_id"])
    got = {r.status: (r.policies, r.customers) for r in jobs.policy_status_counts(spark, folder).collect()}
    assert got == {status: (n, len(customers[status])) for status, n in policies.items()}
