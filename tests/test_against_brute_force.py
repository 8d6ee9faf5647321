"""The Spark jobs agree, row for row, with the plain-Python statement of the rules in brute.py."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

import brute
from conftest import data_dir
from eventmart import jobs

SCALES = ["sf0.01", "odd"]


def _rows(folder):
    return pq.read_table(f"{folder}/policy_events.parquet").to_pylist()


def _utc(ts):
    return None if ts is None else ts.replace(tzinfo=None)


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark):
    folder = data_dir(request.param)
    rows = _rows(folder)
    return folder, rows, brute.model(rows)


def test_typing_matches(case, spark):
    folder, rows, _ = case
    got = {(r._source_file, r._source_line): r for r in jobs.type_event_fields(spark, folder).collect()}
    assert len(got) == len(rows)
    for r in rows:
        g = got[(r["_source_file"], r["_source_line"])]
        assert _utc(g.event_ts) == brute.parse_ts(r["event_timestamp"]), r["event_timestamp"]
        assert g.premium_amount == brute.parse_num(r["premium_amount"]), r["premium_amount"]
        assert g.coverage_amount == brute.parse_num(r["coverage_amount"])
        assert g.age_of_insured == brute.parse_num(r["age_of_insured"])


def test_decoding_matches(case, spark):
    folder, rows, _ = case
    got = {(r._source_file, r._source_line): r for r in jobs.decode_policy_type(spark, folder).collect()}
    mismatches = []
    for r in rows:
        g = got[(r["_source_file"], r["_source_line"])]
        if (g.product_type, g.brand) != brute.decode(r["policy_type"]):
            mismatches.append((r["policy_type"], (g.product_type, g.brand), brute.decode(r["policy_type"])))
    assert not mismatches, mismatches[:5]


def test_validation_matches(case, spark):
    folder, rows, _ = case
    got = {(r._source_file, r._source_line): r for r in jobs.validate_events(spark, folder).collect()}
    for r in rows:
        g = got[(r["_source_file"], r["_source_line"])]
        expected = brute.issues(r)
        assert list(g.validation_issues) == expected, r
        assert g.is_valid == (not expected)


def test_clean_and_quarantine_partition_the_input(case, spark):
    folder, rows, model = case
    clean = jobs.clean_events(spark, folder)
    quarantine = jobs.quarantined_events(spark, folder)
    assert clean.count() == len(model["clean"])
    assert clean.count() + quarantine.count() == len(rows)
    keys = clean.select("_source_file", "_source_line").intersect(quarantine.select("_source_file", "_source_line"))
    assert keys.count() == 0


def test_dimensions_match(case, spark):
    folder, _, model = case
    customers = {r.customer_id: r.customer_sk for r in jobs.dim_customer(spark, folder).collect()}
    assert customers == model["dim_customer"]
    products = {(r.product_type, r.brand): r.product_sk for r in jobs.dim_product(spark, folder).collect()}
    assert products == model["dim_product"]
    regions = {r.region: r.region_sk for r in jobs.dim_region(spark, folder).collect()}
    assert regions == model["dim_region"]
    policies = {
        r.policy_id: (r.policy_sk, {"customer_id": r.customer_id, "product_type": r.product_type,
                                    "brand": r.brand, "region": r.region})
        for r in jobs.dim_policy(spark, folder).collect()
    }
    assert policies == model["dim_policy"]


def test_fact_matches(case, spark):
    folder, _, model = case
    got = {r.event_sk: r for r in jobs.fact_policy_events(spark, folder).collect()}
    assert len(got) == len(model["fact"])
    for f in model["fact"]:
        g = got[f["event_sk"]]
        assert (g.policy_sk, g.customer_sk, g.product_sk, g.region_sk) == (
            f["policy_sk"], f["customer_sk"], f["product_sk"], f["region_sk"])
        assert g.policy_id == f["policy_id"] and _utc(g.event_timestamp) == f["ts"]
        assert g.event_date == f["date"]


def test_marts_match(case, spark):
    folder, _, model = case
    status = {r.policy_sk: r for r in jobs.mart_policy_status(spark, folder).collect()}
    assert set(status) == set(model["status"])
    for sk, f in model["status"].items():
        g = status[sk]
        assert g.customer_sk == f["customer_sk"]
        assert g.last_event_type == f["event_type"]
        assert g.status == ("active" if f["event_type"] in brute.ACTIVE else "inactive")
    renewals = {(r.event_date, r.product_type): (r.renewal_count, r.median_premium)
                for r in jobs.mart_renewals_daily(spark, folder).collect()}
    assert set(renewals) == set(model["renewals"])
    for k, (n, med) in model["renewals"].items():
        assert renewals[k][0] == n
        assert renewals[k][1] == pytest.approx(med) if med is not None else renewals[k][1] is None


def test_analyst_queries_match(case, spark):
    folder, _, model = case
    active = {f["customer_sk"] for f in model["status"].values() if f["event_type"] in brute.ACTIVE}
    assert jobs.active_customers(spark, folder).first()["active_customer_count"] == len(active)

    start, end = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    counts = {}
    for f in model["fact"]:
        if f["event_type"] == "renewal" and start <= f["ts"] < end:
            counts[f["product_type"]] = counts.get(f["product_type"], 0) + 1
    expected = sorted(((k or "unknown", v) for k, v in counts.items()), key=lambda x: (-x[1], x[0]))
    got = [tuple(r) for r in jobs.renewals_2024_by_type(spark, folder).collect()]
    assert got == expected

    auto = sorted((d, n, m) for (d, p), (n, m) in model["renewals"].items() if p == "auto")
    got = [tuple(r) for r in jobs.median_auto_renewal_by_day(spark, folder).collect()]
    assert [g[:2] for g in got] == [a[:2] for a in auto]
