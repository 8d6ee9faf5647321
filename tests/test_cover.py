"""Attribute history, claim frequency, customer value and claims growth against walks through each policy."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from eventmart import jobs
from eventmart.operators.carry import with_latest_before
from eventmart.plans import cover
from eventmart.plans.history import active_spells

FIELDS = ("customer_id", "product_type", "brand", "region")


def _utc(instant):
    return None if instant is None else instant.replace(tzinfo=None)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    folder = data_dir(request.param)
    rows = pq.read_table(f"{folder}/policy_events.parquet").to_pylist()
    clean = brute.model(rows)["clean"]
    policies = defaultdict(list)
    for arrival, row in enumerate(clean):
        policies[row["policy_id"]].append({**row, "arrival": arrival})
    for found in policies.values():
        found.sort(key=lambda row: (row["ts"], row["arrival"]))
    return jobs.events(spark, folder).cache(), policies, rows, folder


def _spells(rows):
    """(start, end or None, its purchases and renewals) for each period of cover."""
    spells = []
    for row in rows:
        if row["event_type"] in brute.ACTIVE:
            if not spells or spells[-1][1] is not None:
                spells.append([row["ts"], None, []])
            spells[-1][2].append(row)
        elif row["event_type"] == "cancellation" and spells and spells[-1][1] is None:
            spells[-1][1] = row["ts"]
    return spells


def test_latest_value_crosses_blocks(spark):
    rows = [(n + 1, "abbbbbbbbc"[n], None if n % 4 else n) for n in range(10)]
    table = spark.createDataFrame(rows, "seq long, key string, v long")
    for block in (1, 3, 100):
        got = {r.seq: r.latest_v for r in with_latest_before(table, "key", "seq", ["v"], block).collect()}
        expected = {s: max((v for t, k, v in rows if k == key and t < s and v is not None), default=None) for s, key, _ in rows}
        assert got == expected


def test_history_equals_a_walk(case):
    events, policies, _, _ = case
    expected = []
    for policy, rows in policies.items():
        now, versions = dict.fromkeys(FIELDS), []
        for row in rows:
            after = {c: now[c] if row[c] is None else row[c] for c in FIELDS}
            if after != now or not versions:
                versions.append((after, row["ts"]))
            now = after
        for n, (values, start) in enumerate(versions):
            end = versions[n + 1][1] if n + 1 < len(versions) else None
            expected.append((policy, n + 1, *values.values(), start, end))
    for block in (7, 1_000_000):
        got = [(r.policy_id, r.version_no, *(r[c] for c in FIELDS), _utc(r.valid_from), _utc(r.valid_to))
               for r in cover.policy_attribute_history(events, block).collect()]
        assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("year", [2023, 2024])
def test_claim_frequency_equals_a_walk(case, year):
    events, policies, _, _ = case
    start, end = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    totals = defaultdict(lambda: [0, 0.0, 0])
    for rows in policies.values():
        product = next((r["product_type"] for r in sorted(rows, key=lambda r: r["arrival"]) if r["product_type"] is not None), None)
        spans = [(max(a, start), min(b or end, end)) for a, b, _ in _spells(rows)]
        covered = sum((b - a).total_seconds() for a, b in spans if a < b)
        if covered:
            total = totals[product]
            total[0] += 1
            total[1] += covered / (end - start).total_seconds()
            total[2] += sum(r["event_type"] == "claim" and any(a <= r["ts"] < b for a, b in spans) for r in rows)
    got = {r.product_type: r for r in cover.claim_frequency_by_product(events, active_spells(events), year, 11).collect()}
    assert set(got) == set(totals)
    for product, (count, years, claims) in totals.items():
        row = got[product]
        assert (row.covered_policies, row.claims) == (count, claims) and row.exposure_years == pytest.approx(years)
        assert row.claims_per_policy_year == pytest.approx(claims / years)


def test_customer_value_equals_a_walk(case):
    events, policies, _, _ = case
    income, spells, still_open = Counter(), defaultdict(set), defaultdict(set)
    for policy, rows in policies.items():
        for row in rows:
            income[row["customer_id"]] += 0
        for number, (_, end, members) in enumerate(_spells(rows)):
            for row in members:
                income[row["customer_id"]] += row["premium"] or 0
                spells[row["customer_id"]].add((policy, number))
                if end is None:
                    still_open[row["customer_id"]].add((policy, number))
    got = {r.customer_id: r for r in cover.customer_lifetime_value(events, 13).collect()}
    assert set(got) == set(income)
    for customer, row in got.items():
        assert row.premium_income == pytest.approx(income[customer])
        assert (row.spells, row.open_spells) == (len(spells[customer]), len(still_open[customer]))


def test_claims_development_equals_a_count(case, spark):
    _, _, rows, folder = case
    fields = [*FIELDS[:1], "policy_id", "event_type", "event_timestamp", "policy_type", "premium_amount", "coverage_amount",
              "age_of_insured", "region"]
    reported = {}
    for row in rows:
        seen = brute.parse_ts(row["_extracted_at"])
        if row["event_type"] == "claim" and seen and not brute.issues(row):
            key = tuple(row[c] for c in fields)
            reported[key] = min(seen, reported.get(key, seen))
    last = max(filter(None, (brute.parse_ts(row["_extracted_at"]) for row in rows)))
    number = lambda t: t.year * 12 + t.month
    counts = Counter()
    for key, seen in reported.items():
        happened = brute.parse_ts(key[3])
        counts[happened.date().replace(day=1), max(0, number(seen) - number(happened))] += 1
    expected = set()
    for month in {m for m, _ in counts}:
        total = 0
        for delay in range(max(0, number(last) - number(month)) + 1):
            total += counts[month, delay]
            expected.add((month, delay, counts[month, delay], total))
    got = {tuple(r) for r in jobs.claims_development_triangle(spark, folder).collect()}
    assert got == expected and sum(row[2] for row in got) == len(reported)


def test_empty_tables(case):
    events = case[0].filter(F.lit(False))
    assert cover.policy_attribute_history(events).count() == 0 and cover.customer_lifetime_value(events).count() == 0
    assert cover.claim_frequency_by_product(events, active_spells(events)).count() == 0
