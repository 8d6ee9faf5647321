"""Figures for accounts, audit and reinsurance, and the fact in time order, against plain walks through the events."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from conftest import data_dir
from eventmart import jobs
from eventmart.operators.carry import with_running_total
from eventmart.plans import accounts, warehouse

EARLIEST = dt.datetime.min


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    folder = data_dir(request.param)
    rows = pq.read_table(f"{folder}/policy_events.parquet").to_pylist()
    clean = brute.model(rows)["clean"]
    for arrival, row in enumerate(clean):
        row["arrival"] = arrival
    policies = defaultdict(list)
    for row in sorted((r for r in clean if r["event_type"] != "claim"), key=lambda r: (r["ts"], r["arrival"])):
        policies[row["policy_id"]].append(row)
    times = [row["ts"] for row in clean]
    ends, month = [], min(times).replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    while month <= max(times):
        ends.append((month, (month + dt.timedelta(days=32)).replace(day=1)))
        month = ends[-1][1]
    return jobs.events(spark, folder).cache(), clean, policies, ends, folder


def _last(rows, limit, known=lambda row: True):
    """Whether the latest of a policy's rows before an instant leaves it active; None without one."""
    before = [row for row in rows if row["ts"] < limit and known(row)]
    return before[-1]["event_type"] in brute.ACTIVE if before else None


def test_running_total_crosses_blocks(spark):
    rows = [(n + 1, [None, "a", "b"][n // 4], n) for n in range(12)]
    table = spark.createDataFrame(rows, "seq long, key string, v long")
    for block in (1, 5, 100):
        got = {r.seq: r.total_v for r in with_running_total(table, "key", "seq", ["v"], block).collect()}
        assert got == {s: sum(v for t, k, v in rows if k == key and t <= s) for s, key, _ in rows}


@pytest.mark.parametrize("term", [365, 20])
def test_earned_premium_equals_a_walk(case, term):
    events, clean, policies, ends, _ = case
    length, expected = dt.timedelta(days=term), defaultdict(lambda: [0.0, 0.0, 0.0])
    products = set()
    for rows in policies.values():
        cancelled = None
        for row in reversed(rows):
            if row["event_type"] == "cancellation":
                cancelled = row["ts"]
            elif row["premium"] is not None:
                products.add(row["product_type"])

                def earned(instant):
                    if cancelled is not None and cancelled < instant:
                        return row["premium"]
                    return row["premium"] * min(max((instant - row["ts"]) / length, 0), 1)

                for start, end in ends:
                    if row["ts"] < end:
                        total = expected[start.date(), row["product_type"]]
                        total[0] += row["premium"] if row["ts"] >= start else 0
                        total[1] += earned(end) - earned(start)
                        total[2] += row["premium"] - earned(end)
    got = {(r.month, r.product_type): list(r)[2:] for r in accounts.earned_premium_by_month(events, term, 9).collect()}
    assert set(got) == {(start.date(), product) for start, _ in ends for product in products}
    for key, amounts in got.items():
        assert amounts == pytest.approx(expected[key], abs=0.01)


@pytest.mark.parametrize("delay", [7, 100_000])
def test_restated_months_equal_a_recount(case, spark, delay):
    _, clean, policies, ends, folder = case
    got = {r.month: tuple(r)[1:] for r in jobs.restated_month_ends(spark, folder, delay).collect()}
    assert len(got) == len(ends)
    for start, end in ends:
        limit = end + dt.timedelta(days=delay)
        pairs = [
            (_last(rows, end, lambda r: (brute.parse_ts(r["_extracted_at"]) or EARLIEST) < limit), _last(rows, end))
            for rows in policies.values()
        ]
        assert got[start.date()] == (
            sum(a is True for a, _ in pairs), sum(b is True for _, b in pairs), sum(a is not b for a, b in pairs)
        )


def test_retention_equals_a_recount(case, spark):
    _, clean, policies, ends, folder = case
    cohorts = defaultdict(list)
    for rows in policies.values():
        bought = [row["ts"] for row in rows if row["event_type"] == "purchase"]
        if bought:
            cohorts[min(bought).date().replace(day=1)].append(rows)
    expected = {}
    for cohort, members in cohorts.items():
        later = [end for start, end in ends if start.date() >= cohort]
        for n, end in enumerate(later):
            expected[cohort, n] = (len(members), sum(_last(rows, end) is True for rows in members))
    got = {(r.cohort_month, r.months_since): r for r in jobs.policy_retention_by_cohort(spark, folder).collect()}
    assert {key: (r.policies, r.active_policies) for key, r in got.items()} == expected
    assert all(r.retention == pytest.approx(r.active_policies / r.policies) for r in got.values())


def test_peak_sums_equal_a_replay(case):
    events, clean, policies, ends, _ = case
    region = {}
    for row in clean:
        region[row["policy_id"]] = region.get(row["policy_id"]) if region.get(row["policy_id"]) is not None else row["region"]
    changes = defaultdict(lambda: defaultdict(list))
    for policy, rows in policies.items():
        insured = 0
        for row in rows:
            active, amount = row["event_type"] in brute.ACTIVE, brute.parse_num(row["coverage_amount"])
            insured = 0 if not active else amount if amount is not None and amount >= 0 else insured
            changes[region[policy]][row["ts"]].append((policy, active, insured))
    expected = {}
    for name in set(region.values()):
        state, moves = {}, changes[name]
        for start, end in ends:
            best = None
            for instant in sorted({start, *(t for t in moves if start <= t < end)}):
                state.update({policy: (active, insured) for policy, active, insured in moves.get(instant, ())})
                total = round(sum(insured for _, insured in state.values()), 4)
                if best is None or total > best[0]:
                    best = (total, instant, sum(active for active, _ in state.values()))
            expected[start.date(), name] = best
    for block in (8, 1_000_000):
        rows = accounts.peak_sum_insured_by_region(events, block).collect()
        got = {(r.month, r.region): (r.peak_sum_insured, r.peak_at.replace(tzinfo=None), r.policies) for r in rows}
        assert len(rows) == len(got) and set(got) == set(expected)
        for key, (total, instant, count) in expected.items():
            assert got[key] == (pytest.approx(total), instant, count)


def test_files_hold_the_fact_in_time_order(case, spark, tmp_path):
    _, clean, _, _, folder = case
    path = str(tmp_path / "ordered")
    warehouse.write_in_time_order(jobs.fact(spark, folder), path)
    stored = [row for name in sorted(os.listdir(path)) if name.endswith(".parquet") for row in pq.read_table(f"{path}/{name}").to_pylist()]
    expected = [row["arrival"] + 1 for row in sorted(clean, key=lambda r: (r["ts"], r["arrival"]))]
    assert [row["event_sk"] for row in stored] == expected
    read = warehouse.read_in_file_order(spark, path).collect()
    assert {r.time_position: r.event_sk for r in read} == dict(enumerate(expected, 1)) and len(read) == len(expected)


def test_ids_in_several_spellings(case, spark):
    _, clean, policies, _, folder = case
    last = [rows[-1] for rows in policies.values() if rows[-1]["event_type"] in brute.ACTIVE]
    expected = {}
    for kind in ("policy", "customer"):
        column, active = f"{kind}_id", {row[f"{kind}_id"] for row in last}
        groups = defaultdict(Counter)
        for row in clean:
            bare = row[column].strip(" \t\r\n")
            groups["".join(c.upper() if c.isascii() else c for c in bare)][row[column]] += 1
        for conformed, found in groups.items():
            if len(found) > 1:
                main = min(found, key=lambda s: (-found[s], s.encode()))
                expected[kind, conformed] = (len(found), sum(found.values()), main, len(active & set(found)))
    got = {(r.id_kind, r.conformed_id): tuple(r)[2:] for r in jobs.ids_spelled_differently(spark, folder).collect()}
    assert got == expected


def test_stored_warehouse_answers_like_the_feeds(case, spark):
    folder = case[-1]
    expected = [("active_customers", "all", jobs.active_customers(spark, folder).first()[0], None)]
    expected += [("renewals_2024_by_type", r.policy_type, r.renewal_count, None) for r in jobs.renewals_2024_by_type(spark, folder).collect()]
    expected += [
        ("median_auto_renewal_by_day", str(r.event_date), r.renewal_count, r.median_premium)
        for r in jobs.median_auto_renewal_by_day(spark, folder).collect()
    ]
    got = [tuple(r) for r in jobs.answer_from_stored_warehouse(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_no_events(case, spark):
    events, *_, folder = case
    none, clean = events.limit(0), jobs.clean(spark, folder).limit(0)
    assert accounts.earned_premium_by_month(none).isEmpty() and accounts.peak_sum_insured_by_region(none).isEmpty()
    assert accounts.restated_month_ends(clean).isEmpty() and accounts.policy_retention_by_cohort(clean).isEmpty()
