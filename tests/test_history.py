"""History queries agree with a per-policy Python walk over the fact rows."""

import collections
import datetime as dt

import pytest

from conftest import data_dir
from eventmart import jobs
from eventmart.plans import history as H
from eventmart.plans import analytics as A

ACTIVE = {"purchase", "renewal"}
LIFE = {"purchase", "renewal", "cancellation"}


@pytest.fixture(scope="module")
def fact(spark):
    df = jobs.fact(spark, data_dir("sf0.01"))
    from eventmart.session import materialize
    return materialize(df, "test-fact")


@pytest.fixture(scope="module")
def by_policy(fact):
    groups = collections.defaultdict(list)
    for r in fact.collect():
        groups[r.policy_id].append(r)
    for rows in groups.values():
        rows.sort(key=lambda r: (r.event_timestamp, r.event_sk))
    return groups


def test_spells(fact, by_policy):
    expected = set()
    for pid, rows in by_policy.items():
        life = [r for r in rows if r.event_type in LIFE]
        spell, prev = None, None
        for r in life:
            if r.event_type in ACTIVE:
                if prev is None or prev.event_type == "cancellation":
                    spell = [len([s for s in expected if s[0] == pid]) + 1, r.event_timestamp, None, 0]
                    expected.add((pid, spell[0], "open"))
                spell[3] += 1
            elif prev is not None and prev.event_type in ACTIVE:
                spell[2] = r.event_timestamp
            prev = r
            if spell is not None:
                expected = {s for s in expected if not (s[0] == pid and s[1] == spell[0])}
                expected.add((pid, spell[0], spell[1], spell[2], spell[3]))
    got = {(r.policy_id, r.spell_no, r.started_at, r.ended_at, r.activating_events)
           for r in H.active_spells(fact).collect()}
    assert got == expected


def test_reactivations(fact, by_policy):
    expected = {}
    for pid, rows in by_policy.items():
        cancels = [r.event_timestamp for r in rows if r.event_type == "cancellation"]
        if not cancels:
            continue
        first = min(cancels)
        later = [r for r in rows if r.event_type in ACTIVE and r.event_timestamp > first]
        if later:
            at = min(r.event_timestamp for r in later)
            kinds = {r.event_type for r in later if r.event_timestamp == at}
            expected[pid] = (first, at, "purchase" if "purchase" in kinds else "renewal")
    got = {r.policy_id: (r.first_cancelled_at, r.reactivated_at, r.reactivation_event_type)
           for r in H.reactivated_policies(fact).collect()}
    assert got == expected


def test_premium_change(fact, by_policy):
    expected = {}
    for rows in by_policy.values():
        priced = [r for r in rows if r.event_type in ACTIVE and r.premium_amount is not None]
        for prev, cur in zip(priced, priced[1:]):
            if cur.event_type == "renewal":
                change = None if prev.premium_amount == 0 else 100 * (cur.premium_amount - prev.premium_amount) / prev.premium_amount
                expected[cur.event_sk] = (prev.premium_amount, change)
    got = {r.event_sk: (r.previous_premium, r.change_pct) for r in H.renewal_premium_change(fact).collect()}
    assert got.keys() == expected.keys()
    for k, (p, c) in expected.items():
        assert got[k][0] == p
        assert (got[k][1] is None) == (c is None) and (c is None or got[k][1] == pytest.approx(c))


def _status_at(rows, cutoff):
    life = [r for r in rows if r.event_type in LIFE and r.event_timestamp < cutoff]
    return None if not life else ("active" if life[-1].event_type in ACTIVE else "inactive")


def test_status_as_of_and_month_end(fact, by_policy):
    cutoff = dt.datetime(2025, 1, 1)
    expected = {pid: s for pid, rows in by_policy.items() if (s := _status_at(rows, cutoff))}
    got = {r.policy_id: r.status for r in H.status_as_of(fact).collect()}
    assert got == expected

    month_rows = H.month_end_active_policies(fact).collect()
    for r in month_rows[::5]:
        nxt = (r.month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        end = dt.datetime(nxt.year, nxt.month, 1)
        states = collections.Counter(_status_at(rows, end) for rows in by_policy.values())
        assert (r.active_policies, r.inactive_policies) == (states["active"], states["inactive"])


def test_top_claims_and_summary(fact, by_policy):
    claims = {pid: sum(r.event_type == "claim" for r in rows) for pid, rows in by_policy.items()}
    ranked = sorted(((-n, pid) for pid, n in claims.items() if n), key=lambda x: (x[0], x[1].encode()))[:20]
    got = [(r.policy_id, r.claim_count) for r in A.top_policies_by_claims(fact).orderBy("claim_rank").collect()]
    assert got == [(pid, -n) for n, pid in ranked]


def test_reactivations_count_returns_not_cancellations(spark):
    """Made-up histories: two cancellations in a row are followed by one return."""
    histories = {"twice": "purchase cancellation cancellation claim renewal", "once": "purchase renewal cancellation",
                 "back": "cancellation renewal cancellation purchase"}
    rows = [(10 * i + k, policy, event, dt.datetime(2024, 1, 1 + k))
            for i, (policy, events) in enumerate(histories.items()) for k, event in enumerate(events.split())]
    fact = spark.createDataFrame(rows, "event_sk long, policy_id string, event_type string, event_timestamp timestamp")
    found = {r.policy_id: r.reactivations for r in H.reactivation_counts(fact).collect()}
    assert found == {"twice": 1, "back": 2}
