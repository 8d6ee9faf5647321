"""Scoring the risk of cancellation reads the events once, whatever it learns from them."""

import datetime as dt

from pyspark.sql import functions as F

from eventmart.plans import history as H
from eventmart.plans import propensity as P


def test_propensity_reads_the_history_once(spark):
    """Policies made up for the test; half of them are cancelled in the last quarter."""
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(40):
        kinds = ["purchase", "cancellation", "renewal"] + (["cancellation"] if i % 2 else ["claim"])
        rows += [(len(rows) + k, f"P{i:02d}", kind, start + dt.timedelta(days=(0, 60, 120, 240)[k] + i % 3), 10.0 + i, 100.0, 40.0)
                 for k, kind in enumerate(kinds)]
    reads = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(key):
        reads.add(1)
        return key

    schema = ("event_sk long, policy_id string, event_type string, event_timestamp timestamp, premium_amount double, "
              "coverage_amount double, age_of_insured double")
    fact = spark.createDataFrame(rows, schema).withColumn("event_sk", counted("event_sk"))
    scored = P.cancellation_propensity(fact).collect()
    assert {r.policy_id for r in scored} == {f"P{i:02d}" for i in range(0, 40, 2)}
    assert all(0 < r.cancellation_probability <= 1 for r in scored)
    assert reads.value == len(rows)
    assert {r.reactivations for r in H.reactivation_counts(fact).collect()} == {1}
