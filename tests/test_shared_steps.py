"""Steps over all events run once, however many tables are made of them."""

from pyspark.sql import functions as F

from eventmart.config import SOURCE_FIELDS
from eventmart.operators import keys
from eventmart.plans import model as M
from eventmart.plans.quality import clean_rows, validate_staged
from eventmart.sources.staged import conform_staged


def _clean(spark, tmp_path):
    """Events made up for the test: policies that change hands, lose attributes and gain them later."""
    rows = [
        {**dict.fromkeys(SOURCE_FIELDS), "policy_id": f"P{i % 7}", "customer_id": f"C{i % 5 if i % 3 else 0}",
         "event_type": ("purchase", "renewal", "cancellation", "claim")[i % 4], "event_timestamp": f"2024-01-{i % 28 + 1:02d}",
         "region": (None, "West", "East")[i // 7 % 3], "policy_type": None if i < 20 else "{'type': 'pet', 'brand': 'B%d'}" % (i % 2),
         "_source_file": f"f{i % 2}", "_source_line": i}
        for i in range(120)
    ]
    schema = ", ".join(f"{c} string" for c in SOURCE_FIELDS) + ", _source_file string, _source_line long"
    path = str(tmp_path / "validated")
    validate_staged(conform_staged(spark.createDataFrame(rows, schema))).write.parquet(path)
    return clean_rows(spark.read.parquet(path))


def test_one_join_finds_policy_and_customer(spark, tmp_path):
    events = M.sequence_events(_clean(spark, tmp_path), stored=True)
    dims = M.build_dimensions(events)
    fact = M.fact_policy_events(events, dims)
    policies = {r.policy_id: r for r in dims.policy.collect()}
    customers = {r.customer_id: r.customer_sk for r in dims.customer.collect()}
    rows = sorted(fact.collect(), key=lambda r: r.event_sk)
    assert [r.event_sk for r in rows] == list(range(1, 121))
    assert all((r.policy_sk, r.customer_sk) == (policies[r.policy_id].policy_sk, customers[r.customer_id]) for r in rows)
    for name in ("customer_id", "product_type", "brand", "region"):
        for policy, found in policies.items():
            assert found[name] == next(r[name] for r in rows if r.policy_id == policy and r[name] is not None)
    # Whole events are shuffled for one join that finds both keys, not for one after the other.
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    assert any("Join LeftOuter" in line and "policy_id" in line and "customer_id" in line for line in plan.splitlines())


def test_few_values_make_few_files(spark, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("value"))
        keyed = keys.with_dense_key(rows, ["value"], "key")
        assert keyed.filter("key != value + 1").count() == 0 and keyed.count() == 1000
        assert len(keyed.inputFiles()) <= 8
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
