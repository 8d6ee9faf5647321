"""Keeping only valid events costs no second reading of their text."""

from eventmart.config import SOURCE_FIELDS
from eventmart.plans.quality import clean_rows, validate_staged
from eventmart.sources.staged import conform_staged


def test_valid_events_have_their_timestamps_read_once(spark):
    row = {**dict.fromkeys(SOURCE_FIELDS), "policy_id": "P", "customer_id": "C", "event_type": "claim", "event_timestamp": "2024-01-01"}
    staged = spark.createDataFrame([row, {**row, "event_timestamp": "soon"}], ", ".join(f"{c} string" for c in SOURCE_FIELDS))
    checked = validate_staged(conform_staged(staged))
    plans = [frame._jdf.queryExecution().optimizedPlan().toString() for frame in (checked, clean_rows(checked))]
    assert plans[0].count(r"(\d{4}-\d{2}-\d{2})") == plans[1].count(r"(\d{4}-\d{2}-\d{2})") > 0
    assert clean_rows(checked).count() == 1 and checked.count() == 2


def test_each_text_is_matched_once(spark, tmp_path):
    path = str(tmp_path / "staged")
    spark.createDataFrame([], ", ".join(f"{c} string" for c in SOURCE_FIELDS)).write.parquet(path)
    plan = validate_staged(conform_staged(spark.read.parquet(path)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(r"(\d{4}-\d{2}-\d{2})") == 1  # timestamps
    assert plan.count("brand\\4") == 1  # policy types
