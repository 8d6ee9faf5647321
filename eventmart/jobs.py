"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds ``policy_events.parquet`` (the staged extract), ``event_lines.parquet`` (the line
listing of a JSON Lines delivery folder) and ``policy_event_objects.parquet`` (the partner feed).
Every job reads those tables and returns a lazy DataFrame; jobs that write tables put them in a
fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.config import DIMENSION_TABLES, QUARANTINE_TABLE, WAREHOUSE_TABLES
from eventmart.plans import accounts as R
from eventmart.plans import analytics as A
from eventmart.plans import corrections as K
from eventmart.plans import cover as C
from eventmart.plans import history as H
from eventmart.plans import loads as L
from eventmart.plans import model as M
from eventmart.plans import quality as Q
from eventmart.plans import warehouse as W
from eventmart.session import materialize, prepare, scratch_path, spread
from eventmart.sources import deliveries as D
from eventmart.sources import partner as P
from eventmart.sources.staged import read_staged_events, table_path

STAGED, LINES, PARTNER = "policy_events", "event_lines", "policy_event_objects"


# --- inputs ---------------------------------------------------------------------------------


def staged(spark: SparkSession, tables: str) -> DataFrame:
    prepare(spark)
    return spread(read_staged_events(spark, table_path(tables, STAGED)), "_source_file", "_source_line")


def delivery_lines(spark: SparkSession, tables: str) -> DataFrame:
    prepare(spark)
    return spread(spark.read.parquet(table_path(tables, LINES)).select(*D.LINE_COLUMNS), "file_name", "line_no")


def partner_feed(spark: SparkSession, tables: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(table_path(tables, PARTNER))


def validated(spark: SparkSession, tables: str) -> DataFrame:
    return Q.validate_staged(staged(spark, tables))


def clean(spark: SparkSession, tables: str) -> DataFrame:
    return Q.clean_rows(validated(spark, tables))


def events(spark: SparkSession, tables: str) -> DataFrame:
    """Clean events numbered in arrival order, materialised once."""
    return M.sequence_events(clean(spark, tables))


def dimensions(spark: SparkSession, tables: str) -> M.Dimensions:
    return M.build_dimensions(events(spark, tables))


def fact(spark: SparkSession, tables: str) -> DataFrame:
    rows = events(spark, tables)
    return M.fact_policy_events(rows, M.build_dimensions(rows))


def event_values(spark: SparkSession, tables: str) -> DataFrame:
    """The fact's own attributes of each clean event (no keys): enough for queries that group
    on natural columns, without sequencing events or joining dimensions."""
    rows = clean(spark, tables)
    return rows.withColumn("event_date", F.to_date("event_timestamp"))


def policy_status(spark: SparkSession, tables: str) -> DataFrame:
    return M.keyed_status(clean(spark, tables))


def renewals_daily(spark: SparkSession, tables: str) -> DataFrame:
    return M.mart_renewals_daily(event_values(spark, tables))


# --- validation and quality -----------------------------------------------------------------


def type_event_fields(spark: SparkSession, tables: str) -> DataFrame:
    return Q.typed_fields_view(staged(spark, tables))


def decode_policy_type(spark: SparkSession, tables: str) -> DataFrame:
    return Q.decoded_policy_type_view(staged(spark, tables))


def validate_events(spark: SparkSession, tables: str) -> DataFrame:
    return Q.validation_view(staged(spark, tables))


def clean_events(spark: SparkSession, tables: str) -> DataFrame:
    return Q.clean_events(validated(spark, tables))


def quarantined_events(spark: SparkSession, tables: str) -> DataFrame:
    return Q.quarantined_events(validated(spark, tables))


def run_counts(spark: SparkSession, tables: str) -> DataFrame:
    return Q.run_counts(validated(spark, tables))


def unreadable_values_report(spark: SparkSession, tables: str) -> DataFrame:
    return Q.unreadable_values_report(staged(spark, tables))


def quarantine_counts_by_issue(spark: SparkSession, tables: str) -> DataFrame:
    return Q.quarantine_counts_by_issue(validated(spark, tables))


def quarantine_rate_by_file(spark: SparkSession, tables: str) -> DataFrame:
    return Q.quarantine_rate_by_file(validated(spark, tables))


def undecodable_policy_types(spark: SparkSession, tables: str) -> DataFrame:
    return Q.undecodable_policy_types(staged(spark, tables))


def duplicate_events(spark: SparkSession, tables: str) -> DataFrame:
    return Q.duplicate_events(staged(spark, tables))


def late_arriving_events(spark: SparkSession, tables: str, lag_days: int = 7) -> DataFrame:
    return Q.late_arriving_events(validated(spark, tables), lag_days)


# --- model ----------------------------------------------------------------------------------


def dim_customer(spark: SparkSession, tables: str) -> DataFrame:
    return M.dim_customer(clean(spark, tables))


def dim_product(spark: SparkSession, tables: str) -> DataFrame:
    return M.dim_product(clean(spark, tables))


def dim_region(spark: SparkSession, tables: str) -> DataFrame:
    return M.dim_region(clean(spark, tables))


def dim_policy(spark: SparkSession, tables: str) -> DataFrame:
    return M.dim_policy(clean(spark, tables))


def fact_policy_events(spark: SparkSession, tables: str) -> DataFrame:
    return fact(spark, tables)


def mart_policy_status(spark: SparkSession, tables: str) -> DataFrame:
    return policy_status(spark, tables)


def mart_renewals_daily(spark: SparkSession, tables: str) -> DataFrame:
    return M.present_renewals(renewals_daily(spark, tables))


def build_dimensions(spark: SparkSession, tables: str) -> DataFrame:
    """Write the four dimensions and report their row counts read back from storage."""
    dims = dimensions(spark, tables)
    root = scratch_path(spark, "dimensions")
    written = {}
    for name, dim in dims.by_name().items():
        path = f"{root}/{name}"
        W.write_table(dim, path)
        written[name] = path
    return W.table_counts(spark, written, DIMENSION_TABLES).withColumnRenamed("table_name", "dimension_name")


def transform_staged_events(spark: SparkSession, tables: str) -> DataFrame:
    """Build all nine model outputs from one materialised read of the staged extract."""
    checked = materialize(validated(spark, tables), "validated")
    built = M.build_model(checked)
    fact_rows = materialize(built.fact, "fact")
    outputs = {
        "clean_events": Q.clean_events(checked),
        "quarantined_events": built.quarantine,
        **built.dimensions.by_name(),
        "fact_policy_events": fact_rows,
        "mart_policy_status": M.mart_policy_status(fact_rows),
        "mart_renewals_daily": M.mart_renewals_daily(fact_rows),
    }
    rows = [(name, df.count()) for name, df in outputs.items()]
    return spark.createDataFrame(rows, "table_name string, row_count long")


def _write_whole_model(spark: SparkSession, tables: str, purpose: str) -> tuple[W.WarehousePaths, dict[str, str]]:
    paths = W.WarehousePaths(scratch_path(spark, purpose))
    built = M.build_model(materialize(validated(spark, tables), "validated-events"))
    return paths, W.write_model(spark, built, paths)


def fact_storage_layout(spark: SparkSession, tables: str) -> DataFrame:
    """Write fact and marts in their query layout; report rows per fact partition from storage."""
    _, written = _write_whole_model(spark, tables, "layout")
    stored = W.read_fact(spark, written["fact_policy_events"])
    return stored.groupBy("event_type").agg(F.count(F.lit(1)).alias("row_count"))


def load_and_publish_warehouse(spark: SparkSession, tables: str) -> DataFrame:
    """Write all eight tables, publish them by name, and count each through SQL."""
    _, written = _write_whole_model(spark, tables, "warehouse")
    names = WAREHOUSE_TABLES + (QUARANTINE_TABLE,)
    W.publish(spark, {name: written[name] for name in names})
    rows = [(name, spark.sql(f"SELECT COUNT(*) AS n FROM {name}").first()["n"]) for name in names]
    return spark.createDataFrame(rows, "table_name string, row_count long")


def publish_lasting_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Publish all eight tables beyond this session, and describe them as another session finds them."""
    _, written = _write_whole_model(spark, tables, "lasting")
    names = WAREHOUSE_TABLES + (QUARANTINE_TABLE,)
    W.publish_lasting(spark, {name: written[name] for name in names})
    return W.describe_tables(prepare(spark.newSession()), names)


def answer_from_stored_warehouse(spark: SparkSession, tables: str) -> DataFrame:
    """Answer the standard questions from a written warehouse, opened by its location alone."""
    paths, _ = _write_whole_model(spark, tables, "stored")
    return A.standard_answers(W.open_warehouse(spark, paths.root))


def fact_in_time_order(spark: SparkSession, tables: str) -> DataFrame:
    """Write the whole fact in event-time order, and list its rows as the files hold them."""
    path = scratch_path(spark, "time-order")
    W.write_in_time_order(fact(spark, tables), path)
    return W.read_in_file_order(spark, path).select(
        "time_position", "event_sk", "policy_id", "event_type", "event_timestamp"
    )


# --- analyst queries ------------------------------------------------------------------------


def active_customers(spark: SparkSession, tables: str) -> DataFrame:
    return A.active_customers(M.latest_status(clean(spark, tables)), "customer_id")


def approx_active_customers(spark: SparkSession, tables: str) -> DataFrame:
    return A.approx_active_customers(M.latest_status(clean(spark, tables)), "customer_id")


def renewals_2024_by_type(spark: SparkSession, tables: str, year: int = 2024) -> DataFrame:
    return A.renewals_by_type(event_values(spark, tables), year)


def median_auto_renewal_by_day(spark: SparkSession, tables: str, product: str = "auto") -> DataFrame:
    return A.median_renewal_by_day(renewals_daily(spark, tables), product)


def approx_median_renewal_premium_by_day(spark: SparkSession, tables: str) -> DataFrame:
    return A.approx_median_renewal_premium_by_day(event_values(spark, tables))


def active_policies_by_product_region(spark: SparkSession, tables: str) -> DataFrame:
    rows = events(spark, tables)
    dims = M.build_dimensions(rows)
    status = M.mart_policy_status(M.fact_policy_events(rows, dims))
    return A.active_policies_by_product_region(status, dims.policy)


def policy_status_counts(spark: SparkSession, tables: str) -> DataFrame:
    return A.policy_status_counts(M.latest_status(clean(spark, tables)), "customer_id")


def renewals_by_month_and_brand(spark: SparkSession, tables: str) -> DataFrame:
    return A.renewals_by_month_and_brand(event_values(spark, tables))


def cancellations_by_month_and_type(spark: SparkSession, tables: str) -> DataFrame:
    return A.cancellations_by_month_and_type(event_values(spark, tables))


def median_premium_by_product_month(spark: SparkSession, tables: str) -> DataFrame:
    return A.median_premium_by_product_month(event_values(spark, tables))


def premium_quartiles_by_product(spark: SparkSession, tables: str) -> DataFrame:
    return A.premium_quartiles_by_product(event_values(spark, tables))


def approx_premium_quantiles_by_product(spark: SparkSession, tables: str) -> DataFrame:
    return A.approx_premium_quantiles_by_product(event_values(spark, tables))


def claims_by_type_and_month(spark: SparkSession, tables: str) -> DataFrame:
    return A.claims_by_type_and_month(event_values(spark, tables))


def approx_distinct_customers_by_month(spark: SparkSession, tables: str) -> DataFrame:
    return A.approx_distinct_customers_by_month(event_values(spark, tables))


def top_policies_by_claims(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    return A.top_policies_by_claims(event_values(spark, tables), k)


def customers_with_multiple_active_policies(spark: SparkSession, tables: str) -> DataFrame:
    rows = events(spark, tables)
    dims = M.build_dimensions(rows)
    status = M.mart_policy_status(M.fact_policy_events(rows, dims))
    return A.customers_with_multiple_active_policies(status, dims.customer)


def new_customers_by_month(spark: SparkSession, tables: str) -> DataFrame:
    return A.new_customers_by_month(event_values(spark, tables))


def policy_event_summary(spark: SparkSession, tables: str) -> DataFrame:
    return A.policy_event_summary(event_values(spark, tables))


def policy_attribute_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    return A.policy_attribute_conflicts(clean(spark, tables))


def policy_customer_transfers(spark: SparkSession, tables: str) -> DataFrame:
    rows = events(spark, tables)
    dims = M.build_dimensions(rows)
    return A.policy_customer_transfers(M.fact_policy_events(rows, dims), dims.policy)


def products_outside_dimension(spark: SparkSession, tables: str) -> DataFrame:
    rows = events(spark, tables)
    return A.products_outside_dimension(M.dim_policy(rows), M.dim_product(rows))


def linked_customer_groups(spark: SparkSession, tables: str) -> DataFrame:
    return A.linked_customer_groups(clean(spark, tables))


def ids_spelled_differently(spark: SparkSession, tables: str) -> DataFrame:
    rows = clean(spark, tables)
    return A.ids_spelled_differently(rows, M.latest_status(rows))


# --- history --------------------------------------------------------------------------------


def reactivated_policies(spark: SparkSession, tables: str) -> DataFrame:
    return H.reactivated_policies(event_values(spark, tables))


def renewal_premium_change(spark: SparkSession, tables: str) -> DataFrame:
    return H.renewal_premium_change(events(spark, tables))


def active_spells(spark: SparkSession, tables: str) -> DataFrame:
    return H.active_spells(events(spark, tables))


def status_as_of_date(spark: SparkSession, tables: str, as_of: str = "2025-01-01T00:00:00Z") -> DataFrame:
    return H.status_as_of(events(spark, tables), as_of)


def cancellation_propensity(spark: SparkSession, tables: str) -> DataFrame:
    from eventmart.plans.propensity import cancellation_propensity as score

    return score(fact(spark, tables))


def month_end_active_policies(spark: SparkSession, tables: str) -> DataFrame:
    return H.month_end_active_policies(events(spark, tables))


def policy_attribute_history(spark: SparkSession, tables: str) -> DataFrame:
    return C.policy_attribute_history(events(spark, tables))


def claim_frequency_by_product(spark: SparkSession, tables: str, year: int = 2024) -> DataFrame:
    rows = events(spark, tables)
    return C.claim_frequency_by_product(rows, H.active_spells(rows), year)


def customer_lifetime_value(spark: SparkSession, tables: str) -> DataFrame:
    return C.customer_lifetime_value(events(spark, tables))


def claims_development_triangle(spark: SparkSession, tables: str) -> DataFrame:
    return C.claims_development(staged(spark, tables))


# --- accounts and audit ---------------------------------------------------------------------


def earned_premium_by_month(spark: SparkSession, tables: str, term_days: int = 365) -> DataFrame:
    return R.earned_premium_by_month(events(spark, tables), term_days)


def restated_month_ends(spark: SparkSession, tables: str, delay_days: int = 7) -> DataFrame:
    return R.restated_month_ends(clean(spark, tables), delay_days)


def policy_retention_by_cohort(spark: SparkSession, tables: str) -> DataFrame:
    return R.policy_retention_by_cohort(clean(spark, tables))


def peak_sum_insured_by_region(spark: SparkSession, tables: str) -> DataFrame:
    return R.peak_sum_insured_by_region(events(spark, tables))


# --- deliveries -----------------------------------------------------------------------------


def scan_part_files(spark: SparkSession, tables: str) -> DataFrame:
    return D.scan_part_files(delivery_lines(spark, tables))


def scan_jsonl_tolerant(spark: SparkSession, tables: str) -> DataFrame:
    return D.scan_jsonl_tolerant(delivery_lines(spark, tables))


def extract_raw_events(spark: SparkSession, tables: str) -> DataFrame:
    return D.extract_raw_events(delivery_lines(spark, tables))


def warehouse_full_refresh(spark: SparkSession, tables: str, run_id: str | None = None) -> DataFrame:
    return W.full_refresh(spark, delivery_lines(spark, tables), scratch_path(spark, "refresh"), run_id)


def delivered_validated(spark: SparkSession, tables: str) -> DataFrame:
    raw = D.extract_records(delivery_lines(spark, tables), with_channel=True)
    return Q.validate_staged(raw, feed=Q.FEED_DELIVERED)


def refresh_with_new_delivery(spark: SparkSession, tables: str) -> DataFrame:
    """Current status per policy over the staged history plus a new delivery."""
    events = Q.clean_rows(validated(spark, tables)).unionByName(Q.clean_rows(delivered_validated(spark, tables)))
    lifecycle = events.filter(F.col("event_type").isin("purchase", "renewal", "cancellation"))
    picked = lifecycle.groupBy("policy_id").agg(
        F.max_by(
            F.struct("customer_id", "event_timestamp", "event_type"),
            F.struct("event_timestamp", "_feed", "_source_file", "_source_line"),
        ).alias("w")
    )
    return picked.select(
        "policy_id",
        F.col("w.customer_id").alias("customer_id"),
        F.when(F.col("w.event_type").isin("purchase", "renewal"), "active").otherwise("inactive").alias("status"),
        F.col("w.event_timestamp").alias("last_event_at"),
        F.col("w.event_type").alias("last_event_type"),
    )


def update_warehouse_incrementally(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows that a new delivery adds to the warehouse of the staged history."""
    warehouse = L.GrowingWarehouse(spark, scratch_path(spark, "growing"))
    L.add_staged_events(warehouse, staged(spark, tables))
    return L.add_delivery(warehouse, delivery_lines(spark, tables))


def withdraw_delivery(spark: SparkSession, tables: str, file: str | None = None) -> DataFrame:
    """Policies whose status changes when a file (default: the last by name) leaves the warehouse of the staged history."""
    warehouse = L.GrowingWarehouse(spark, scratch_path(spark, "withdrawal"))
    L.add_staged_events(warehouse, staged(spark, tables))
    return K.withdraw_file(warehouse, file)


def replay_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected events after a repair of their types, those that pass now loaded into the warehouse."""
    warehouse = L.GrowingWarehouse(spark, scratch_path(spark, "replay"))
    L.add_staged_events(warehouse, staged(spark, tables))
    return K.replay_quarantine(warehouse)


# --- partner feed ---------------------------------------------------------------------------


def partner_duplicate_messages(spark: SparkSession, tables: str) -> DataFrame:
    return P.partner_duplicate_messages(partner_feed(spark, tables))


def partner_events_deduplicated(spark: SparkSession, tables: str) -> DataFrame:
    return P.partner_events_deduplicated(partner_feed(spark, tables))


_UNION_COLUMNS = (
    "source", "policy_id", "customer_id", "event_type", "event_timestamp", "product_type", "brand",
    "premium_amount", "coverage_amount", "age_of_insured", "region", "message_id", "received_at",
    "_source_file", "_source_line", "validation_issues",
)


def union_event_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Staged text feed and typed partner feed as one validated event set."""
    both = validated(spark, tables).unionByName(P.validate_partner(partner_feed(spark, tables)))
    source = F.when(F.col("_feed") == Q.FEED_PARTNER, "partner").otherwise("staged")
    return both.withColumn("source", source).select(*_UNION_COLUMNS)


def warehouse_from_all_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Model and quarantine over staged, delivered and partner events; counts per output."""
    events = (
        validated(spark, tables)
        .unionByName(delivered_validated(spark, tables))
        .unionByName(P.validate_partner(partner_feed(spark, tables)))
    )
    events = materialize(events, "all-events")
    built = M.build_model(events)
    paths = W.WarehousePaths(scratch_path(spark, "all-sources"))
    written = W.write_model(spark, built, paths)
    names = ("quarantined_events",) + WAREHOUSE_TABLES
    counts = W.table_counts(spark, written, names)
    clean_count = Q.clean_rows(events).count()
    extra = spark.createDataFrame([("clean_events", clean_count)], counts.schema)
    return extra.unionByName(counts)
