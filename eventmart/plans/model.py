"""Star schema from clean events: four dimensions, the event fact and two marts.

Shuffles, per output:

* all dimensions together: one aggregation of the events to the combinations of attributes that
  occur, from which each dimension is built.
* ``dim_customer`` / ``dim_product`` / ``dim_region``: one distinct aggregation, one range
  partitioning for the dense key.
* ``dim_policy``: one aggregation by policy (``min_by`` combines map-side, so the fleet policy
  costs one partial row per task), one range partitioning for the key.
* ``fact_policy_events``: one range partitioning for the arrival key, one join to the keys of each
  pair of policy and customer (AQE splits skewed keys), broadcast lookups of product and region
  once their size is checked.
* ``mart_policy_status``: one aggregation by policy (``max_by``, combined map-side).
* ``mart_renewals_daily``: one aggregation by day and product (exact ``median``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.config import ACTIVATING_EVENTS, LIFECYCLE_EVENTS, QUARANTINE_TABLE
from eventmart.operators.keys import dense_key_over_distinct, with_dense_key
from eventmart.operators.pick import first_non_null, latest
from eventmart.plans.quality import ARRIVAL_ORDER, arrival_key, arrival_sort
from eventmart.session import materialize

# Largest dimension (in rows) that is broadcast to the fact join; larger ones are shuffled.
BROADCAST_ROW_LIMIT = 2_000_000

FACT_COLUMNS = (
    "event_sk",
    "policy_sk",
    "customer_sk",
    "product_sk",
    "region_sk",
    "policy_id",
    "customer_id",
    "event_type",
    "event_timestamp",
    "event_date",
    "product_type",
    "brand",
    "region",
    "premium_amount",
    "coverage_amount",
    "age_of_insured",
    "_source_file",
)

# The stored fact's columns. Reading with them also works when no event was clean, as Parquet
# folders by event type then hold no file.
FACT_SCHEMA = (
    "event_sk long, policy_sk long, customer_sk long, product_sk long, region_sk long, policy_id string, "
    "customer_id string, event_type string, event_timestamp timestamp, event_date date, product_type string, "
    "brand string, region string, premium_amount double, coverage_amount double, age_of_insured double, "
    "_source_file string"
)

# Columns of every stored table, in order.
SCHEMAS = {
    "dim_customer": "customer_id string, customer_sk long",
    "dim_product": "product_type string, brand string, product_sk long",
    "dim_region": "region string, region_sk long",
    "dim_policy": "policy_id string, customer_id string, product_type string, brand string, region string, policy_sk long",
    "fact_policy_events": FACT_SCHEMA,
    "mart_policy_status": "policy_sk long, policy_id string, customer_sk long, status string, last_event_at timestamp, "
                          "last_event_type string",
    "mart_renewals_daily": "event_date date, product_type string, renewal_count long, median_premium double",
    QUARANTINE_TABLE: "policy_id string, customer_id string, event_type string, event_timestamp timestamp, "
                      "event_timestamp_text string, product_type string, brand string, premium_amount double, "
                      "coverage_amount double, age_of_insured double, region string, channel string, _source_file string, "
                      "_source_line long, validation_issues array<string>, is_valid boolean",
}


@dataclass(frozen=True)
class Dimensions:
    customer: DataFrame
    product: DataFrame
    region: DataFrame
    policy: DataFrame
    sets: DataFrame | None = None  # the events' attribute sets, where they are stored

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.customer,
            "dim_product": self.product,
            "dim_region": self.region,
            "dim_policy": self.policy,
        }


def dim_customer(clean: DataFrame) -> DataFrame:
    return dense_key_over_distinct(clean, ["customer_id"], "customer_sk").select("customer_id", "customer_sk")


def dim_product(clean: DataFrame) -> DataFrame:
    dim = dense_key_over_distinct(clean, ["product_type", "brand"], "product_sk", nulls_last=True)
    return dim.select("product_type", "brand", "product_sk")


def dim_region(clean: DataFrame) -> DataFrame:
    regions = clean.select("region").filter(F.col("region").isNotNull())
    return dense_key_over_distinct(regions, ["region"], "region_sk").select("region", "region_sk")


def first_attributes(clean: DataFrame, order: F.Column | None = None) -> DataFrame:
    """Each attribute's first non-null value per policy, in arrival order unless another ``order`` is given.

    Sequenced events (with ``event_sk``) are ordered by that key, which is arrival order.
    """
    if order is None:
        order = F.col("event_sk") if "event_sk" in clean.columns else arrival_key()
    return clean.groupBy("policy_id").agg(
        *[first_non_null(c, order) for c in ("customer_id", "product_type", "brand", "region")]
    )


def dim_policy(clean: DataFrame) -> DataFrame:
    """One row per policy with its first known attributes."""
    keyed = with_dense_key(first_attributes(clean), [F.col("policy_id").asc()], "policy_sk")
    return keyed.select("policy_id", "customer_id", "product_type", "brand", "region", "policy_sk")


def attribute_sets(events: DataFrame) -> DataFrame:
    """Each combination of policy, customer, product, brand and region, with the ``event_sk`` of its first event.

    The dimensions of these rows are those of all ``events``, of which most repeat what earlier ones said.
    """
    return events.groupBy("policy_id", "customer_id", "product_type", "brand", "region").agg(
        F.min("event_sk").alias("event_sk")
    )


def build_dimensions(clean: DataFrame) -> Dimensions:
    found = materialize(attribute_sets(sequence_events(clean)), "attribute-sets")
    return Dimensions(
        customer=dim_customer(found),
        product=dim_product(found),
        region=dim_region(found),
        policy=dim_policy(found),
        sets=found,
    )


def _maybe_broadcast(dim: DataFrame) -> DataFrame:
    """Broadcast a materialised dimension only when its row count is within the limit."""
    return F.broadcast(dim) if dim.count() <= BROADCAST_ROW_LIMIT else dim


_SEQUENCED = (
    "policy_id", "customer_id", "event_type", "event_timestamp", "product_type", "brand",
    "region", "premium_amount", "coverage_amount", "age_of_insured",
    "_feed", "_source_file", "_source_line", "received_at", "message_id",
)


def sequence_events(clean: DataFrame, stored: bool = False) -> DataFrame:
    """Clean events with ``event_sk`` numbering them 1..N in arrival order.

    The clean rows are written once before they are numbered, so typing and decoding run once
    however many dimensions and facts are built from them, and the range partitioner samples
    the written copy. Rows that are ``stored`` already are sampled where they are.
    """
    if "event_sk" in clean.columns:
        return clean
    rows = clean.select(*_SEQUENCED)
    return with_dense_key(rows if stored else materialize(rows, "clean-events"), arrival_sort(), "event_sk")


def _policy_customer_keys(events: DataFrame, dims: Dimensions) -> DataFrame:
    """Both keys of each pair of policy and customer on ``events``, so that whole events are shuffled once for the two."""
    pairs = (dims.sets or events).select("policy_id", "customer_id").distinct()
    return pairs.join(dims.policy.select("policy_id", "policy_sk"), "policy_id", "left").join(
        dims.customer, "customer_id", "left"
    )


def fact_policy_events(clean: DataFrame, dims: Dimensions, more: Sequence[str] = ()) -> DataFrame:
    """Every clean event with its arrival key, four dimension keys and UTC date, and ``more`` of its columns."""
    events = sequence_events(clean)

    product = _maybe_broadcast(dims.product).alias("p")
    region = _maybe_broadcast(dims.region)
    joined = (
        events.join(_policy_customer_keys(events, dims).hint("shuffle_hash"), ["policy_id", "customer_id"], "left")
        .alias("e")
        .join(
            product,
            F.col("e.product_type").eqNullSafe(F.col("p.product_type"))
            & F.col("e.brand").eqNullSafe(F.col("p.brand")),
            "left",
        )
        .select("e.*", "p.product_sk")
        .join(region, "region", "left")
    )
    return joined.withColumn("event_date", F.to_date("event_timestamp")).select(*FACT_COLUMNS, *more)


def _status_of(event_type: F.Column) -> F.Column:
    return F.when(event_type.isin(*ACTIVATING_EVENTS), F.lit("active")).otherwise(F.lit("inactive"))


def latest_status(clean: DataFrame) -> DataFrame:
    """Status of each policy by natural keys, reduced to one row a policy before any join."""
    lifecycle = clean.filter(F.col("event_type").isin(*LIFECYCLE_EVENTS))
    picked = lifecycle.groupBy("policy_id").agg(
        latest(["customer_id", "event_timestamp", "event_type"], F.struct("event_timestamp", arrival_key()))
    )
    return picked.select(
        "policy_id",
        F.col("_latest.customer_id").alias("customer_id"),
        _status_of(F.col("_latest.event_type")).alias("status"),
        F.col("_latest.event_timestamp").alias("last_event_at"),
        F.col("_latest.event_type").alias("last_event_type"),
    )


def keyed_status(clean: DataFrame) -> DataFrame:
    """The rows of :func:`mart_policy_status` from clean events, with keys looked up last."""
    rows = materialize(
        clean.select("policy_id", "customer_id", "event_type", "event_timestamp", *ARRIVAL_ORDER), "status-events"
    )
    policies = dense_key_over_distinct(rows, ["policy_id"], "policy_sk")
    return latest_status(rows).join(policies, "policy_id").join(dim_customer(rows), "customer_id").select(
        "policy_sk", "policy_id", "customer_sk", "status", "last_event_at", "last_event_type"
    )


def mart_policy_status(fact: DataFrame, arrival: Sequence[str] = ("event_sk",)) -> DataFrame:
    """Latest lifecycle event per policy (ties to the later ``arrival``) and the status it leaves."""
    lifecycle = fact.filter(F.col("event_type").isin(*LIFECYCLE_EVENTS))
    order = F.struct("event_timestamp", *arrival)
    picked = lifecycle.groupBy("policy_sk").agg(
        latest(["policy_id", "customer_sk", "event_timestamp", "event_type"], order)
    )
    return picked.select(
        "policy_sk",
        F.col("_latest.policy_id").alias("policy_id"),
        F.col("_latest.customer_sk").alias("customer_sk"),
        _status_of(F.col("_latest.event_type")).alias("status"),
        F.col("_latest.event_timestamp").alias("last_event_at"),
        F.col("_latest.event_type").alias("last_event_type"),
    )


def mart_renewals_daily(fact: DataFrame) -> DataFrame:
    """Renewal count and exact median premium per UTC day and product type (null type included)."""
    renewals = fact.filter(F.col("event_type") == "renewal")
    return renewals.groupBy("event_date", "product_type").agg(
        F.count(F.lit(1)).alias("renewal_count"),
        F.median("premium_amount").cast("double").alias("median_premium"),
    )


def present_renewals(mart: DataFrame) -> DataFrame:
    return mart.orderBy(F.col("event_date").asc(), F.col("product_type").asc_nulls_last())


@dataclass(frozen=True)
class Model:
    validated: DataFrame
    clean: DataFrame
    quarantine: DataFrame
    dimensions: Dimensions
    fact: DataFrame
    status: DataFrame
    renewals: DataFrame


def build_model(validated: DataFrame) -> Model:
    """Clean and quarantined events, four dimensions, the fact and both marts.

    ``validated`` is read several times, so it should be a written copy.
    """
    from eventmart.plans.quality import clean_rows, quarantined_events

    clean = clean_rows(validated)
    events = sequence_events(clean, stored=True)
    dims = build_dimensions(events)
    fact = fact_policy_events(events, dims)
    return Model(
        validated=validated,
        clean=clean,
        quarantine=quarantined_events(validated),
        dimensions=dims,
        fact=fact,
        status=mart_policy_status(fact),
        renewals=mart_renewals_daily(fact),
    )
