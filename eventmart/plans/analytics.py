"""Analyst queries over the warehouse tables (fact, dimensions and marts).

Each function takes the tables it reads and returns a lazy DataFrame. Aggregations group on
small keys (status, month, product, brand) and combine map-side; exact medians and quantiles
use Spark's exact ``percentile`` family, approximate ones ``percentile_approx`` and HyperLogLog.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.config import ACTIVATING_EVENTS, LIFECYCLE_EVENTS
from eventmart.operators.keys import with_dense_key
from eventmart.session import materialize


def _month(ts: str = "event_timestamp") -> F.Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(F.to_date(F.col(ts)), "month")


def _active(status: DataFrame) -> DataFrame:
    return status.filter(F.col("status") == "active")


def active_customers(status: DataFrame, customer: str = "customer_sk") -> DataFrame:
    """Distinct customers on policies whose latest lifecycle event leaves them active."""
    return _active(status).agg(F.count_distinct(customer).cast("long").alias("active_customer_count"))


def approx_active_customers(status: DataFrame, customer: str = "customer_sk") -> DataFrame:
    """HyperLogLog estimate of :func:`active_customers` (1% relative standard deviation)."""
    return _active(status).agg(
        F.approx_count_distinct(customer, 0.01).cast("double").alias("estimated_active_customers")
    )


def renewals_by_type(fact: DataFrame, year: int = 2024) -> DataFrame:
    """Renewals in a calendar year (UTC) per product type; the null type is labelled 'unknown'."""
    start = F.lit(f"{year}-01-01 00:00:00+00:00").cast("timestamp")
    end = F.lit(f"{year + 1}-01-01 00:00:00+00:00").cast("timestamp")
    renewals = fact.filter(
        (F.col("event_type") == "renewal")
        & (F.col("event_timestamp") >= start)
        & (F.col("event_timestamp") < end)
    )
    grouped = renewals.groupBy("product_type").agg(F.count(F.lit(1)).alias("renewal_count"))
    labelled = grouped.select(
        F.coalesce(F.col("product_type"), F.lit("unknown")).alias("policy_type"), "renewal_count"
    )
    return labelled.orderBy(F.col("renewal_count").desc(), F.col("policy_type").asc())


def median_renewal_by_day(renewals_daily: DataFrame, product: str = "auto") -> DataFrame:
    """Daily renewal count and median premium of one product type, all years."""
    return (
        renewals_daily.filter(F.col("product_type") == product)
        .select("event_date", "renewal_count", "median_premium")
        .orderBy("event_date")
    )


def approx_median_renewal_premium_by_day(fact: DataFrame) -> DataFrame:
    renewals = fact.filter(F.col("event_type") == "renewal")
    return renewals.groupBy("event_date", "product_type").agg(
        F.count(F.lit(1)).alias("renewal_count"),
        F.percentile_approx("premium_amount", 0.5, 10000).cast("double").alias("approx_median_premium"),
    )


def active_policies_by_product_region(status: DataFrame, dim_policy: DataFrame) -> DataFrame:
    """Active policies and their customers by the policy dimension's product type and region."""
    active = _active(status).select("policy_sk", "customer_sk")
    described = active.join(dim_policy.select("policy_sk", "product_type", "region"), "policy_sk")
    return described.groupBy("product_type", "region").agg(
        F.count(F.lit(1)).alias("active_policies"),
        F.count_distinct("customer_sk").alias("active_customers"),
    )


def policy_status_counts(status: DataFrame, customer: str = "customer_sk") -> DataFrame:
    return status.groupBy("status").agg(
        F.count(F.lit(1)).alias("policies"),
        F.count_distinct(customer).alias("customers"),
    )


def renewals_by_month_and_brand(fact: DataFrame) -> DataFrame:
    renewals = fact.filter(F.col("event_type") == "renewal")
    return renewals.groupBy(_month().alias("month"), "brand").agg(
        F.count(F.lit(1)).alias("renewal_count"),
        F.count_distinct("policy_id").alias("policies"),
        F.sum("premium_amount").alias("total_premium"),
    )


def cancellations_by_month_and_type(fact: DataFrame) -> DataFrame:
    lifecycle = fact.filter(F.col("event_type").isin(*LIFECYCLE_EVENTS))
    grouped = lifecycle.groupBy(_month().alias("month"), "product_type").agg(
        F.count_if(F.col("event_type") == "cancellation").alias("cancellations"),
        F.count(F.lit(1)).alias("lifecycle_events"),
    )
    return grouped.filter(F.col("cancellations") > 0).withColumn(
        "cancellation_share", F.col("cancellations") / F.col("lifecycle_events")
    )


def _new_business(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("event_type").isin(*ACTIVATING_EVENTS))


def median_premium_by_product_month(fact: DataFrame) -> DataFrame:
    return _new_business(fact).groupBy(_month().alias("month"), "product_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("premium_amount").alias("priced_events"),
        F.median("premium_amount").cast("double").alias("median_premium"),
    )


def premium_quartiles_by_product(fact: DataFrame) -> DataFrame:
    """Exact quartiles (linear interpolation between order statistics) per product type.

    All premiums are ranked at once, by product and amount, over range partitions. The two ranks around
    each quartile are then looked up, so that no task holds the premiums of a product.
    """
    priced = _new_business(fact).filter(F.col("premium_amount").isNotNull()).select(
        "product_type", "premium_amount", "policy_id", "event_timestamp"
    )
    order = [F.col(c).asc() for c in priced.columns]  # the last two spread equal premiums over partitions
    ranked = materialize(with_dense_key(priced, order, "place").select("place", "product_type", "premium_amount"), "premium-ranks")
    groups = ranked.groupBy("product_type").agg(F.count(F.lit(1)).alias("priced_events"), F.min("place").alias("first"))
    at = (F.col("priced_events") - 1) * F.col("share")
    wanted = groups.select("*", F.explode(F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("share")).select(
        "product_type", "priced_events", "share", (at - F.floor(at)).alias("part"),
        F.explode(F.array(F.col("first") + F.floor(at), F.col("first") + F.ceil(at))).alias("place"),
    )
    ends = wanted.join(ranked.select("place", "premium_amount"), "place").groupBy(
        "product_type", "priced_events", "share", "part"
    ).agg(F.min("premium_amount").alias("low"), F.max("premium_amount").alias("high"))
    value = F.col("low") + F.col("part") * (F.col("high") - F.col("low"))
    return ends.groupBy("product_type", "priced_events").agg(
        *[F.max(F.when(F.col("share") == share, value)).alias(name) for share, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    )


def approx_premium_quantiles_by_product(fact: DataFrame) -> DataFrame:
    priced = _new_business(fact).filter(F.col("premium_amount").isNotNull())
    quantiles = F.percentile_approx("premium_amount", [0.1, 0.5, 0.9], 10000)
    grouped = priced.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("priced_events"), quantiles.alias("q")
    )
    return grouped.select(
        "product_type",
        "priced_events",
        F.col("q")[0].cast("double").alias("p10"),
        F.col("q")[1].cast("double").alias("p50"),
        F.col("q")[2].cast("double").alias("p90"),
    )


def claims_by_type_and_month(fact: DataFrame) -> DataFrame:
    claims = fact.filter(F.col("event_type") == "claim")
    return claims.groupBy(_month().alias("month"), "product_type").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_distinct("policy_id").alias("claiming_policies"),
    )


def approx_distinct_customers_by_month(fact: DataFrame) -> DataFrame:
    return fact.groupBy(_month().alias("month")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("customer_id", 0.01).cast("double").alias("estimated_customers"),
    )


def top_policies_by_claims(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` policies with most claims (ties by id); a top-k report, so the limit is the feature.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, never a full sort.
    """
    claims = fact.filter(F.col("event_type") == "claim")
    per_policy = claims.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.min("event_timestamp").alias("first_claim_at"),
        F.max("event_timestamp").alias("last_claim_at"),
    )
    top = per_policy.orderBy(F.col("claim_count").desc(), F.col("policy_id").asc()).limit(k)
    # At most k rows remain, so numbering them in one window is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("claim_count").desc(), F.col("policy_id").asc()))
    return top.select(
        "policy_id", rank.cast("long").alias("claim_rank"), "claim_count", "first_claim_at", "last_claim_at"
    )


def customers_with_multiple_active_policies(status: DataFrame, dim_customer: DataFrame) -> DataFrame:
    per_customer = _active(status).groupBy("customer_sk").agg(
        F.count(F.lit(1)).alias("active_policies"),
        F.max("last_event_at").alias("latest_activity_at"),
    )
    multi = per_customer.filter(F.col("active_policies") >= 2)
    return multi.join(dim_customer, "customer_sk").select(
        "customer_id", "active_policies", "latest_activity_at"
    )


def new_customers_by_month(fact: DataFrame) -> DataFrame:
    first = fact.groupBy("customer_id").agg(F.min("event_timestamp").alias("first_at"))
    return first.groupBy(_month("first_at").alias("month")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )


def policy_event_summary(fact: DataFrame) -> DataFrame:
    def of_type(name: str) -> F.Column:
        return F.count_if(F.col("event_type") == name)

    return fact.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("events"),
        of_type("purchase").alias("purchases"),
        of_type("renewal").alias("renewals"),
        of_type("cancellation").alias("cancellations"),
        of_type("claim").alias("claims"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        F.count_distinct("event_date").alias("distinct_days"),
    )


def policy_attribute_conflicts(clean: DataFrame) -> DataFrame:
    per_policy = clean.groupBy("policy_id").agg(
        F.count_distinct("product_type").alias("product_types"),
        F.count_distinct("brand").alias("brands"),
        F.count_distinct("region").alias("regions"),
        F.count(F.lit(1)).alias("events"),
    )
    return per_policy.filter(
        (F.col("product_types") > 1) | (F.col("brands") > 1) | (F.col("regions") > 1)
    )


def policy_customer_transfers(fact: DataFrame, dim_policy: DataFrame) -> DataFrame:
    """Policies naming several customers, with the dimension's first and the latest holder."""
    per_policy = fact.groupBy("policy_id").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.max_by("customer_id", F.struct("event_timestamp", "event_sk")).alias("latest_customer_id"),
    )
    moved = per_policy.filter(F.col("customers") >= 2)
    return moved.join(
        dim_policy.select("policy_id", F.col("customer_id").alias("first_customer_id")), "policy_id"
    ).select("policy_id", "customers", "first_customer_id", "latest_customer_id")


def products_outside_dimension(dim_policy: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Policy dimension rows whose (type, brand) pair, null matching null, has no product key."""
    p = dim_product.select(F.col("product_type").alias("pt"), F.col("brand").alias("pb"))
    cond = F.col("product_type").eqNullSafe(F.col("pt")) & F.col("brand").eqNullSafe(F.col("pb"))
    return dim_policy.join(p, cond, "left_anti").select("policy_id", "product_type", "brand")


def linked_customer_groups(clean: DataFrame) -> DataFrame:
    """Customers linked through shared policies, as connected components.

    ``group_id`` is the least customer id of the group and ``group_size`` its customer count.
    """
    from eventmart.operators.components import connected_components

    groups = connected_components(clean, "policy_id", "customer_id")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        "customer_id", F.col("component").alias("group_id"), "group_size"
    )


def standard_answers(warehouse: dict[str, DataFrame]) -> DataFrame:
    """The three standard questions answered from a warehouse's tables, one row per row of each answer."""
    renewals = renewals_by_type(warehouse["fact_policy_events"])
    medians = median_renewal_by_day(warehouse["mart_renewals_daily"])
    unknown = F.lit(None).cast("double").alias("median_premium")
    answers = (
        active_customers(warehouse["mart_policy_status"]).select(
            F.lit("active_customers").alias("question"), F.lit("all").alias("item"),
            F.col("active_customer_count").alias("answer_count"), unknown,
        ),
        renewals.select(F.lit("renewals_2024_by_type"), "policy_type", "renewal_count", unknown),
        medians.select(
            F.lit("median_auto_renewal_by_day"), F.date_format("event_date", "yyyy-MM-dd"), "renewal_count", "median_premium"
        ),
    )
    return answers[0].union(answers[1]).union(answers[2])


def ids_spelled_differently(clean: DataFrame, status: DataFrame) -> DataFrame:
    """Policy and customer ids that arrive in several spellings: other case, or blanks at the ends.

    ``status`` has the current ``status`` by ``policy_id`` and ``customer_id``. A spelling is active if an
    active policy has it as its id or as its customer.
    """
    kinds = {"policy": "policy_id", "customer": "customer_id"}

    def both(rows: DataFrame) -> DataFrame:
        named = [F.struct(F.lit(kind).alias("id_kind"), F.col(c).alias("spelling")) for kind, c in kinds.items()]
        return rows.select(F.explode(F.array(*named)).alias("id")).select("id.*")

    used = both(clean).groupBy("id_kind", "spelling").agg(F.count(F.lit(1)).alias("events"))
    active = both(_active(status)).distinct().withColumn("active", F.lit(1))
    conformed = F.translate(F.btrim("spelling", F.lit(" \t\r\n")), string.ascii_lowercase, string.ascii_uppercase)
    grouped = used.join(active, ["id_kind", "spelling"], "left").groupBy("id_kind", conformed.alias("conformed_id")).agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("events").alias("events"),
        F.min(F.struct((-F.col("events")).alias("rows"), "spelling")).getField("spelling").alias("main_spelling"),
        F.count("active").alias("active_spellings"),
    )
    return grouped.filter(F.col("spellings") > 1)
