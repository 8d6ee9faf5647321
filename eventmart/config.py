"""Domain constants of the policy event model."""

from __future__ import annotations

# The nine fields every policy event carries, in source order.
SOURCE_FIELDS = (
    "policy_id",
    "customer_id",
    "event_type",
    "event_timestamp",
    "policy_type",
    "premium_amount",
    "coverage_amount",
    "age_of_insured",
    "region",
)

# Event types the warehouse accepts; anything else is rejected as invalid.
VALID_EVENT_TYPES = ("purchase", "renewal", "cancellation", "claim")
# Lifecycle events that leave a policy active.
ACTIVATING_EVENTS = ("purchase", "renewal")
# Lifecycle events that leave a policy inactive.
DEACTIVATING_EVENTS = ("cancellation",)
LIFECYCLE_EVENTS = ACTIVATING_EVENTS + DEACTIVATING_EVENTS

# Coverage at or below this value is a 32-bit overflow artefact of the source system.
INVALID_COVERAGE_THRESHOLD = -1_000_000_000

# Validation issue codes, in the order they are reported.
ISSUE_CODES = (
    "missing_policy_id",
    "missing_customer_id",
    "missing_event_type",
    "missing_event_timestamp",
    "invalid_event_type",
    "invalid_coverage_amount",
    "invalid_event_timestamp",
)

DIMENSION_TABLES = ("dim_customer", "dim_product", "dim_region", "dim_policy")
WAREHOUSE_TABLES = DIMENSION_TABLES + (
    "fact_policy_events",
    "mart_policy_status",
    "mart_renewals_daily",
)
QUARANTINE_TABLE = "quarantined_events"
