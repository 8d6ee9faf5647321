"""Validation rules of a policy event, as one array expression."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmart.config import INVALID_COVERAGE_THRESHOLD, VALID_EVENT_TYPES


def _missing(value: Column) -> Column:
    # Null or exactly ''; blanks count as present.
    return value.isNull() | (value == "")


def validation_issues(
    policy_id: Column,
    customer_id: Column,
    event_type: Column,
    event_ts: Column,
    coverage_amount: Column,
) -> Column:
    """Ordered list of the rules a row fails; empty (never null) for a valid row.

    ``event_ts`` and ``coverage_amount`` are the typed values, the other three the received text.
    A missing or unreadable timestamp reports both ``missing_event_timestamp`` and
    ``invalid_event_timestamp``; an empty event type reports both event-type codes.
    """
    checks = [
        (_missing(policy_id), "missing_policy_id"),
        (_missing(customer_id), "missing_customer_id"),
        (_missing(event_type), "missing_event_type"),
        (event_ts.isNull(), "missing_event_timestamp"),
        (event_type.isNotNull() & ~event_type.isin(*VALID_EVENT_TYPES), "invalid_event_type"),
        (coverage_amount <= F.lit(float(INVALID_COVERAGE_THRESHOLD)), "invalid_coverage_amount"),
        (event_ts.isNull(), "invalid_event_timestamp"),
    ]
    failed = F.array_compact(F.array(*[F.when(broken, F.lit(code)) for broken, code in checks]))
    # Most rows are valid, which one comparison tells more cheaply than seven codes.
    none = F.array_compact(F.array(F.lit(None).cast("string")))
    return F.when(F.coalesce(reduce(or_, [broken for broken, _ in checks]), F.lit(False)), failed).otherwise(none)
