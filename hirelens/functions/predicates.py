"""Row predicates that decide which applications make which events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five known statuses, in lifecycle order.
KNOWN_STATUSES = ["open", "waiting", "interviewing", "rejected", "ghosted"]

# Every lifecycle stage a note can reach, in order (known statuses plus the
# two other outcomes).
STAGES = ["open", "waiting", "interviewing", "rejected", "ghosted", "offer", "withdrawn"]


def is_submitted() -> Column:
    """A submission: status present and not 'open', application date present.

    Unknown and empty statuses count; NULL status does not.
    """
    return (F.col("status").isNotNull() & (F.col("status") != "open")
            & F.col("application_date").isNotNull())


def is_submitted_any_date() -> Column:
    """Status present and not 'open', with or without an application date."""
    return F.col("status").isNotNull() & (F.col("status") != "open")


def is_rejection() -> Column:
    """A rejection event: status exactly 'rejected' and end date present."""
    return (F.col("status") == "rejected") & F.col("end_date").isNotNull()


def is_measurable_rejection() -> Column:
    """A rejection with both dates, so its duration can be measured."""
    return is_rejection() & F.col("application_date").isNotNull()


def is_interview() -> Column:
    """An interview event: interview date present, whatever the status."""
    return F.col("interview_date").isNotNull()


def count_where(cond: Column) -> Column:
    """Number of rows meeting ``cond``; 0 (never NULL) over no rows."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
