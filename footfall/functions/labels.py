"""Labels and percentages shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for unknown values in published records and report labels.
NOT_AVAILABLE = "Not available"


def or_not_available(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(NOT_AVAILABLE))


def device_label(is_mobile: Column) -> Column:
    return (
        F.when(is_mobile, "mobile")
        .when(~is_mobile, "not_mobile")
        .otherwise(NOT_AVAILABLE)
    )


def agent_labels() -> dict[str, Column]:
    """Return the label expressions for the browser, OS and device share reports."""
    return {
        "browser": or_not_available("user_agent.browser_family"),
        "os": or_not_available("user_agent.os_family"),
        "device": device_label(F.col("user_agent.mobile")),
    }


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    part = F.col(part) if isinstance(part, str) else part
    return F.try_divide(part * 100.0, total)
