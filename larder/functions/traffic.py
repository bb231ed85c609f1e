"""Column expressions for the service's access log."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, hour, make_dt_interval, to_date, when

from larder.functions.values import finite_or_null

KNOWN_ROUTES = ("/predict", "/batch_predict", "/health")


def route() -> Column:
    """Return the endpoint if it exactly matches a known route, else 'other', to limit grouping key cardinality."""
    return when(col("endpoint").isin(*KNOWN_ROUTES), col("endpoint")).otherwise("other")


def is_error() -> Column:
    """Return true where the status code is at least 400 or null (no response)."""
    return expr("status_code IS NULL OR status_code >= 400")


def is_server_error() -> Column:
    return expr("status_code IS NULL OR status_code >= 500")


def valid_latency() -> Column:
    """Return the latency, or null for negative and non-finite values, which indicate a missing measurement."""
    return when(col("latency_ms") >= 0, finite_or_null(col("latency_ms")))


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a `timestamp_ntz` to the hour. Unlike `date_trunc`, this ignores the session time zone."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )
