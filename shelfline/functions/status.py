"""HTTP status classification for captures. A null status means no response was received."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

STATUS_NO_PRODUCTS = 422
STATUS_THROTTLED = 429


def is_ok() -> Column:
    """Return whether ``status`` is 2xx. A null status yields false."""
    return expr("status IS NOT NULL AND status >= 200 AND status <= 299")


def is_empty() -> Column:
    """Return whether ``status`` indicates that the site has no matching products."""
    return col("status").eqNullSafe(STATUS_NO_PRODUCTS)


def is_error() -> Column:
    """Return whether ``status`` is neither ok nor empty."""
    return ~(is_ok() | is_empty())


def classify_status() -> Column:
    """Classify ``status`` as ``ok``, ``empty`` or ``error``."""
    return when(is_ok(), "ok").when(is_empty(), "empty").otherwise("error")
