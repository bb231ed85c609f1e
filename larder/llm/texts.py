"""Column expressions for text processing."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    translate,
    when,
)

from larder.functions.values import column


def text_or_empty(name: str) -> Column:
    """Cast the named column to string, replacing nulls with an empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def fold_ascii(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII input uses `lower`, which gives the same result and is much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
