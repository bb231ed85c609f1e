"""Column names for the nutrition data and schema validation helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

# The measured nutrients, in kcal or grams per 100 g.
NUTRIENTS = (
    "energy_kcal_100g",
    "fat_100g",
    "carbohydrates_100g",
    "sodium_100g",
    "fiber_100g",
    "proteins_100g",
    "sugars_100g",
)
RATIO = "fat_carb_ratio"
FEATURES = (*NUTRIENTS, RATIO)

# The declared grade column and its values, from best to worst. Each grade is encoded as its index.
LABEL = "nutrition_grade_fr"
GRADES = ("a", "b", "c", "d", "e")
GRADE_CODES = tuple(range(len(GRADES)))

# Composite keys for a raw file and for a product version.
FILE_KEY = ("data_year", "country", "file_id")
VERSION_KEY = ("product_id", "file_id", "modified_at")
# Identifier and lineage columns. They are excluded from the features unless explicitly requested.
ID_COLUMNS = ("product_id", "year", *FILE_KEY)

# DDL schemas for the features and for the merged table, which includes each row's file key and product ID.
FEATURES_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)
MERGED_SCHEMA = f"data_year int, country string, file_id bigint, product_id bigint, {FEATURES_SCHEMA}"


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `MissingColumnsError` unless `df` has all the named columns."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(f"required columns are absent: {', '.join(missing)}")


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in excluded
    ]
