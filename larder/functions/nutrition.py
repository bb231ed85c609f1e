"""Column expressions for nutrition data: the fat-to-carbohydrate ratio and grade encoding."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, lit, lower, try_divide, try_element_at

from larder.functions.values import column
from larder.schema import GRADES

# Numerator and denominator columns. The epsilon avoids division by zero for foods without carbohydrates.
RATIO_INPUTS = ("fat_100g", "carbohydrates_100g")
RATIO_EPSILON = 1e-6


def fat_carb_ratio(
    fat: Column | None = None, carbohydrates: Column | None = None
) -> Column:
    """Return `fat / (carbohydrates + 0.000001)`, or null if the denominator is 0. Inputs default to `RATIO_INPUTS`."""
    fat = column(RATIO_INPUTS[0]) if fat is None else fat
    carbohydrates = column(RATIO_INPUTS[1]) if carbohydrates is None else carbohydrates
    return try_divide(fat.cast("double"), carbohydrates.cast("double") + RATIO_EPSILON)


def encode_grade(letter: Column) -> Column:
    """Encode grades a-e (case-insensitive) as 0-4. Other values, including whitespace-padded letters, become null."""
    map_entries = ", ".join(f"'{grade}', {code}" for code, grade in enumerate(GRADES))
    return try_element_at(expr(f"map({map_entries})"), lower(letter))


def decode_grade(code: Column) -> Column:
    """Convert a grade code to its upper-case letter."""
    return get(lit([grade.upper() for grade in GRADES]), code)
