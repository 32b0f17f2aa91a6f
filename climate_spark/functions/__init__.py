"""Column expressions: built-in Spark functions only, so they stay inside
whole-stage code generation."""
from climate_spark.functions.numeric import nan_to_null, round_half_even

__all__ = [
    "nan_to_null",
    "round_half_even",
]
