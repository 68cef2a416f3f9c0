"""Column expressions built from Spark's built-in functions."""

from aerolake.functions.geo import haversine_km, in_valid_range

__all__ = ["haversine_km", "in_valid_range"]
