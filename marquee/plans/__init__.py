"""Whole jobs over a folder of landed tables; each takes ``(spark, base)`` and returns a DataFrame."""
