"""Operators Spark lacks as one call: dense ids, year unpivot, skew-safe joins, OLS."""
