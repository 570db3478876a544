"""Jobs over the raw tables; each takes ``(spark, root)`` and returns a DataFrame."""
