"""Reusable DataFrame operators: aggregation, splitting, features, models, metrics."""
