"""Reusable DataFrame operators: dedup, ranking, percentiles, sessions,
graph ranking, keyed upserts and size-checked broadcasts."""
