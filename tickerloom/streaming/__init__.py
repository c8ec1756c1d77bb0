"""Structured Streaming jobs that process incoming files.

These jobs accept arbitrarily late data, so durable state is kept in warehouse tables. Spark's state
store only drops recent duplicates before they reach those tables. Each micro-batch's writes are
idempotent: restarts and duplicate file deliveries do not change the results.
"""
