"""Batch jobs. Each reads from a landing zone or a warehouse, writes tables, and returns an ``Outcome``."""
