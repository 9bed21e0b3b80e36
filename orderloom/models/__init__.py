"""Numerical models that run on one daily series within a task. Spark builds and distributes the series."""
