"""Warehouse datasets and tables loaded by the jobs and registered in the Spark catalog."""
