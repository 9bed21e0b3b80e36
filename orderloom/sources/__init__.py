"""Data sources: landing folders, CSV files, declared schemas, holiday calendars and scratch storage."""
