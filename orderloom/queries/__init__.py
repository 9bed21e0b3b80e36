"""Built-in queries over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write use a fresh scratch warehouse and return the data read back from it. The input is never modified.
If a query's result can be expressed in SQL, the equivalent SQL is in ``sql/`` under the query's name.
"""
