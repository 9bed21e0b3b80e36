"""Spark SQL expressions shared by the operators. All of them run inside the JVM.

The helpers take and return SQL strings. Building a ``Column`` costs a dozen JVM calls per subexpression, which adds up
to seconds per job, while a SQL string costs a single call.
"""
