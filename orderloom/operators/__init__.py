"""DataFrame transformations. Operators never modify tables; the jobs in ``plans`` and ``streaming`` do."""
