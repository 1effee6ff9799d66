"""Ready-made queries. Each takes a session and the folder that holds the service's tables.

Queries that store something do so in a new folder under ``spark.checkpoint.dir``. The ``*_sql``
module beside each query module states the same results in plain DuckDB SQL, for the tests.
"""
