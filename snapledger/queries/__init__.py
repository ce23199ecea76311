"""Built-in queries and jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables described in the README. Jobs write to a new directory under
``spark.checkpoint.dir`` and return the written data, so ``data_dir`` is never modified.

Each module's companion ``<module>_sql`` provides reference implementations in plain DuckDB SQL. The SQL
shares no code with the jobs, and the tests compare the results of the two.
"""
