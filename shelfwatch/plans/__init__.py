"""Named queries. Each is a function ``(spark, data_dir) -> DataFrame`` over a directory of input tables.

Queries that write tables or models run their job in a new directory under ``spark.checkpoint.dir``; call the
job directly to set the output path. A module's companion ``<module>_sql`` holds DuckDB reference SQL for every
result that can be reproduced exactly, and the tests compare the two.
"""
