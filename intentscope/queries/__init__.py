"""All jobs and analyses as functions of ``(spark, folder)`` over a folder of evaluation tables.

Queries that write output use a new folder under the session's shared folder. Queries expressible
in SQL have a matching ``*_SQL`` constant: a DuckDB reference implementation, not optimized for
scale, that the tests compare their results against.
"""
