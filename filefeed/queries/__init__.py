"""Built-in queries: functions of ``(spark, data_dir)`` that run one job over a directory of tables.

Queries write any output files or tables to a new directory (see ``common.new_run``). Where a query
can be expressed in SQL, an adjacent ``*_SQL`` constant holds the DuckDB equivalent, and the tests
compare the two results.
"""
