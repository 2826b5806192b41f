"""Named queries and jobs over a folder of landed tables.

Each query is a function ``(spark, tables_dir, ...) -> DataFrame`` that reads the
tables it needs and composes the operators. Jobs that must write their results take an
output folder as well. Where a result can be stated in SQL, the module holds that SQL
as a constant (DuckDB dialect, over views named like the tables), used by the tests as
an independent statement of what the query returns.
"""
