"""Jobs: each takes a session and the folder holding the input tables and
returns the query's DataFrame.  SQL for DuckDB stating the result, where a query's
result can be stated in SQL, sits beside the job as a ``*_SQL`` constant and
reads the input tables as views named after them."""
