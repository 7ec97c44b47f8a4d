"""Job entry points. Each takes a session and a data directory or `Study`, and returns a DataFrame.

Jobs that write tables or reports also take an ``output_dir``, which defaults to a temporary
directory scoped to the application. A ``.sql`` file next to a job contains an equivalent DuckDB
reference query, and the tests check the job's output against it.
"""
