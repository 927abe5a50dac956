"""Built-in queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output use a new working directory under the session's shared directory. Where a
result can be specified exactly, a ``*_SQL`` constant next to the query provides a reference
implementation in plain DuckDB SQL. It is not designed to scale, and the tests compare the two.
"""

from datetime import date

# Default run date for date-dependent queries.
RUN_DATE = date(2023, 10, 9)
