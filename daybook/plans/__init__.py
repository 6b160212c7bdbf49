"""Jobs and reports, organized into one package per domain.

Within a package, transformations take and return DataFrames, and jobs take the tables they
modify. `queries` runs each of them against a directory of input tables, and `sql` provides
independent DuckDB SQL reference queries for the tests.
"""
