"""Jobs and queries.

A query is a function of a session and a folder of tables that returns a DataFrame. Each module
lists its queries in ``__all__``. A ``*_sql`` module beside it states the same results in plain
DuckDB SQL, which the tests compare them with.
"""
