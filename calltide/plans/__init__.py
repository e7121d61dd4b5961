"""Predefined queries. Each takes ``(spark, data_dir)``, runs one job over the tables in that
directory and returns its result. Side outputs, such as models or reports, are retained until the
application ends. Queries that accept ``keep`` write them to that directory instead.

Each module's companion ``*_sql`` module defines equivalent DuckDB SQL queries where possible.
"""
