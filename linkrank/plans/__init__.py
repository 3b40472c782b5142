"""Predefined queries over a crawl directory.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write tables or
reports accept an output directory ``out``, which defaults to scratch space. The ``*_sql`` modules
provide DuckDB SQL reference implementations that the tests validate the queries against.
"""
