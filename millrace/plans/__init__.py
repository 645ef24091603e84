"""Analysis pipelines, with one package per domain.

In each package, ``reports`` defines the DataFrame transformations, ``queries`` binds them to an input
directory and their outputs, ``job`` runs the full analysis, and ``sql`` provides equivalent
DuckDB queries for the tests.
"""
