"""Back-office pipelines, with one package per business domain.

In each package, ``jobs`` handles writes and restarts, the transformation modules map DataFrames
to DataFrames, and ``queries`` runs both against a directory of tables. Each ``.sql`` file is the
reference implementation of the query with the same name; the tests check that their results match.
"""
