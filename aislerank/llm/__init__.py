"""Operators that turn web archives and raw documents into training data for language models.

Nothing else in the library depends on this package. Its operators select only the columns they need, so extra input
columns never cause name collisions. Operators that filter or rewrite documents return exactly the input columns.
"""
