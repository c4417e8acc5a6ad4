"""Incrementally update stored tables from input batches that may overlap, be replayed or arrive out of order.

Each function merges its input into a ``TableSet`` as a single batch and writes only the changed rows.
"""
