"""Structured Streaming jobs that incrementally update stored tables.

Each job takes a streaming DataFrame and a folder, and returns a stream writer; the caller sets the trigger and
starts it. The folder contains the query's checkpoint and a ``TableSet`` with the results. No watermarks are used:
late-arriving rows update the tables regardless of how late they are.
"""
