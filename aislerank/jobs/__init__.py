"""End-to-end batch jobs.

Each job takes a SparkSession and input and output directories, publishes its tables and reports as a single release,
and returns its main table. If no output directory is given, the release is written to the shared scratch directory.
"""
