"""Read input tables and write outputs that are safe to read while a job is running or after it is interrupted."""
