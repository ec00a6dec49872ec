"""Batch jobs over change logs, topics and the replica; they take and return DataFrames."""
