"""Batch jobs that take input DataFrames and write to a destination."""
