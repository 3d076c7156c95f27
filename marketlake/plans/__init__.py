"""Batch jobs. Each takes its inputs as DataFrames and writes to the tables it is given."""
