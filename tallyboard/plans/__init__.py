"""Batch jobs, organized by domain.

Each job takes a SparkSession, a location and keyword options, and returns a DataFrame. Jobs are
composed of transformations that take and return DataFrames.
"""
