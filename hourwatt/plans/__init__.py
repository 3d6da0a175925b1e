"""Predefined jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write output (quarantined records, snapshots, models, streaming state) accept a ``store`` directory, which
defaults to a new directory under the cluster's shared checkpoint directory. Each ``*_sql`` module provides the DuckDB
reference queries used to test the corresponding job module.
"""
