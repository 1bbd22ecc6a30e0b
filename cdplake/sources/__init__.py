"""Inputs, keyed tables on Parquet, topics of change messages, generated data and cell exports."""
