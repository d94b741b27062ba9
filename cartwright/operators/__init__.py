"""Operators: functions from DataFrames to a DataFrame, one per warehouse step."""
