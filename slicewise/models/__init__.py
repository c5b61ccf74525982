"""Estimators that scan rows in Spark and collect only fixed-size sums to the driver."""
