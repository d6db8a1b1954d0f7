"""Billing steps as functions of DataFrames to DataFrames."""
