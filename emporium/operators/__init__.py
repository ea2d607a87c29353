"""The store's jobs as functions from DataFrames to a DataFrame."""
