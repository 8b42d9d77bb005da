"""The computations, as functions from DataFrames to a DataFrame."""
