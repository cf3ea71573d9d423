"""The catalogue's data work, as functions from DataFrames to a DataFrame."""
