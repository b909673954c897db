"""Column functions that work on both batch and streaming DataFrames."""
