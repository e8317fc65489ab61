"""Transformations of DataFrames. Those that need no action serve streams and batches alike."""
