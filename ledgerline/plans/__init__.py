"""Report plans: pure functions from input DataFrames to a result DataFrame."""
