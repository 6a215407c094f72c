"""DataFrame -> DataFrame operators. They take DataFrames and column names, never paths."""
