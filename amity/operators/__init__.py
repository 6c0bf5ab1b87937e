"""Graph and profile operators: DataFrames in, DataFrames out."""
