"""Schema-agnostic operators on DataFrames and column names, with no basketball-specific logic."""
