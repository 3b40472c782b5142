"""Graph algorithms and reports that take and return DataFrames."""
