"""The reports, grouped by subject.  Each takes DataFrames and parameters."""
